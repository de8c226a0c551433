"""Small input tables built by the tests."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from tillroll.schema import KEYS, MEASURES, NOTE, SOURCE_FILE, STANDARD_COLUMNS

LINE_COLUMNS = [SOURCE_FILE, *STANDARD_COLUMNS, NOTE]


def lines_frame(spark: SparkSession, rows: list[dict]):
    """Raw text lines; unspecified keys get a constant, other columns NULL."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in LINE_COLUMNS])
    filled = []
    for r in rows:
        row = {c: None for c in LINE_COLUMNS}
        for k in KEYS:
            row[k] = "K"
        row.update(r)
        filled.append(tuple(row[c] for c in LINE_COLUMNS))
    return spark.createDataFrame(filled, schema)


def listing_frame(spark: SparkSession, files: list[tuple[str, str, str]]):
    """Delivered-file listing rows (file_path, header, delivered_at ISO text)."""
    import datetime as dt

    rows = [(p, h, dt.datetime.fromisoformat(t).replace(tzinfo=dt.timezone.utc)) for p, h, t in files]
    return spark.createDataFrame(rows, "file_path string, header string, delivered_at timestamp")


STANDARD_HEADER = ",".join(STANDARD_COLUMNS)


def measure_cols(netsales: str | None) -> dict:
    """All six measures as distinct multiples of netsales, so swapped columns show."""
    if netsales is None:
        return {m: None for m in MEASURES}
    try:
        base = float(netsales)
    except ValueError:
        return {m: netsales for m in MEASURES}
    return {m: str(round(base * (i + 1), 4)) for i, m in enumerate(MEASURES)}
