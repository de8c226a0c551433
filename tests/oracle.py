"""Compare a Spark DataFrame with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{root}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same(df, root: str, sql: str) -> int:
    """Same columns in the same order and the same rows as a multiset."""
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(root, sql)
    assert scols == dcols, f"columns differ:\n spark  {scols}\n duckdb {dcols}"
    drows = [tuple(_norm(v) for v in r) for r in drows]
    a, b = Counter(srows), Counter(drows)
    only_spark = list((a - b).elements())[:5]
    only_duck = list((b - a).elements())[:5]
    assert not only_spark and not only_duck, (
        f"{len(srows)} spark rows vs {len(drows)} duckdb rows\n"
        f" only in spark: {only_spark}\n only in duckdb: {only_duck}"
    )
    return len(srows)
