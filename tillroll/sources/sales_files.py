"""Delivered sales files: which ones a run reads, their headers, their lines.

Sales arrive as CSV exports named sales_article_<yy>_<mmdd>_<rev>.csv in one
folder.  A run for year Y reads the top-level files labelled with Y's two-digit
year; copies under subfolders (archive/) and unfinished .tmp files are never
read.  The listing of the folder (file_path, header, delivered_at) decides the
selection inside Spark, so neither file names nor contents pass through the driver.

The raw lines are a DataFrame of text columns plus ``source_file``: either
the landed table of lines or a CSV read (see :mod:`tillroll.sources.csv_files`).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import parse_sales_date, yy
from tillroll.functions.measures import lenient_decimal
from tillroll.schema import (
    DATE_TEXT,
    KEYS,
    MEASURES,
    NOTE,
    REQUIRED_COLUMNS,
    SALES_DATE,
    SOURCE_FILE,
    STANDARD_COLUMNS,
)

PREFIX = "sales_article_"
BOM = "\ufeff"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_sales_file(path) -> Column:
    """A top-level sales export of any year label."""
    path = _col(path)
    return ~path.contains("/") & path.startswith(PREFIX) & path.endswith(".csv")


def is_year_file(path, year: int) -> Column:
    """A top-level sales export labelled with the year's two digits."""
    path = _col(path)
    return ~path.contains("/") & path.startswith(PREFIX + yy(year)) & path.endswith(".csv")


def year_label(path) -> Column:
    """The two characters after the prefix, as an integer (NULL if not digits)."""
    label = F.substring(_col(path), len(PREFIX) + 1, 2)
    return F.when(label.rlike(r"^\d{2}$"), label.cast("int"))


def year_files(listing: DataFrame, year: int) -> DataFrame:
    """file_path of every delivered file a run reads for ``year``."""
    return listing.where(is_year_file("file_path", year)).select("file_path")


def is_file_of(path, years: Iterable[int]) -> Column:
    """A top-level sales export labelled with one of the years."""
    cond = F.lit(False)
    for y in sorted(set(int(y) for y in years)):
        cond = cond | is_year_file(path, y)
    return cond


def files_for_years(listing: DataFrame, years: Iterable[int]) -> DataFrame:
    """file_path and header of each delivered file read for the given years; fails when a year has no file.

    Only one flag per year reaches the Spark driver, however many files there are.
    """
    years = sorted(set(int(y) for y in years))
    found = listing.agg(*[F.max(is_year_file("file_path", y)).alias(str(y)) for y in years]).first()
    missing = [str(y) for y in years if not found[str(y)]]
    if missing:
        raise FileNotFoundError("no sales file for year(s) " + ", ".join(missing))
    return listing.where(is_file_of("file_path", years)).groupBy("file_path").agg(F.max("header").alias("header"))


def header_names(header) -> Column:
    """Column names of a header line, a leading byte-order mark removed."""
    h = _col(header)
    no_bom = F.when(h.startswith(BOM), F.substring(h, 2, 1 << 30)).otherwise(h)
    return F.split(no_bom, ",", -1)


def header_report(listing: DataFrame) -> DataFrame:
    """Per delivered file: BOM flag, missing required names, extra names, order."""
    names = header_names("header")
    std = F.array(*[F.lit(c) for c in STANDARD_COLUMNS])
    req = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    present = F.filter(std, lambda x: F.array_contains(names, x))
    positions = F.transform(present, lambda x: F.array_position(names, x))
    return listing.select(
        "file_path",
        F.col("header").startswith(BOM).alias("has_bom"),
        F.filter(req, lambda x: ~F.array_contains(names, x)).alias("missing"),
        F.filter(names, lambda x: ~F.array_contains(std, x)).alias("extra"),
        (positions == F.array_sort(positions)).alias("in_order"),
    )


def require_headers(listing: DataFrame) -> None:
    """Fail naming every listed file whose header lacks a required column.

    Only the failing files reach the Spark driver.
    """
    bad = (
        header_report(listing)
        .where(F.size("missing") > 0)
        .select("file_path", "missing")
        .collect()
    )
    if bad:
        detail = "; ".join(f"{r.file_path} lacks {', '.join(r.missing)}" for r in sorted(bad))
        raise ValueError("sales file header check failed: " + detail)


def raw_columns() -> list[str]:
    """Text columns kept from a sales line for the reports."""
    return [SOURCE_FILE, DATE_TEXT, *KEYS, *MEASURES]


def scan(
    lines: DataFrame,
    listing: DataFrame,
    years: Iterable[int],
    view: str | None = None,
    check_headers: bool = False,
) -> DataFrame:
    """Raw text lines of the files of ``years``, repeated lines kept.

    Fails when a requested year has no file.  With ``view`` the result is
    registered as a temporary view, replacing an earlier one of that name.
    """
    years = list(years)
    files = files_for_years(listing, years)
    if check_headers:
        require_headers(files)
    named = lines.where(is_file_of(SOURCE_FILE, years)).select(*raw_columns())
    df = named.join(files.select(F.col("file_path").alias(SOURCE_FILE)), SOURCE_FILE, "left_semi")
    if view:
        df.createOrReplaceTempView(view)
    return df


def typed(lines: DataFrame) -> DataFrame:
    """Parse the date once and the measures leniently; keys stay exact text."""
    return lines.select(
        SOURCE_FILE,
        parse_sales_date(DATE_TEXT).alias(SALES_DATE),
        *KEYS,
        *[lenient_decimal(m).alias(m) for m in MEASURES],
    )


def load_typed(
    lines: DataFrame, listing: DataFrame, years: Iterable[int], view: str | None = None
) -> DataFrame:
    """Typed lines of the files of ``years`` after checking their headers."""
    df = typed(scan(lines, listing, years, check_headers=True))
    if view:
        df.createOrReplaceTempView(view)
    return df


def all_sales_lines(lines: DataFrame) -> DataFrame:
    """Typed lines of every top-level sales export, any year label."""
    return typed(lines.where(is_sales_file(SOURCE_FILE)).select(*raw_columns()))


def union_years(lines: DataFrame, listing: DataFrame, years: Iterable[int]) -> DataFrame:
    """Each year's files read on their own, stacked by column name.

    Lines of files whose header names no note column get NULL there, whatever
    the landed table holds.
    """
    years = sorted(set(int(v) for v in years))
    has_note = files_for_years(listing, years).select(
        F.col("file_path").alias(SOURCE_FILE),
        F.array_contains(header_names("header"), NOTE).alias("_has_note"),
    )
    parts = [lines.where(is_year_file(SOURCE_FILE, y)) for y in years]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    note = F.when(F.col("_has_note"), F.col(NOTE)).alias(NOTE)
    return out.join(has_note, SOURCE_FILE).select(SOURCE_FILE, *STANDARD_COLUMNS, note)
