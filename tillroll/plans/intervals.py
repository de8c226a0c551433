"""Snapshots kept once per change instead of once per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date, check_range
from tillroll.operators.backfill import comparison_runs, merged_runs
from tillroll.plans import sql_parts as sql
from tillroll.plans.jobs import sales_lines_for
from tillroll.schema import KEYS, SNAPSHOT_MEASURES
from tillroll.storage import fresh_dir


def snapshot_interval_job(
    spark: SparkSession, root: str, start="2024-12-25", end="2025-03-05", folder: str | None = None
) -> DataFrame:
    """Write the YTD and MTD snapshots of [start, end] as intervals, and return the written table.

    One row per period, group and longest run of as-of dates on which none of
    the group's figures changes.  The table goes to ``folder``, which must not
    exist yet; :func:`snapshot_on` reads any one date from it.
    """
    lo, hi = check_range(start, end)
    folder = folder or fresh_dir(spark, "snapshot-intervals")
    runs = merged_runs(comparison_runs(sales_lines_for(spark, root, lo, hi), lo, hi))
    runs.write.partitionBy("period").parquet(folder)
    return read_intervals(spark, folder)


def read_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """The interval table in ``folder``."""
    return spark.read.parquet(folder).select("period", *KEYS, "valid_from", "valid_to", *SNAPSHOT_MEASURES)


def snapshot_on(spark: SparkSession, folder: str, as_of) -> DataFrame:
    """The YTD and MTD snapshots of one as-of date, from the interval table in ``folder`` alone."""
    day = F.lit(as_date(as_of))
    held = read_intervals(spark, folder).where((F.col("valid_from") <= day) & (F.col("valid_to") >= day))
    return held.select("period", day.alias("as_of"), *KEYS, *SNAPSHOT_MEASURES)


_FIGURES = ", ".join(SNAPSHOT_MEASURES)

SNAPSHOT_INTERVAL_JOB_SQL = f"""
WITH s AS ({sql.backfill_sql(("ytd", "mtd"), "2024-12-25", "2025-03-05")}),
r AS (SELECT *, as_of - CAST(row_number() OVER (PARTITION BY period, {sql.KEY_LIST}, {_FIGURES} ORDER BY as_of) AS INT) AS run FROM s)
SELECT period, {sql.KEY_LIST}, min(as_of) AS valid_from, max(as_of) AS valid_to, {_FIGURES}
FROM r GROUP BY period, {sql.KEY_LIST}, {_FIGURES}, run
"""
