"""Reports and jobs that read a folder of raw CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import check_range
from tillroll.operators.backfill import needed_years
from tillroll.plans.jobs import snapshot_store, write_snapshots
from tillroll.sources.csv_files import read_exports, typed_csv_lines, typed_lines
from tillroll.sources.sales_files import is_year_file
from tillroll.storage import fresh_dir
from tillroll.streaming import csv_load


def csv_folder_scan(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines of every top-level export, columns matched by each file's own header."""
    return typed_csv_lines(tables.csv_files(spark, root))


def csv_snapshot_job(
    spark: SparkSession, root: str, start="2024-12-25", end="2025-01-10", store: str | None = None
) -> DataFrame:
    """Write a YTD and an MTD snapshot for every as-of date of [start, end] from the raw exports."""
    lo, hi = check_range(start, end)
    wanted = F.lit(False)
    for year in needed_years(lo, hi):
        wanted = wanted | is_year_file("file_path", year)
    lines = typed_csv_lines(tables.csv_files(spark, root).where(wanted))
    return write_snapshots(snapshot_store(spark, store), lines, lo, hi)


def folder_snapshot_job(
    spark: SparkSession, folder: str, start, end, store: str | None = None, listing: DataFrame | None = None
) -> DataFrame:
    """Write the snapshots of [start, end] from the CSV files that lie in ``folder``, however large they are.

    ``listing`` (file_path, header) spares reading the headers first.
    """
    lo, hi = check_range(start, end)
    lines = typed_lines(read_exports(spark, folder, needed_years(lo, hi), listing))
    return write_snapshots(snapshot_store(spark, store), lines, lo, hi)


def streaming_csv_load(
    spark: SparkSession, root: str, table: str | None = None, progress: str | None = None
) -> DataFrame:
    """Load the exports as a stream into one table of typed lines; return the table once it has caught up.

    With the ``table`` and ``progress`` folders of an earlier run only new files are read.
    """
    # A stream reads a glob, unlike a plain path, whether the table is one Parquet file or a folder of them.
    path = f"{root.rstrip('/')}/{{{tables.CSV_FILES}}}.parquet"
    arriving = spark.readStream.schema(tables.csv_files(spark, root).schema).parquet(path)
    table = table or fresh_dir(spark, "sales-lines")
    csv_load.run(arriving, table, progress or fresh_dir(spark, "sales-lines-progress")).awaitTermination()
    return spark.read.parquet(table)
