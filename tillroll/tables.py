"""Named input tables of a data folder.

A data folder holds one Parquet table per name: ``article_sales`` (landed
sales lines, all text, with their ``source_file``), ``sales_files`` (the
listing of delivered files with their header lines and delivery times),
``sales_csv`` (the delivered files with their whole text),
``snapshot_files`` and ``snapshot_rows`` (an exported snapshot folder:
listing and rows), and ``month_names`` (month labels per language).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINES = "article_sales"
FILES = "sales_files"
CSV_FILES = "sales_csv"
SNAPSHOT_FILES = "snapshot_files"
SNAPSHOT_ROWS = "snapshot_rows"
MONTH_NAMES = "month_names"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed sales lines."""
    return read(spark, root, LINES)


def files(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, FILES)


def csv_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered CSV exports: file_path and content."""
    return read(spark, root, CSV_FILES)


def snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SNAPSHOT_FILES)


def snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, SNAPSHOT_ROWS)


def month_names(spark: SparkSession, root: str) -> DataFrame:
    return read(spark, root, MONTH_NAMES)
