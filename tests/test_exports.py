"""Raw CSV exports: headers that differ, quoting, line ends, streams and snapshots."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.helpers import STANDARD_HEADER
from tillroll import tables
from tillroll.plans import exports, jobs
from tillroll.sources.sales_files import all_sales_lines

START = "2024-01-02,001,Shop,10,FOOD,11,DRY,111,RICE,1111,LONG,"
SWAPPED = STANDARD_HEADER.replace("netsales,qty", "qty,netsales")
# Files made up for the test.
FILES = {
    "sales_article_24_0101_r00.csv": f'﻿{STANDARD_HEADER}\r\n{START},7,"5"" pan, red",10.5,3,1,1,1,1\r\n',
    "sales_article_24_0102_r00.csv": f'{SWAPPED},note\n{START}"",7,Pan,3,300.25,1,1,1,n/a,late\n{START}"",7,Pan,3,300.25,1,1,1,n/a,late',
    "sales_article_24_0103_r00.csv": STANDARD_HEADER,
    "archive/sales_article_24_0101_r00.csv": f"{STANDARD_HEADER}\n{START},7,Pan,1,1,1,1,1,1\n",
    "sales_article_24_0104_r00.csv.tmp": "tanggal,sto",
}


def _frame(spark, files):
    return spark.createDataFrame(list(files.items()), "file_path string, content string")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_exports_give_the_lines_and_snapshots_of_the_landed_table(spark, sf0001):
    landed = all_sales_lines(tables.lines(spark, sf0001))
    scanned = exports.csv_folder_scan(spark, sf0001)
    assert _same(scanned.select(landed.columns), landed)
    assert _same(exports.streaming_csv_load(spark, sf0001), scanned)
    days = ("2025-02-27", "2025-03-02")
    assert _same(exports.csv_snapshot_job(spark, sf0001, *days), jobs.daily_snapshot_job(spark, sf0001, *days))


def test_folder_of_files_gives_the_snapshots_of_the_landed_table(spark, sf0001, tmp_path):
    for f in tables.csv_files(spark, sf0001).collect():
        (tmp_path / f.file_path).parent.mkdir(exist_ok=True)
        (tmp_path / f.file_path).write_bytes(f.content.encode())
    days = ("2025-02-27", "2025-03-02")
    # Files are cut into many parts, so most of their lines stand in parts without a header.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        found = exports.folder_snapshot_job(spark, str(tmp_path), *days)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert _same(found, jobs.daily_snapshot_job(spark, sf0001, *days))
