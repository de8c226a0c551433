"""Delivered files: selection by year, header checks, scans and CSV reads."""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.helpers import STANDARD_HEADER, lines_frame, listing_frame
from tillroll.sources import sales_files as sf

SWAPPED = STANDARD_HEADER.replace("netsales,qty", "qty,netsales")
NOTED = STANDARD_HEADER + ",note"
FILES = [
    ("sales_article_19_0101_r00.csv", STANDARD_HEADER, "2019-02-01T00:00:00"),
    ("sales_article_20_0101_r00.csv", "\ufeff" + STANDARD_HEADER, "2020-02-01T00:00:00"),
    ("sales_article_20_0301_r00.csv", NOTED, "2020-04-01T00:00:00"),
    ("sales_article_20_0501_r00.csv", SWAPPED, "2020-06-01T00:00:00"),
    ("archive/sales_article_20_0101_r00.csv", STANDARD_HEADER, "2020-07-01T00:00:00"),
    ("sales_article_20_0601_r00.csv.tmp", "tanggal,store", "2020-07-02T00:00:00"),
    ("SALES_ARTICLE_20_0701_r00.csv", STANDARD_HEADER, "2020-07-03T00:00:00"),
    ("sales_article_18_0101_r00.csv", STANDARD_HEADER, "2018-02-01T00:00:00"),
]


@pytest.fixture(scope="module")
def listing(spark):
    return listing_frame(spark, FILES)


def test_year_selection(spark, listing):
    got = sorted(r.file_path for r in sf.year_files(listing, 2020).collect())
    assert got == ["sales_article_20_0101_r00.csv", "sales_article_20_0301_r00.csv", "sales_article_20_0501_r00.csv"]
    with pytest.raises(FileNotFoundError, match="2021"):
        sf.files_for_years(listing, [2020, 2021])


def test_header_report(spark, listing):
    rep = {r.file_path: r for r in sf.header_report(listing).collect()}
    assert rep["sales_article_20_0101_r00.csv"].has_bom and rep["sales_article_20_0101_r00.csv"].missing == []
    assert rep["sales_article_20_0301_r00.csv"].extra == ["note"]
    assert rep["sales_article_20_0501_r00.csv"].in_order is False
    assert rep["sales_article_19_0101_r00.csv"].in_order is True
    assert "netsales" in rep["sales_article_20_0601_r00.csv.tmp"].missing


def test_header_check_names_bad_file(spark):
    bad = listing_frame(spark, [("sales_article_21_0101_r00.csv", "tanggal,store_code", "2021-01-02T00:00:00")])
    with pytest.raises(ValueError, match="sales_article_21_0101_r00.csv lacks store_desc"):
        sf.require_headers(bad)


def test_scan_registers_view(spark, listing):
    lines = lines_frame(spark, [
        {"source_file": "sales_article_20_0101_r00.csv", "tanggal": "2020-01-02", "netsales": "1"},
        {"source_file": "archive/sales_article_20_0101_r00.csv", "tanggal": "2020-01-02", "netsales": "1"},
        {"source_file": "sales_article_19_0101_r00.csv", "tanggal": "2019-01-02", "netsales": "2"},
    ])
    df = sf.scan(lines, listing, [2020], view="scan_test")
    assert df.count() == 1
    assert spark.table("scan_test").count() == 1
    sf.scan(lines, listing, [2019, 2020], view="scan_test")
    assert spark.table("scan_test").count() == 2


def _write(folder, name, header, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(header + "\n")
        for r in rows:
            f.write(r + "\n")


def test_union_by_name_nulls_note_of_files_without_it(spark, listing):
    lines = lines_frame(spark, [
        {"source_file": "sales_article_20_0101_r00.csv", "tanggal": "2020-01-02", "note": "stray"},
        {"source_file": "sales_article_20_0301_r00.csv", "tanggal": "2020-03-02", "note": "kept"},
        {"source_file": "sales_article_19_0101_r00.csv", "tanggal": "2019-03-02", "note": None},
    ])
    got = {r.source_file: r.note for r in sf.union_years(lines, listing, [2019, 2020]).collect()}
    assert got == {"sales_article_20_0101_r00.csv": None, "sales_article_20_0301_r00.csv": "kept", "sales_article_19_0101_r00.csv": None}


def test_plan_of_a_scan_names_no_file(spark):
    name = "sales_article_21_{:04d}_r00.csv"
    files = listing_frame(spark, [(name.format(i), STANDARD_HEADER, "2021-01-02T00:00:00") for i in range(300)])
    lines = lines_frame(spark, [{"source_file": name.format(7)}, {"source_file": "sales_article_21_9999_r00.csv"}])
    df = sf.scan(lines, files, [2021], check_headers=True)
    assert [r.source_file for r in df.collect()] == [name.format(7)]
    assert len(df._jdf.queryExecution().toString()) < 20_000
