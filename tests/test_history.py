"""Interval snapshots, revisions, names over time, and reports on articles and growth."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from tillroll import tables
from tillroll.operators.backfill import backfill
from tillroll.plans import articles, intervals, jobs, names
from tillroll.sources.sales_files import all_sales_lines


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_any_day_can_be_read_from_intervals(spark, sf0001, tmp_path):
    folder = str(tmp_path / "intervals")
    stored = intervals.snapshot_interval_job(spark, sf0001, "2024-02-26", "2024-03-03", folder)
    daily = jobs.daily_snapshot_job(spark, sf0001, "2024-02-26", "2024-03-03", str(tmp_path / "daily"))
    assert stored.count() < daily.count() / 2
    for day in ("2024-02-26", "2024-02-29", "2024-03-01", "2024-03-03"):
        assert rows(intervals.snapshot_on(spark, folder, day)) == rows(daily.where(F.col("as_of") == day))
    with pytest.raises(ValueError):
        intervals.snapshot_interval_job(spark, sf0001, "2024-03-03", "2024-02-26")


def test_names_that_change_and_return(spark):
    said = {1: [" north ", "NORTH"], 2: ["south", "South", "north"], 5: ["North", "East"], 6: [None, ""], 7: ["east"]}
    lines = lines_frame(spark, [{"source_file": "sales_article_24_a.csv", "tanggal": f"2024-01-0{d}", "store_code": "1", "store_desc": n} for d, own in said.items() for n in own])
    found = names.names_over_time(all_sales_lines(lines)).where("level = 'store'").orderBy("valid_from").collect()
    assert [(r.name, r.valid_from.day, r.valid_to and r.valid_to.day) for r in found] == [("NORTH", 1, 1), ("SOUTH", 2, 4), ("EAST", 5, None)]


def test_article_range_counts_each_article_from_its_first_day(spark):
    sold = [("23", "2023-02-28", "1", "A"), ("23", "2023-03-01", "1", "B"), ("24", "2024-01-05", "1", "A"), ("24", "2024-02-29", "1", "A")]
    sold += [("24", "2024-02-29", "2", "A"), ("24", "2024-03-01", "2", "C"), ("24", "2024-03-01", None, None), ("22", "2024-03-01", "2", "D")]
    lines = lines_frame(spark, [{"source_file": f"sales_article_{y}_a.csv", "tanggal": t, "store_code": s, "article_code": a} for y, t, s, a in sold])
    found = articles.article_range(articles.article_lines(lines, [2022, 2023, 2024]), "2024-02-29", "2024-03-01")
    got = {(r.period, r.as_of.day, r.scope, r.store_code): (r.n_articles_cur, r.n_articles_prev) for r in found.collect()}
    assert got == {
        ("ytd", 29, "store", "1"): (1, 1), ("ytd", 29, "store", "2"): (1, 0), ("ytd", 29, "chain", None): (1, 1),
        ("mtd", 29, "store", "1"): (1, 1), ("mtd", 29, "store", "2"): (1, 0), ("mtd", 29, "chain", None): (1, 1),
        ("ytd", 1, "store", "1"): (1, 2), ("ytd", 1, "store", "2"): (2, 0), ("ytd", 1, "store", None): (0, 0), ("ytd", 1, "chain", None): (2, 2),
        ("mtd", 1, "store", "1"): (0, 1), ("mtd", 1, "store", "2"): (1, 0), ("mtd", 1, "store", None): (0, 0), ("mtd", 1, "chain", None): (1, 1),
    }


def test_coarser_groups_keep_every_total(spark, sf0001):
    days = ("2025-01-30", "2025-02-02")
    named, split = names.current_name_snapshot_job(spark, sf0001, *days), jobs.daily_snapshot_job(spark, sf0001, *days)
    unit, codes = ["period", "as_of"], ["store_code", "directorate_code", "div", "cat", "subcat", "system"]
    assert named.groupBy(*unit, *codes).count().where("count > 1").count() == 0
    assert named.count() == split.select(*unit, *codes).distinct().count()
    totals = [F.sum(m) for m in ("netsales_cur", "netsales_prev", "qty_prev")]
    assert rows(named.groupBy(*unit).agg(*totals)) == rows(split.groupBy(*unit).agg(*totals))


def test_renamed_store_stands_beside_its_last_year(spark):
    sold = [("23", "2023-03-01", "Old", "5"), ("24", "2024-03-01", "old ", "1"), ("24", "2024-03-02", "New", "2")]
    lines = all_sales_lines(lines_frame(spark, [{"source_file": f"sales_article_{y}_a.csv", "tanggal": t, "store_code": "1", "store_desc": n, "netsales": v} for y, t, n, v in sold]))
    summed = backfill(lines, "2024-03-01", "2024-03-02", ["ytd"], keys=["store_code", "directorate_code", "div", "cat", "subcat", "system"])
    found = names.with_names_of_the_day(summed, names.names_over_time(lines), "2024-03-01", "2024-03-02").orderBy("as_of").collect()
    assert [(r.as_of.day, r.store_desc, r.netsales_cur, r.netsales_prev) for r in found] == [(1, "OLD", 1, 5), (2, "NEW", 3, 5)]
