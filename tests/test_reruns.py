"""Jobs run again on a store that already holds work, and lines that no usual file name covers."""

from __future__ import annotations

import pytest

from tests.helpers import STANDARD_HEADER, lines_frame, listing_frame, measure_cols
from tillroll.plans import calendars, jobs
from tillroll.plans.snapshots import affected
from tillroll.schema import KEYS
from tillroll.sources.sales_files import typed


def test_a_second_rewrite_keeps_the_first(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    jobs.snapshot_overwrite(spark, sf0001, "2024-03-01", "2024-03-02", store).count()
    name = "file_name = 'sales-ytd-2024-03-01.RDS'"
    first = jobs.snapshot_store(spark, store).file_rows().where(name).count()
    second = jobs.snapshot_overwrite(spark, sf0001, "2024-03-03", "2024-03-04", store).where(name).count()
    assert first == second > 100


def test_monthly_reports_use_snapshots_of_the_range_only(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    jobs.daily_snapshot_job(spark, sf0001, "2025-03-20", "2025-03-20", store).count()
    again = jobs.sales_to_monthly_job(spark, sf0001, "2025-03-01", "2025-03-02", store, str(tmp_path / "a"))
    alone = jobs.sales_to_monthly_job(spark, sf0001, "2025-03-01", "2025-03-02", str(tmp_path / "new"), str(tmp_path / "b"))
    assert sorted(map(str, again.collect())) == sorted(map(str, alone.collect()))


def made_up_lines(spark, files):
    """Sales lines made up for the test, one per (file, date)."""
    rows = [(f, d, *["1"] * 11, *["2"] * 6) for f, d in files]
    names = ["source_file", "tanggal", *KEYS, "netsales", "qty", "sales", "cogs", "ppn", "profit"]
    return spark.createDataFrame(rows, ", ".join(f"`{n}` string" for n in names))


def test_calendar_spans_archived_lines(spark, tmp_path):
    lines = made_up_lines(spark, [("sales_article_24_0102_r01.csv", "2024-01-02"), ("archive/sales_article_24_0105_r01.csv", "2024-01-05")])
    lines.write.parquet(str(tmp_path / "article_sales.parquet"))
    assert calendars.day_calendar(spark, str(tmp_path)).count() == 4


def test_month_calendar_refuses_a_start_after_the_end_of_its_month(spark, sf0001):
    last = calendars.tables.snapshot_files(spark, sf0001).selectExpr("max(regexp_extract(file_name, 'mtd-(.{10})', 1)) d").first().d
    with pytest.raises(Exception, match="after end"):
        calendars.month_calendar(spark, sf0001, start=f"{last[:8]}31" if last[5:7] in ("01", "03", "05", "07", "08", "10", "12") else "2025-07-31").collect()


def test_late_files_that_cancel_out_change_no_snapshot(spark):
    keys = {k: "1" for k in KEYS}
    late = "sales_article_24_0201_r01.csv"
    lines = typed(
        lines_frame(spark, [
            keys | {"source_file": "sales_article_24_0101_r01.csv", "tanggal": "2024-01-02"} | measure_cols("5"),
            keys | {"source_file": late, "tanggal": "2024-01-03"} | measure_cols("2"),
            keys | {"source_file": late, "tanggal": "2024-01-03"} | measure_cols("-2"),
            keys | {"source_file": late, "tanggal": "2024-01-05", "system": None} | measure_cols("1"),
        ])
    )
    listing = listing_frame(spark, [
        ("sales_article_24_0101_r01.csv", STANDARD_HEADER, "2024-01-03T00:00:00"),
        (late, STANDARD_HEADER, "2024-02-02T00:00:00"),
    ])
    pairs = affected(lines, listing, "2024-01-02", "2024-01-06", "2024-01-31T00:00:00+00:00").collect()
    # The third of January nets to nothing; the group without a channel appears on the fifth.
    assert sorted((p.period, p.as_of.day) for p in pairs) == [("mtd", 5), ("mtd", 6), ("ytd", 5), ("ytd", 6)]


def test_nothing_is_computed_when_no_snapshot_is_missing(spark, sf0001, tmp_path):
    store = str(tmp_path / "store")
    first = jobs.backfill_resume_job(spark, sf0001, "2024-08-01", "2024-08-03", store)
    assert first.select("as_of").distinct().count() == 3
    assert jobs.backfill_resume_job(spark, sf0001, "2024-08-01", "2024-08-03", store).count() == 0
