"""Jobs over a data folder: reruns, failures, and the store they leave."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.operators.order import with_position
from tillroll.plans import jobs
from tillroll.sources.stores import SnapshotStore


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_rerun_after_stop_leaves_same_store(spark, sf0001):
    once = tempfile.mkdtemp(prefix="run-once-")
    twice = tempfile.mkdtemp(prefix="run-twice-")
    jobs.daily_snapshot_job(spark, sf0001, "2025-02-20", "2025-03-05", store=once)
    # A run stopped after its first days, then restarted over the whole range.
    jobs.daily_snapshot_job(spark, sf0001, "2025-02-20", "2025-02-24", store=twice)
    jobs.daily_snapshot_job(spark, sf0001, "2025-02-20", "2025-03-05", store=twice)
    a, b = SnapshotStore(spark, once), SnapshotStore(spark, twice)
    assert _same(a.rows(), b.rows())
    assert _same(a.listing(), b.listing())
    assert a.listing().count() == 2 * 14


def test_rolling_refresh_replaces_only_its_days(spark, sf0001):
    store = tempfile.mkdtemp(prefix="run-rolling-")
    jobs.daily_snapshot_job(spark, sf0001, "2024-12-20", "2025-01-05", store=store)
    def untouched():
        rows = SnapshotStore(spark, store).rows().where(F.col("as_of") < "2024-12-29").collect()
        return sorted((tuple(r) for r in rows), key=repr)

    kept = untouched()
    out = jobs.rolling_refresh_job(spark, sf0001, run_date="2025-01-03", store=store)
    assert {r.as_of.isoformat() for r in out.select("as_of").distinct().collect()} <= {
        "2024-12-29", "2024-12-30", "2024-12-31", "2025-01-01", "2025-01-02"
    }
    assert untouched() == kept and len(kept) > 0


def test_start_after_end_fails_before_reading(spark):
    with pytest.raises(ValueError, match="after end"):
        jobs.daily_snapshot_job(spark, "/nonexistent-folder", "2025-03-05", "2025-03-01")
    with pytest.raises(ValueError, match="after end"):
        jobs.daily_scheduled_run(spark, "/nonexistent-folder", run_date="2025-01-01", first_as_of="2025-01-05")


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 1000, numPartitions=7).select((F.col("id") * 7919 % 1000).alias("v"), F.lit(None).cast("string").alias("n"))
    got = with_position(df, [F.asc_nulls_last("v")])
    want = df.select("v", "n", F.row_number().over(Window.orderBy("v")).cast("bigint").alias("position"))
    assert _same(got.select("v", "n", "position"), want)


def test_calendar_with_data_bound_never_counts_backwards(spark, sf0001):
    from tillroll.plans import calendars

    days = calendars.day_calendar(spark, sf0001, start="2024-02-27", end="2024-03-02").collect()
    assert [str(r.day) for r in days] == ["2024-02-27", "2024-02-28", "2024-02-29", "2024-03-01", "2024-03-02"]
    with pytest.raises(Exception, match="after end"):
        calendars.day_calendar(spark, sf0001, start="2030-01-01").collect()
    with pytest.raises(ValueError, match="after end"):
        calendars.month_calendar(spark, sf0001, start="2025-03-01", end="2025-01-01")


def test_job_fails_naming_a_read_file_with_a_short_header(spark):
    from tests.helpers import STANDARD_HEADER, lines_frame, listing_frame

    # A made-up data folder: one good export and one whose header lacks profit.
    folder = tempfile.mkdtemp(prefix="run-folder-")
    short = STANDARD_HEADER.removesuffix(",profit")
    listing_frame(spark, [
        ("sales_article_25_0101_r00.csv", STANDARD_HEADER, "2025-01-02T00:00:00"),
        ("sales_article_24_0101_r00.csv", short, "2024-01-02T00:00:00"),
        ("sales_article_21_0101_r00.csv", short, "2021-01-02T00:00:00"),
    ]).write.parquet(f"{folder}/sales_files.parquet")
    lines_frame(spark, [
        {"source_file": "sales_article_25_0101_r00.csv", "tanggal": "2025-01-02", "netsales": "1"},
    ]).write.parquet(f"{folder}/article_sales.parquet")
    with pytest.raises(ValueError, match="sales_article_24_0101_r00.csv lacks profit"):
        jobs.daily_snapshot_job(spark, folder, "2025-01-02", "2025-01-03")
    # Short headers in years a run does not read (2021, 2024) do not stop it.
    out = jobs.daily_snapshot_job(spark, folder, "2023-06-01", "2023-06-02")
    assert out.count() == 0


def test_strict_monthly_report_names_the_month_without_snapshot(spark, sf0001):
    from tillroll.plans import monthly

    with pytest.raises(ValueError, match="2024-08"):
        monthly.monthly_report_strict(spark, sf0001, "2024-07", "2024-09")
    loose = monthly.monthly_report(spark, sf0001, "2024-07", "2024-09")
    assert {r.month for r in loose.select("month").distinct().collect()} <= {"2024-07", "2024-09"}
