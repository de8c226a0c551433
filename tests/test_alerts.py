"""Alerts for missing exports, and sales forecasts; all lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from tillroll.plans import comparisons, forecast
from tillroll.sources.sales_files import typed

# Per wave: file, its delivery, and the days it holds.
WAVES = [
    [("sales_article_24_a.csv", "2024-01-02T00:00:00", ["2024-01-01"]), ("archive/sales_article_24_b.csv", "2024-01-02T01:00:00", ["2024-01-02"])],
    [("sales_article_24_c.csv.tmp", "2024-01-04T00:00:00", [None])],
    [("sales_article_24_c.csv", "2024-01-05T06:00:00", ["2024-01-02", "2024-01-04", "2023-12-31"]), ("sales_article_24_d.csv", "2024-01-06T00:00:00", ["x", "2024-01-04"])],
]


def _deliveries(spark, wave):
    rows = [(name, day, dt.datetime.fromisoformat(at).replace(tzinfo=dt.timezone.utc)) for name, at, days in wave for day in days]
    return spark.createDataFrame(rows, "source_file string, tanggal string, delivered_at timestamp").coalesce(1)


def _days(alerts):
    return sorted((r.sales_date.day, r.arrived_at and r.arrived_at.day) for r in alerts.collect())


def test_forecast_beats_repeating_the_last_week(spark, sf001):
    cutoff, lines = dt.date(2025, 3, 10), comparisons.dated_lines(spark, sf001)
    true = {(r[0], r[1]): float(r[2] or 0) for r in lines.groupBy("store_code", "sales_date").agg(F.sum("netsales")).collect()}
    found = forecast.forecast_sales(lines, cutoff).collect()
    assert len(found) == 28 * len({r.store_code for r in found})
    actual = [true.get((r.store_code, r.sales_date), 0) for r in found]
    last_week = [true.get((r.store_code, cutoff - dt.timedelta(days=(cutoff - r.sales_date).days % 7)), 0) for r in found]
    assert sum((r.forecast - a) ** 2 for r, a in zip(found, actual, strict=True)) < 0.7 * sum((w - a) ** 2 for w, a in zip(last_week, actual, strict=True))


def test_forecast_reads_nothing_after_the_cutoff(spark):
    sold = [("1", "2024-01-01", "70"), ("1", "2024-01-09", "1000"), ("2", "2022-01-01", "5"), ("3", "2024-01-02", "n/a"), (None, "2024-01-01", "5"), ("4", "2024-02-01", "5")]
    lines = typed(lines_frame(spark, [{"source_file": "sales_article_24_a.csv", "store_code": s, "tanggal": t, "netsales": v} for s, t, v in sold]))
    found = {(r.store_code, r.sales_date.day): r.forecast for r in forecast.forecast_sales(lines, "2024-01-07", 7, weeks=1, recent=1, prior_weeks=0).collect()}
    assert {s for s, _ in found} == {"1", "2", "3"} and len(found) == 21
    assert found["1", 8] == pytest.approx(70) and found["1", 9] == pytest.approx(0)
    assert {found["2", 8], found["3", 8]} == {0}
