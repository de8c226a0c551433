"""Plan shapes: one shuffle per comparison, no Python, scans independent of dates."""

from __future__ import annotations

import re

import pytest

from tests.helpers import lines_frame
from tillroll import tables
from tillroll.operators.backfill import merged_runs
from tillroll.plans import comparisons as C
from tillroll.plans import monthly as MO
from tillroll.plans.exports import csv_folder_scan
from tillroll.plans.files import duplicate_row_report
from tillroll.plans.snapshots import affected_snapshot_dates


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _count(plan: str, node: str) -> int:
    return len(re.findall(node, plan))


def test_single_date_comparison_is_one_shuffle_and_scan(spark, sf001):
    plan = _plan(C.ytd_comparison(spark, sf001))
    assert _count(plan, r"Exchange hashpartitioning") == 1
    assert _count(plan, r"FileScan parquet") == 1
    assert "PushedFilters: [IsNotNull(source_file), Not(StringContains(source_file,/))" in plan


def test_backfill_scans_once_whatever_the_range(spark, sf001):
    short = _plan(C.period_backfill(spark, sf001, "2024-03-01", "2024-03-05"))
    long = _plan(C.period_backfill(spark, sf001, "2024-01-01", "2025-06-30"))
    for plan in (short, long):
        assert _count(plan, r"FileScan parquet") == 1
        # Two hash shuffles (daily totals, running window), whatever the range.
        assert _count(plan, r"Exchange hashpartitioning") == 2
        assert _count(plan, r"Exchange ") - _count(plan, r"Exchange hashpartitioning") == _count(plan, r"Exchange RoundRobinPartitioning")
    assert "Generate explode(sequence" in long


def test_no_python_in_any_plan(spark, sf001):
    for df in (
        C.ytd_comparison(spark, sf001),
        C.period_backfill(spark, sf001, "2024-03-01", "2024-03-05"),
        MO.monthly_report(spark, sf001),
        C.key_order(spark, sf001),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_monthly_report_broadcasts_the_month_choice(spark, sf001):
    plan = _plan(MO.monthly_report(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize("report", [C.daily_key_totals, C.running_ytd_totals, duplicate_row_report])
def test_lines_are_not_summed_in_memory_before_the_shuffle(spark, sf001, report):
    """Sums over groups of few lines would hold nearly every line of a task."""
    assert "HashAggregate" not in _plan(report(spark, sf001)).split("Exchange hashpartitioning")[-1]


@pytest.mark.parametrize("report", [C.daily_key_totals, C.running_ytd_totals])
def test_more_lines_are_summed_by_more_tasks(spark, tmp_path, monkeypatch, report):
    """A fixed number of tasks would need more memory each as the lines grow."""
    monkeypatch.setattr(C, "LINES_PER_TASK", 10)
    line = {"source_file": "sales_article_24_0101_r00.csv", "netsales": "1"}
    rows = [line | {"store_code": str(i // 2), "tanggal": f"2024-01-0{1 + i % 2}"} for i in range(300)]
    lines_frame(spark, rows).write.parquet(f"{tmp_path}/article_sales.parquet")
    df = report(spark, str(tmp_path))
    assert re.findall(r"Exchange hashpartitioning\(.*?, (\d+)\)", _plan(df)) == ["30"]
    assert df.count() == 300


def test_late_groups_are_dealt_out_with_the_lines(spark, sf001):
    """Sent to every task instead, they would leave all lines to the few tasks that read them."""
    assert "ShuffledHashJoin [_group" in _plan(affected_snapshot_dates(spark, sf001))


def test_merging_runs_holds_no_table_of_them(spark):
    """Sorted rows are merged as they pass."""
    runs = spark.range(1).selectExpr("'ytd' AS period", "'1' AS store_code", "DATE '2024-01-01' AS valid_from", "DATE '2024-01-02' AS valid_to", "1 AS qty_cur", "1 AS qty_prev")
    assert "Aggregate" not in _plan(merged_runs(runs, ["store_code"], ["qty"]))


def test_exports_are_spread_before_they_are_opened(spark, sf001):
    assert "Exchange hashpartitioning(file_path" in _plan(csv_folder_scan(spark, sf001))


def test_a_header_is_matched_once_for_each_file(spark, sf001):
    """Not again for every line: the plan's upper part, over the exploded lines, looks for no column names."""
    assert "array_position" not in _plan(csv_folder_scan(spark, sf001)).split("Generate explode")[0]
