"""Comparison reports against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from tillroll.plans import comparisons as C

CASES = [
    ("ytd_comparison", C.ytd_comparison, C.YTD_COMPARISON_SQL),
    ("mtd_comparison", C.mtd_comparison, C.MTD_COMPARISON_SQL),
    ("year_labelled_comparison", C.year_labelled_comparison, C.YEAR_LABELLED_COMPARISON_SQL),
    ("comparison_key_status", C.comparison_key_status, C.COMPARISON_KEY_STATUS_SQL),
    ("key_order", C.key_order, C.KEY_ORDER_SQL),
    ("ytd_backfill", C.ytd_backfill, C.YTD_BACKFILL_SQL),
    ("mtd_backfill", C.mtd_backfill, C.MTD_BACKFILL_SQL),
    ("comparison_summary", C.comparison_summary, C.COMPARISON_SUMMARY_SQL),
    ("daily_key_totals", C.daily_key_totals, C.DAILY_KEY_TOTALS_SQL),
    ("running_ytd_totals", C.running_ytd_totals, C.RUNNING_YTD_TOTALS_SQL),
    ("period_filter", C.period_filter, C.PERIOD_FILTER_SQL),
    ("grouped_sum", C.grouped_sum, C.GROUPED_SUM_SQL),
    ("null_safe_align", C.null_safe_align, C.NULL_SAFE_ALIGN_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, query, sql):
    n = assert_same(query(spark, sf001), sf001, sql)
    assert n > 0
