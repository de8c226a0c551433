"""Properties of the backfill against single-date comparisons on random lines."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import lines_frame
from tillroll.operators.backfill import backfill, daily_side_totals, labelled_lines
from tillroll.operators.compare import period_comparison
from tillroll.schema import KEYS, SNAPSHOT_MEASURES
from tillroll.sources.sales_files import typed

DAYS = st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2025, 3, 31))
VALUES = st.one_of(st.none(), st.just("n/a"), st.integers(-500, 500).map(str), st.just(" 12.5 "))
LINE = st.tuples(
    DAYS,
    st.sampled_from(["001", "002", None]),
    st.sampled_from(["POS", None]),
    VALUES,
    st.sampled_from([0, 0, 0, 1]),
)


def _frame(spark, rows):
    out = []
    for d, store, system, value, late in rows:
        label = (d.year + late) % 100
        out.append(
            {
                "source_file": f"sales_article_{label:02d}_0101_r00.csv",
                "tanggal": d.isoformat(),
                "store_code": store,
                "system": system,
                "netsales": value,
                "qty": value,
            }
        )
    return typed(lines_frame(spark, out))


def _rows(df):
    cols = [*KEYS, *SNAPSHOT_MEASURES]
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def _files_of(lines, as_of: dt.date):
    labels = [f"sales_article_{as_of.year % 100:02d}", f"sales_article_{(as_of.year - 1) % 100:02d}"]
    return lines.where(F.col("source_file").startswith(labels[0]) | F.col("source_file").startswith(labels[1]))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(LINE, min_size=1, max_size=40), start=DAYS, span=st.integers(0, 6))
def test_backfill_equals_comparison_at_each_date(spark, rows, start, span):
    lines = _frame(spark, rows).cache()
    end = start + dt.timedelta(days=span)
    bf = backfill(lines, start, end).cache()
    for i in range(span + 1):
        d = start + dt.timedelta(days=i)
        for period in ("ytd", "mtd"):
            got = bf.where((F.col("period") == period) & (F.col("as_of") == d))
            want = period_comparison(_files_of(lines, d), d, period)
            assert _rows(got) == _rows(want), (period, d)


def test_ytd_equals_mtd_in_january(spark):
    rows = [(dt.date(2024, 1, d), "001", None, str(d), 0) for d in range(1, 20)]
    rows += [(dt.date(2023, 1, d), "002", "POS", str(d), 0) for d in range(1, 20)]
    lines = _frame(spark, rows)
    bf = backfill(lines, "2024-01-01", "2024-01-31")
    ytd = bf.where(F.col("period") == "ytd").drop("period")
    mtd = bf.where(F.col("period") == "mtd").drop("period")
    assert ytd.exceptAll(mtd).count() == 0 and mtd.exceptAll(ytd).count() == 0


def test_result_does_not_depend_on_partitioning(spark):
    rows = [(dt.date(2024, 2, 1) + dt.timedelta(days=i % 40), ["001", "002", None][i % 3], None, str(i), i % 5 == 0) for i in range(200)]
    rows = [(d, s, y, v, int(late)) for d, s, y, v, late in rows]
    lines = _frame(spark, rows)
    a = backfill(lines, "2024-02-20", "2024-03-05")
    width = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    b = backfill(lines.repartition(7), "2024-02-20", "2024-03-05")
    b = spark.createDataFrame(b.collect(), b.schema)
    spark.conf.set("spark.sql.shuffle.partitions", width)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    keys = ["period", "as_of", *KEYS]
    assert a.groupBy(*keys).count().where("count > 1").count() == 0


@pytest.mark.parametrize(
    ("start", "end"),
    [
        ("2024-02-29", "2024-03-01"),
        ("2025-02-27", "2025-03-02"),
        ("2025-03-01", "2025-03-01"),
        ("2024-12-30", "2025-01-02"),
        ("2024-02-10", "2025-03-05"),
    ],
)
def test_opening_balances_at_leap_days_and_across_new_year(spark, start, end):
    first = dt.date(2023, 1, 1)
    rows = [(first + dt.timedelta(days=i), "001", None, str(i + 1), 0) for i in range(820)]
    lines = _frame(spark, rows).cache()
    bf = backfill(lines, start, end).cache()
    for day in {start, end, "2025-01-01", "2025-02-28"}:
        if start <= day <= end:
            d = dt.date.fromisoformat(day)
            for period in ("ytd", "mtd"):
                got = bf.where((F.col("period") == period) & (F.col("as_of") == d))
                assert _rows(got) == _rows(period_comparison(_files_of(lines, d), d, period)), (period, d)


def test_a_short_range_keeps_few_rows_per_group(spark):
    first = dt.date(2024, 1, 1)
    lines = labelled_lines(_frame(spark, [(first + dt.timedelta(days=i), "001", None, "1", 0) for i in range(500)]))
    lo, hi = dt.date(2025, 3, 11), dt.date(2025, 3, 15)
    # Five days of each year, and for each year the days of March before them and the months before March.
    assert daily_side_totals(lines, lo, hi).count() == 2 * (5 + 2)
    assert daily_side_totals(lines, lo, hi, periods=("mtd",)).count() == 2 * (5 + 1)
