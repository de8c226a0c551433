"""Column functions: date and measure parsing, window bounds, names."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from tillroll.functions.dates import next_year_position, parse_sales_date, prior_date, two_digit_year
from tillroll.functions.measures import lenient_decimal, strict_sum
from tillroll.functions.names import english_month_name, parsed_as_of, parsed_period, snapshot_name
from tillroll.operators.compare import prior_day, windows

D = dt.date


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-10", D(2024, 3, 10)),
        ("  2024-03-10 ", D(2024, 3, 10)),
        ("2024-03-10 00:00:00", D(2024, 3, 10)),
        ("2024-03-10T08:00", D(2024, 3, 10)),
        ("2024-02-29", D(2024, 2, 29)),
        ("2023-02-29", None),
        ("10/03/2024", None),
        ("2024", None),
        ("2024-3-10", None),
        ("", None),
        ("2024-03-10x", None),
        (None, None),
    ],
)
def test_parse_sales_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_sales_date("t")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("12.5", Decimal("12.5000")),
        (" 475.45 ", Decimal("475.4500")),
        ("-2", Decimal("-2.0000")),
        ("+3.1234", Decimal("3.1234")),
        ("0.612", Decimal("0.6120")),
        ("1,234.56", None),
        ("n/a", None),
        ("", None),
        ("1e3", None),
        ("1.23456", None),
        ("abc", None),
        ("12345678901234567890", None),
        (None, None),
    ],
)
def test_lenient_decimal(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(lenient_decimal("t")).first()[0] == expected


def test_strict_sum_propagates_null(spark):
    df = spark.createDataFrame([("a", 5), ("a", None), ("b", 2), ("b", 2)], "k string, v int")
    got = dict(df.groupBy("k").agg(strict_sum("v", "bigint")).collect())
    assert got == {"a": None, "b": 4}


def test_prior_and_next_year_positions(spark):
    days = [D(2024, 2, 29), D(2025, 2, 28), D(2024, 3, 1), D(2023, 2, 28), D(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", prior_date("d").alias("p"), next_year_position("d").alias("n")).collect()
    table = {r.d: (r.p, r.n) for r in got}
    assert table[D(2024, 2, 29)] == (D(2023, 2, 28), D(2025, 3, 1))
    assert table[D(2025, 2, 28)] == (D(2024, 2, 28), D(2026, 2, 28))
    assert table[D(2023, 2, 28)] == (D(2022, 2, 28), D(2024, 2, 28))
    assert table[D(2024, 12, 31)][1] == D(2025, 12, 31)
    for d in days:
        assert prior_day(d) == table[d][0]


def test_windows_leap_days():
    w = windows("2024-02-29", "mtd")
    assert (w.cur_lo, w.cur_hi, w.prev_lo, w.prev_hi) == (D(2024, 2, 1), D(2024, 2, 29), D(2023, 2, 1), D(2023, 2, 28))
    w = windows("2025-02-28", "mtd")
    assert (w.prev_lo, w.prev_hi) == (D(2024, 2, 1), D(2024, 2, 28))
    w = windows("2000-01-05", "ytd")
    assert w.labels == ("00", "99")


def test_names_round_trip(spark):
    df = spark.createDataFrame(
        [("mtd", D(2024, 3, 10)), ("ytd", D(2000, 1, 1))], "period string, as_of date"
    ).withColumn("name", snapshot_name("period", "as_of"))
    back = df.select("name", parsed_period("name").alias("p"), parsed_as_of("name").alias("d")).collect()
    assert {(r.name, r.p, r.d) for r in back} == {
        ("sales-mtd-2024-03-10.RDS", "mtd", D(2024, 3, 10)),
        ("sales-ytd-2000-01-01.RDS", "ytd", D(2000, 1, 1)),
    }
    odd = spark.createDataFrame(
        [("sales-mtd-2024-02-30.RDS",), ("sales-MTD-2024-02-03.RDS",), ("sales-mtd-2024-02-03.RDS.bak",), ("sales-month-2024-02.RDS",)],
        "name string",
    )
    assert all(r[0] is None for r in odd.select(parsed_as_of("name")).collect())


def test_labels_and_month_names(spark):
    df = spark.createDataFrame([(D(2000, 3, 1),), (D(2024, 12, 31),)], "d date")
    got = df.select(two_digit_year("d"), english_month_name("d")).collect()
    assert [tuple(r) for r in got] == [("00", "March"), ("24", "December")]
