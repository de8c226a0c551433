"""Calendars of a run: as-of days, months, window bounds, snapshot names, defaults.

A missing bound defaults to the data's own span.  Such bounds are computed
inside the plan by a one-row aggregate and checked there with
``raise_error``, so the query fails, rather than counting backwards, when
start is after end; explicit bounds are checked before anything is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import as_date, as_month, check_range, parse_sales_date, two_digit_year, utc_date
from tillroll.functions.names import month_text, parsed_as_of, parsed_period, snapshot_name
from tillroll.plans import sql_parts as sql
from tillroll.schema import PERIODS


def _checked_sequence(lo: Column, hi: Column, step: str) -> Column:
    return (
        F.when(lo.isNull() | hi.isNull(), F.raise_error(F.lit("calendar: no data to take a missing bound from")))
        .when(lo > hi, F.raise_error(F.concat(F.lit("calendar: start "), lo.cast("string"), F.lit(" is after end "), hi.cast("string"))))
        .otherwise(F.sequence(lo, hi, F.expr(f"interval 1 {step}")))
    )


def days_between(spark: SparkSession, start, end, name: str = "day") -> DataFrame:
    """One row per day of [start, end], spread over Spark partitions."""
    lo, hi = check_range(start, end)
    return spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias(name))


def _sales_day_bounds(spark: SparkSession, root: str, start, end) -> DataFrame:
    """One row (lo, hi): given bounds, missing ones from the dates of all landed lines, archived ones included."""
    day = parse_sales_date("tanggal")
    agg = tables.lines(spark, root).agg(F.min(day).alias("lo"), F.max(day).alias("hi"))
    lo = F.lit(as_date(start)) if start is not None else F.col("lo")
    hi = F.lit(as_date(end)) if end is not None else F.col("hi")
    return agg.select(lo.alias("lo"), hi.alias("hi"))


def as_of_days(spark: SparkSession, root: str, start=None, end=None, name: str = "as_of") -> DataFrame:
    """The as-of days of a run: [start, end], missing bounds from the sales data."""
    if start is not None and end is not None:
        return days_between(spark, start, end, name)
    b = _sales_day_bounds(spark, root, start, end)
    return b.select(F.explode(_checked_sequence(F.col("lo"), F.col("hi"), "day")).alias(name))


def day_calendar(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Every day from start to end, by default the whole span of the sales data."""
    return as_of_days(spark, root, start, end, name="day")


def period_bounds(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """YTD and MTD window bounds for each as-of date, 29 February handled."""
    d = F.col("as_of")
    return as_of_days(spark, root, start, end).select(
        "as_of",
        F.add_months(d, -12).alias("prior_as_of"),
        F.trunc(d, "year").alias("ytd_cur_lo"),
        F.add_months(F.trunc(d, "year"), -12).alias("ytd_prev_lo"),
        F.trunc(d, "month").alias("mtd_cur_lo"),
        F.add_months(F.trunc(d, "month"), -12).alias("mtd_prev_lo"),
    )


def snapshot_name_build(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The snapshot file name of each period and as-of date."""
    days = as_of_days(spark, root, start, end)
    per = days.select(F.explode(F.array(*[F.lit(p) for p in PERIODS])).alias("period"), "as_of")
    return per.select("period", "as_of", snapshot_name("period", "as_of").alias("file_name"))


def months_between(spark: SparkSession, first, last) -> DataFrame:
    """One row per month of [first, last]: month_start and its yyyy-MM text."""
    lo, hi = as_month(first), as_month(last)
    check_range(lo, hi, "month range")
    n = (hi.year - lo.year) * 12 + hi.month - lo.month + 1
    starts = spark.range(n).select(F.add_months(F.lit(lo), F.col("id").cast("int")).alias("month_start"))
    return starts.select("month_start", month_text("month_start").alias("month"))


def month_calendar(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """Months from the one containing start to the one containing end.

    Missing bounds come from the earliest and latest MTD snapshot date.
    """
    if start is not None and end is not None:
        lo, hi = check_range(start, end)
        return months_between(spark, lo, hi)
    listing = tables.snapshot_files(spark, root)
    mtd = listing.select(parsed_period("file_name").alias("period"), parsed_as_of("file_name").alias("as_of"))
    agg = mtd.where(F.col("period") == "mtd").agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi"))
    lo = F.lit(as_date(start)) if start is not None else F.col("lo")
    hi = F.lit(as_date(end)) if end is not None else F.col("hi")
    # The dates themselves are compared, so a start after the end fails within one month too.
    seq = F.when(lo > hi, _checked_sequence(lo, hi, "month")).otherwise(_checked_sequence(F.trunc(lo, "month"), F.trunc(hi, "month"), "month"))
    starts = agg.select(F.explode(seq).alias("month_start"))
    return starts.select("month_start", month_text("month_start").alias("month"))


def run_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Default as-of date and year labels of the daily run of each delivery day."""
    days = tables.files(spark, root).select(utc_date("delivered_at").alias("run_date")).distinct()
    as_of = F.date_sub(F.col("run_date"), 1)
    return days.select(
        as_of.alias("as_of"),
        two_digit_year(as_of).alias("cur_label"),
        two_digit_year(F.add_months(as_of, -12)).alias("prev_label"),
    )


# Reference SQL (DuckDB) at the default parameters.

_SPAN = f"(SELECT min(t) AS lo, max(t) AS hi FROM ({sql.typed_lines('true')}) WHERE t IS NOT NULL)"

_SPAN_DAYS = f"SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS as_of FROM {_SPAN}"

DAY_CALENDAR_SQL = f"SELECT as_of AS day FROM ({_SPAN_DAYS})"

PERIOD_BOUNDS_SQL = f"""
SELECT as_of, {sql.prior('as_of')} AS prior_as_of,
       CAST(date_trunc('year', as_of) AS DATE) AS ytd_cur_lo,
       CAST(date_trunc('year', as_of) - INTERVAL 1 YEAR AS DATE) AS ytd_prev_lo,
       CAST(date_trunc('month', as_of) AS DATE) AS mtd_cur_lo,
       CAST(date_trunc('month', as_of) - INTERVAL 1 YEAR AS DATE) AS mtd_prev_lo
FROM ({_SPAN_DAYS})
"""

SNAPSHOT_NAME_BUILD_SQL = f"""
SELECT p.period, d.as_of, 'sales-' || p.period || '-' || strftime(d.as_of, '%Y-%m-%d') || '.RDS' AS file_name
FROM ({_SPAN_DAYS}) d, (VALUES ('ytd'), ('mtd')) p(period)
"""

MONTH_CALENDAR_SQL = """
WITH m AS (
  SELECT CAST(TRY_STRPTIME(regexp_extract(file_name, '^sales-mtd-(\\d{4}-\\d{2}-\\d{2})\\.RDS$', 1), '%Y-%m-%d') AS DATE) AS d
  FROM snapshot_files)
SELECT CAST(g AS DATE) AS month_start, strftime(g, '%Y-%m') AS month
FROM (SELECT unnest(generate_series(date_trunc('month', min(d)), date_trunc('month', max(d)), INTERVAL 1 MONTH)) AS g
      FROM m WHERE d IS NOT NULL)
"""

RUN_DEFAULTS_SQL = """
WITH t AS (SELECT DISTINCT CAST(DATE '1970-01-01' + CAST(floor(epoch_us(delivered_at) / 86400000000) AS INTEGER) AS DATE) AS run_date
           FROM sales_files)
SELECT CAST(run_date - 1 AS DATE) AS as_of,
       lpad(CAST(year(run_date - 1) % 100 AS VARCHAR), 2, '0') AS cur_label,
       lpad(CAST((year(run_date - 1) - 1) % 100 AS VARCHAR), 2, '0') AS prev_label
FROM t
"""
