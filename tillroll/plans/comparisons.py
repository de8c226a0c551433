"""Sales reports over a data folder: filters, sums and period comparisons.

Each function takes a SparkSession and the data folder (see
:mod:`tillroll.tables`) plus its own parameters, and returns a lazy
DataFrame.  The default parameters are example dates inside the span of the
sales data; callers pass their own.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import as_date, check_range
from tillroll.operators.aggregate import filter_period, grouped_sum as sum_by_keys, side_by_side
from tillroll.operators.backfill import backfill, needed_years
from tillroll.operators.compare import key_status, period_comparison, windows, year_labelled
from tillroll.operators.order import with_position
from tillroll.plans import sql_parts as sql
from tillroll.schema import KEYS, MEASURES, PERIODS, SALES_DATE, SUM_TYPE, TOTAL_TYPE, VALUE_TYPE
from tillroll.sources.sales_files import all_sales_lines, is_year_file, typed

# Sales lines that one task sums per day and group; their totals take a few hundred MB of memory.
LINES_PER_TASK = 250_000


def year_lines(spark: SparkSession, root: str, years: Iterable[int]) -> DataFrame:
    """Typed lines of the top-level files of the given years (none if absent)."""
    raw = tables.lines(spark, root)
    cond = F.lit(False)
    for y in sorted(set(years)):
        cond = cond | is_year_file("source_file", y)
    return typed(raw.where(cond))


def dated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed lines of every top-level sales export that carry a date."""
    return all_sales_lines(tables.lines(spark, root)).where(F.col(SALES_DATE).isNotNull())


def period_filter(spark: SparkSession, root: str, lo="2024-02-01", hi="2024-02-29") -> DataFrame:
    """Lines dated in [lo, hi] of every top-level export: keys and values."""
    df = filter_period(all_sales_lines(tables.lines(spark, root)), lo, hi)
    return df.select(*KEYS, *[F.col(m).cast(VALUE_TYPE).alias(m) for m in MEASURES])


def grouped_sum(spark: SparkSession, root: str, lo="2024-02-01", hi="2024-02-29") -> DataFrame:
    """The six measures summed by the eleven keys over [lo, hi]."""
    return sum_by_keys(period_filter(spark, root, lo, hi))


def null_safe_align(
    spark: SparkSession,
    root: str,
    prev_lo="2024-01-01",
    prev_hi="2024-01-31",
    cur_lo="2025-01-01",
    cur_hi="2025-01-31",
) -> DataFrame:
    """Two separately summed ranges side by side on all keys, NULL matching NULL."""
    day = F.col(SALES_DATE)
    cur, prev = (day.between(F.lit(as_date(lo)), F.lit(as_date(hi))) for lo, hi in ((cur_lo, cur_hi), (prev_lo, prev_hi)))
    return side_by_side(all_sales_lines(tables.lines(spark, root)), cur, prev)


def comparison(spark: SparkSession, root: str, period: str, as_of, with_counts: bool = False) -> DataFrame:
    """YTD or MTD sums as of a date beside the same span of the year before.

    Reads the files of the as-of year and the year before; each line's date
    alone decides its window.
    """
    w = windows(as_of, period)
    return period_comparison(year_lines(spark, root, w.years), w.as_of, period, with_counts=with_counts)


def ytd_comparison(spark: SparkSession, root: str, as_of="2024-02-29") -> DataFrame:
    """Year-to-date by store and hierarchy, beside the same span last year."""
    return comparison(spark, root, "ytd", as_of)


def mtd_comparison(spark: SparkSession, root: str, as_of="2025-02-28") -> DataFrame:
    """Month-to-date by store and hierarchy, beside the same span last year."""
    return comparison(spark, root, "mtd", as_of)


def year_labelled_comparison(spark: SparkSession, root: str, period="ytd", as_of="2024-03-10") -> DataFrame:
    """A comparison in the export layout: two-digit years in the measure names."""
    return year_labelled(comparison(spark, root, period, as_of), as_of)


def comparison_key_status(spark: SparkSession, root: str, period="ytd", as_of="2025-01-15") -> DataFrame:
    """Whether each group of a comparison sold in both years or in one only."""
    df = comparison(spark, root, period, as_of, with_counts=True)
    return df.select(*KEYS, key_status("n_cur", "n_prev").alias("status"))


def key_order(spark: SparkSession, root: str, as_of="2024-03-10") -> DataFrame:
    """Groups of a YTD comparison numbered in key order, NULLs after values."""
    groups = ytd_comparison(spark, root, as_of).select(*KEYS)
    ranked = with_position(groups, [F.asc_nulls_last(k) for k in KEYS])
    return ranked.select("position", *KEYS)


def period_backfill(spark: SparkSession, root: str, start, end, periods=PERIODS, with_counts=False) -> DataFrame:
    """Comparison rows of every as-of date in [start, end], tagged with period and as_of."""
    lo, hi = check_range(start, end)
    lines = year_lines(spark, root, needed_years(lo, hi))
    return backfill(lines, lo, hi, periods=periods, with_counts=with_counts)


def ytd_backfill(spark: SparkSession, root: str, start="2024-02-20", end="2024-03-10") -> DataFrame:
    """YTD comparisons for every as-of date of a range."""
    return period_backfill(spark, root, start, end, ("ytd",))


def mtd_backfill(spark: SparkSession, root: str, start="2025-02-20", end="2025-03-05") -> DataFrame:
    """MTD comparisons for every as-of date of a range."""
    return period_backfill(spark, root, start, end, ("mtd",))


def as_of_calendar(spark: SparkSession, start, end, periods=PERIODS) -> DataFrame:
    """One row per period and as-of date of [start, end]."""
    lo, hi = check_range(start, end)
    days = spark.range((hi - lo).days + 1).select(F.date_add(F.lit(lo), F.col("id").cast("int")).alias("as_of"))
    return days.select(F.explode(F.array(*[F.lit(p) for p in periods])).alias("period"), "as_of")


def comparison_summary(spark: SparkSession, root: str, start="2024-02-25", end="2024-03-05") -> DataFrame:
    """Per period and as-of date: groups in both years or one only, and net sales totals."""
    rows = period_backfill(spark, root, start, end, with_counts=True)
    both = (F.col("n_cur") > 0) & (F.col("n_prev") > 0)
    summary = rows.groupBy("period", "as_of").agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.count(F.when(both, 1)).alias("n_both"),
        F.count(F.when((F.col("n_cur") > 0) & ~both, 1)).alias("n_cur_only"),
        F.count(F.when((F.col("n_prev") > 0) & ~both, 1)).alias("n_prev_only"),
        F.sum("netsales_cur").cast(TOTAL_TYPE).alias("netsales_cur"),
        F.sum("netsales_prev").cast(TOTAL_TYPE).alias("netsales_prev"),
    )
    out = as_of_calendar(spark, start, end).join(summary, ["period", "as_of"], "left")
    return out.select(
        "period",
        "as_of",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_groups", "n_both", "n_cur_only", "n_prev_only")],
        "netsales_cur",
        "netsales_prev",
    )


def summing_tasks(lines: DataFrame) -> int:
    """Tasks over which to spread the sums of ``lines``: more for more lines, so that none needs more memory, and at least one per core."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, -(-lines.count() // LINES_PER_TASK))


def daily_totals(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """Measures summed per date and group of typed, dated lines.

    The groups are spread over ``tasks`` tasks; without it, the lines are counted first.
    """
    # Few lines share a date and group, so sums taken before the shuffle would fill memory and save nothing.
    # All days of a group meet in one task, so that running totals need no second shuffle.
    return sum_by_keys(lines.repartition(tasks or summing_tasks(lines), *KEYS), keys=[SALES_DATE, *KEYS])


def daily_key_totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals per day and group over every top-level export, any year label."""
    # The landed table is counted as it lies, which reads none of its columns.
    return daily_totals(dated_lines(spark, root), summing_tasks(tables.lines(spark, root)))


def running_totals(daily: DataFrame) -> DataFrame:
    """Running year-to-date sums per group on each day it sold, restarting each year."""
    w = (
        Window.partitionBy(*KEYS, F.year(SALES_DATE))
        .orderBy(SALES_DATE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.select(SALES_DATE, *KEYS, *[F.sum(m).over(w).cast(SUM_TYPE).alias(m) for m in MEASURES])


def running_ytd_totals(spark: SparkSession, root: str) -> DataFrame:
    """Running year-to-date totals per group on each day it sold."""
    return running_totals(daily_key_totals(spark, root))


# Reference SQL (DuckDB) for the reports above, at their default parameters.

YTD_COMPARISON_SQL = sql.comparison_sql("ytd", "2024-02-29")

MTD_COMPARISON_SQL = sql.comparison_sql("mtd", "2025-02-28")

YEAR_LABELLED_COMPARISON_SQL = (
    f"SELECT {sql.KEY_LIST}, "
    + ", ".join(f"{m}_cur AS {m}24, {m}_prev AS {m}23" for m in MEASURES)
    + f" FROM ({sql.comparison_sql('ytd', '2024-03-10')})"
)

COMPARISON_KEY_STATUS_SQL = f"""
SELECT {sql.KEY_LIST},
       CASE WHEN n_cur > 0 AND n_prev > 0 THEN 'both'
            WHEN n_cur > 0 THEN 'current_only' ELSE 'previous_only' END AS status
FROM ({sql.comparison_sql('ytd', '2025-01-15', counts=True)})
"""

KEY_ORDER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {", ".join(f"{k} ASC NULLS LAST" for k in KEYS)}) AS BIGINT) AS position,
       {sql.KEY_LIST}
FROM ({sql.comparison_sql('ytd', '2024-03-10')})
"""

YTD_BACKFILL_SQL = sql.backfill_sql(("ytd",), "2024-02-20", "2024-03-10")

MTD_BACKFILL_SQL = sql.backfill_sql(("mtd",), "2025-02-20", "2025-03-05")

COMPARISON_SUMMARY_SQL = f"""
WITH r AS ({sql.backfill_sql(("ytd", "mtd"), "2024-02-25", "2024-03-05", counts=True)}),
s AS (SELECT period, as_of, count(*) AS n_groups,
             count(*) FILTER (WHERE n_cur > 0 AND n_prev > 0) AS n_both,
             count(*) FILTER (WHERE n_cur > 0 AND n_prev = 0) AS n_cur_only,
             count(*) FILTER (WHERE n_cur = 0 AND n_prev > 0) AS n_prev_only,
             CAST(sum(netsales_cur) AS DECIMAL(38,4)) AS netsales_cur,
             CAST(sum(netsales_prev) AS DECIMAL(38,4)) AS netsales_prev
      FROM r GROUP BY ALL),
c AS (SELECT p.period, d.as_of FROM ({sql.calendar("2024-02-25", "2024-03-05")}) d,
      (VALUES ('ytd'), ('mtd')) p(period))
SELECT c.period, c.as_of,
       CAST(coalesce(n_groups, 0) AS BIGINT) AS n_groups, CAST(coalesce(n_both, 0) AS BIGINT) AS n_both,
       CAST(coalesce(n_cur_only, 0) AS BIGINT) AS n_cur_only, CAST(coalesce(n_prev_only, 0) AS BIGINT) AS n_prev_only,
       netsales_cur, netsales_prev
FROM c LEFT JOIN s ON c.period = s.period AND c.as_of = s.as_of
"""

DAILY_KEY_TOTALS_SQL = f"""
SELECT t AS sales_date, {sql.KEY_LIST}, {sql.sums()}
FROM ({sql.typed_lines()}) WHERE t IS NOT NULL GROUP BY ALL
"""

RUNNING_YTD_TOTALS_SQL = f"""
SELECT sales_date, {sql.KEY_LIST}, """ + ", ".join(
    f"CAST(sum({m}) OVER (PARTITION BY {sql.KEY_LIST}, year(sales_date) ORDER BY sales_date) AS DECIMAL(28,4)) AS {m}"
    for m in MEASURES
) + f" FROM ({DAILY_KEY_TOTALS_SQL})"


def _period_filter_sql(lo: str, hi: str) -> str:
    return (
        f"SELECT {sql.KEY_LIST}, {', '.join(MEASURES)} FROM ({sql.typed_lines()}) "
        f"WHERE t BETWEEN DATE '{lo}' AND DATE '{hi}'"
    )


def _grouped_sum_sql(lo: str, hi: str) -> str:
    return f"SELECT {sql.KEY_LIST}, {sql.sums()} FROM ({_period_filter_sql(lo, hi)}) GROUP BY ALL"


PERIOD_FILTER_SQL = _period_filter_sql("2024-02-01", "2024-02-29")

GROUPED_SUM_SQL = _grouped_sum_sql("2024-02-01", "2024-02-29")

NULL_SAFE_ALIGN_SQL = f"""
SELECT {sql.coalesced_keys('c', 'p')}, {sql.side_select('c', 'p')}
FROM ({_grouped_sum_sql("2025-01-01", "2025-01-31")}) c
FULL OUTER JOIN ({_grouped_sum_sql("2024-01-01", "2024-01-31")}) p ON {sql.null_safe_on('c', 'p')}
"""
