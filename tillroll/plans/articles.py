"""Reports on single articles."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import check_range, parse_sales_date
from tillroll.functions.measures import lenient_decimal
from tillroll.operators.backfill import carry_forward, each_date, needed_years, range_events
from tillroll.operators.compare import windows
from tillroll.plans import sql_parts as sql
from tillroll.schema import DATE_TEXT, PERIODS, SALES_DATE, SOURCE_FILE, SUM_TYPE
from tillroll.sources.sales_files import is_file_of


def article_lines(lines: DataFrame, years: Iterable[int]) -> DataFrame:
    """Dated lines of the years' exports: codes, article, net sales and quantity."""
    codes = ["store_code", "directorate_code", "div", "cat", "subcat", "article_code"]
    values = [lenient_decimal(m).alias(m) for m in ("netsales", "qty")]
    read = lines.where(is_file_of(SOURCE_FILE, years)).select(SOURCE_FILE, parse_sales_date(DATE_TEXT).alias(SALES_DATE), *codes, *values)
    return read.where(F.col(SALES_DATE).isNotNull())


def best_seller_report(spark: SparkSession, root: str, as_of="2025-02-28", top: int = 10) -> DataFrame:
    """The ``top`` articles of each store and category by net sales, year and month to date, with their rank a year earlier.

    Both periods come from one scan.  Articles are summed up before they are
    ranked, so a ranking holds each article of a store's category once.
    """
    sums, day = [], F.col(SALES_DATE)
    for period in PERIODS:
        w = windows(as_of, period)
        for side, on in (("cur", day.between(F.lit(w.cur_lo), F.lit(w.cur_hi))), ("prev", day.between(F.lit(w.prev_lo), F.lit(w.prev_hi)))):
            sums += [F.sum(F.when(on, F.col(m))).cast(SUM_TYPE).alias(f"{m}_{side}_{period}") for m in ("netsales", "qty")]
    group = ["store_code", "cat", "article_code"]
    lines = article_lines(tables.lines(spark, root), w.years).where(F.col("article_code").isNotNull())
    amounts = ["netsales_cur", "netsales_prev", "qty_cur"]
    each = F.explode(F.array(*[F.struct(F.lit(p).alias("period"), *[F.col(f"{a}_{p}").alias(a) for a in amounts]) for p in PERIODS]))
    sold = lines.groupBy(*group).agg(*sums).select(*group, each.alias("_of")).select(*group, "_of.*")

    def rank(amount: str):
        order = Window.partitionBy("period", "store_code", "cat").orderBy(F.col(amount).desc_nulls_last(), "article_code")
        return F.when(F.col(amount).isNotNull(), F.row_number().over(order))

    ranked = sold.withColumn("rank_prev", rank("netsales_prev")).withColumn("rank", rank("netsales_cur")).where(F.col("rank") <= top)
    return ranked.select("period", "store_code", "cat", "rank", "article_code", "qty_cur", "netsales_cur", "netsales_prev", "rank_prev")


def article_range(lines: DataFrame, start, end) -> DataFrame:
    """How many different articles each store and the chain sold, year and month to date, for every as-of date of [start, end].

    An article counts from the first day of the period on which it sold, so
    the counts are exact running totals: no date looks at its articles again.
    Stores are summed up to the chain from those first days.
    """
    lo, hi = check_range(start, end)
    unit = ["period", "_anchor", "store_code", "article_code"]
    sold = range_events(lines, lo, hi, keys=unit[2:], measures=[])
    first = [F.min(F.when(F.col(f"_n_{side}") > 0, F.col("_pos"))).alias(side) for side in ("cur", "prev")]
    by_store = sold.groupBy(*unit).agg(*first).withColumn("scope", F.lit("store"))
    # Rows of no article keep their store in the report, with nothing to count.
    by_chain = by_store.groupBy("period", "_anchor", "article_code").agg(F.min("cur").alias("cur"), F.min("prev").alias("prev"))
    both = by_store.unionByName(by_chain.withColumn("scope", F.lit("chain")).withColumn("store_code", F.lit(None).cast("string")))
    named = F.col("article_code").isNotNull()
    sides = [F.struct(F.col(s).alias("_pos"), *[(named & F.lit(s == t)).cast("int").alias(t) for t in ("cur", "prev")]) for s in ("cur", "prev")]
    keys = ["scope", "store_code"]
    starts = both.select("period", "_anchor", *keys, F.inline(F.array(*sides))).where("_pos IS NOT NULL")
    new = starts.groupBy("period", "_anchor", *keys, "_pos").agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"))
    return each_date(carry_forward(new, lo, hi, keys, {f"n_articles_{s}": (s, "bigint") for s in ("cur", "prev")}))


def article_range_report(spark: SparkSession, root: str, start="2024-02-26", end="2024-03-03") -> DataFrame:
    """Different articles sold per store and in the whole chain, beside last year, for every as-of date of [start, end]."""
    return article_range(article_lines(tables.lines(spark, root), needed_years(start, end)), start, end)


def _best_sellers_sql(period: str, cur: str, prev: str) -> str:
    return f"""
SELECT '{period}' AS period, store_code, cat, article_code, CAST(sum(q) FILTER (t BETWEEN {cur}) AS DECIMAL(28,4)) AS qty_cur,
       CAST(sum(s) FILTER (t BETWEEN {cur}) AS DECIMAL(28,4)) AS netsales_cur, CAST(sum(s) FILTER (t BETWEEN {prev}) AS DECIMAL(28,4)) AS netsales_prev
FROM l WHERE article_code IS NOT NULL GROUP BY ALL"""


BEST_SELLER_REPORT_SQL = f"""
WITH l AS (SELECT {sql.sales_date()} AS t, store_code, cat, article_code, {sql.value("netsales")} AS s, {sql.value("qty")} AS q
           FROM article_sales WHERE {sql.year_file(2025)} OR {sql.year_file(2024)}),
a AS ({_best_sellers_sql("ytd", "DATE '2025-01-01' AND DATE '2025-02-28'", "DATE '2024-01-01' AND DATE '2024-02-28'")}
      UNION ALL {_best_sellers_sql("mtd", "DATE '2025-02-01' AND DATE '2025-02-28'", "DATE '2024-02-01' AND DATE '2024-02-28'")}),
p AS (SELECT period, store_code, cat, article_code, row_number() OVER (PARTITION BY period, store_code, cat ORDER BY netsales_prev DESC, article_code) AS rank_prev
      FROM a WHERE netsales_prev IS NOT NULL),
c AS (SELECT *, row_number() OVER (PARTITION BY period, store_code, cat ORDER BY netsales_cur DESC, article_code) AS rank FROM a WHERE netsales_cur IS NOT NULL)
SELECT c.period, c.store_code, c.cat, CAST(rank AS INT) AS rank, c.article_code, qty_cur, netsales_cur, netsales_prev, CAST(rank_prev AS INT) AS rank_prev
FROM c LEFT JOIN p ON c.period = p.period AND c.store_code IS NOT DISTINCT FROM p.store_code AND c.cat IS NOT DISTINCT FROM p.cat AND c.article_code = p.article_code
WHERE rank <= 10
"""

_RANGE_COUNTS = """count(DISTINCT article_code) FILTER (t BETWEEN cur_lo AND as_of) AS n_articles_cur,
       count(DISTINCT article_code) FILTER (t BETWEEN prev_lo AND prev_hi) AS n_articles_prev"""

ARTICLE_RANGE_REPORT_SQL = f"""
WITH cal AS ({sql.calendar("2024-02-26", "2024-03-03")}),
b AS (SELECT period, as_of, CAST(date_trunc(unit, as_of) AS DATE) AS cur_lo, CAST(date_trunc(unit, as_of) - INTERVAL 1 YEAR AS DATE) AS prev_lo,
             {sql.prior("as_of")} AS prev_hi FROM cal, (VALUES ('ytd', 'year'), ('mtd', 'month')) p(period, unit)),
l AS (SELECT {sql.sales_date()} AS t, store_code, article_code FROM article_sales WHERE {sql.year_file(2024)} OR {sql.year_file(2023)}),
j AS (SELECT * FROM b JOIN l ON t BETWEEN cur_lo AND as_of OR t BETWEEN prev_lo AND prev_hi)
SELECT period, as_of, 'store' AS scope, store_code, {_RANGE_COUNTS} FROM j GROUP BY ALL
UNION ALL SELECT period, as_of, 'chain', NULL, {_RANGE_COUNTS} FROM j GROUP BY ALL
"""
