"""Which names stores and merchandise codes bore, and when; snapshots under the names of their day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import check_range
from tillroll.operators.backfill import backfill
from tillroll.plans import sql_parts as sql
from tillroll.plans.comparisons import as_of_calendar, dated_lines
from tillroll.plans.jobs import SNAPSHOT_COLUMNS, sales_lines_for, snapshot_store
from tillroll.schema import SALES_DATE, SNAPSHOT_MEASURES
from tillroll.storage import materialize

NAMED_CODES = {
    "store": ("store_code", "store_desc"),
    "directorate": ("directorate_code", "directorate_name"),
    "div": ("div", "divdesc"),
    "cat": ("cat", "catdesc"),
    "subcat": ("subcat", "subcatdesc"),
}


def names_over_time(lines: DataFrame) -> DataFrame:
    """One row per level, code and run of days with one name: ``valid_from``, and ``valid_to`` unless it is the last.

    Case and outer white space make no new name.  A code's name on a day is
    the one that most of its lines bear, the smaller of equals.
    """
    each = [F.struct(F.lit(level).alias("level"), F.col(code).alias("code"), F.upper(F.regexp_replace(desc, r"^\s+|\s+$", "")).alias("name")) for level, (code, desc) in NAMED_CODES.items()]
    columns = [c for pair in NAMED_CODES.values() for c in pair]
    # Lines are counted before they are taken apart into levels.
    counted = lines.groupBy(SALES_DATE, *columns).agg(F.count("*").alias("n")).select(SALES_DATE, "n", F.explode(F.array(*each)).alias("_of"))
    named = counted.select(SALES_DATE, "n", "_of.*").where("code IS NOT NULL AND name != ''")
    daily = named.groupBy("level", "code", SALES_DATE, "name").agg(F.sum("n").alias("n"))
    chosen = daily.groupBy("level", "code", SALES_DATE).agg(F.min(F.struct((-F.col("n")).alias("n"), "name"))["name"].alias("name"))
    order = Window.partitionBy("level", "code").orderBy(SALES_DATE)
    starts = chosen.withColumn("_before", F.lag("name").over(order)).where(~F.col("name").eqNullSafe(F.col("_before")))
    return starts.select("level", "code", "name", F.col(SALES_DATE).alias("valid_from"), F.date_sub(F.lead(SALES_DATE).over(order), 1).alias("valid_to"))


def name_history(spark: SparkSession, root: str) -> DataFrame:
    """Which name each store and merchandise code bore from when to when."""
    return names_over_time(dated_lines(spark, root))


def with_names_of_the_day(rows: DataFrame, history: DataFrame, start, end) -> DataFrame:
    """Rows by as_of (in [start, end]) and codes, each code with the name it bore on as_of; NULL before its first name."""
    lo, hi = check_range(start, end)
    first, last = F.greatest(F.col("valid_from"), F.lit(lo)), F.least(F.col("valid_to"), F.lit(hi))
    held = history.where((F.col("valid_from") <= F.lit(hi)) & (F.coalesce("valid_to", F.lit(hi)) >= F.lit(lo)))
    # Written, so that Spark knows its size and sends it to every task only while it is small.
    daily = materialize(held.select("level", "code", "name", F.explode(F.sequence(first, last)).alias("as_of")), "names")
    for level, (code, desc) in NAMED_CODES.items():
        own = daily.where(F.col("level") == level).select("as_of", F.col("code").alias(code), F.col("name").alias(desc))
        rows = rows.join(own, ["as_of", code], "left")
    return rows


def current_name_snapshot_job(
    spark: SparkSession, root: str, start="2024-12-25", end="2025-01-10", store: str | None = None
) -> DataFrame:
    """Write the YTD and MTD snapshots of [start, end] by codes alone, under the names the codes bore on each as-of date.

    A renamed store or category keeps one row, beside its sales of last year.
    """
    lo, hi = check_range(start, end)
    codes = [*[code for code, _ in NAMED_CODES.values()], "system"]
    rows = backfill(sales_lines_for(spark, root, lo, hi), lo, hi, keys=codes)
    known = names_over_time(dated_lines(spark, root).where(F.col(SALES_DATE) <= F.lit(hi)))
    target = snapshot_store(spark, store)
    target.write(with_names_of_the_day(rows, known, lo, hi), as_of_calendar(spark, lo, hi))
    return target.rows().where(F.col("as_of").between(F.lit(lo), F.lit(hi))).select(*SNAPSHOT_COLUMNS)


_NAMES = " UNION ALL ".join(
    f"SELECT '{level}' AS level, t, {code} AS code, upper({sql.trim_ws(desc)}) AS name FROM l" for level, (code, desc) in NAMED_CODES.items()
)

NAME_HISTORY_SQL = f"""
WITH l AS ({sql.typed_lines()}),
n AS (SELECT level, code, t, name, count(*) AS n FROM ({_NAMES}) WHERE t IS NOT NULL AND code IS NOT NULL AND name <> '' GROUP BY ALL),
d AS (SELECT level, code, t, name FROM n QUALIFY row_number() OVER (PARTITION BY level, code, t ORDER BY n DESC, name) = 1),
s AS (SELECT * FROM d QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY level, code ORDER BY t))
SELECT level, code, name, t AS valid_from, CAST(lead(t) OVER (PARTITION BY level, code ORDER BY t) - INTERVAL 1 DAY AS DATE) AS valid_to FROM s
"""

_NAMED = ", ".join(f"{code}, {level}_h.name AS {desc}" for level, (code, desc) in NAMED_CODES.items())
_HISTORIES = " ".join(
    f"LEFT JOIN h {level}_h ON {level}_h.level = '{level}' AND {level}_h.code = s.{code} AND as_of BETWEEN {level}_h.valid_from AND coalesce({level}_h.valid_to, as_of)"
    for level, (code, _) in NAMED_CODES.items()
)

CURRENT_NAME_SNAPSHOT_JOB_SQL = f"""
WITH h AS ({NAME_HISTORY_SQL}),
s AS ({sql.backfill_sql(("ytd", "mtd"), "2024-12-25", "2025-01-10")})
SELECT period, as_of, {_NAMED}, system, {", ".join(f"CAST(sum({m}) AS DECIMAL(28,4)) AS {m}" for m in SNAPSHOT_MEASURES)}
FROM s {_HISTORIES} GROUP BY ALL
"""
