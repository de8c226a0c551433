"""Days on which a store sold far more or less than usual."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.plans import sql_parts as sql
from tillroll.plans.comparisons import dated_lines
from tillroll.schema import SALES_DATE, TOTAL_TYPE


def unusual_sales_days(spark: SparkSession, root: str, factor: float = 5.0) -> DataFrame:
    """Days whose net sales lie more than ``factor`` spreads from what the store usually sells on that weekday.

    Usual is the median over the store's days of that weekday, the spread the
    median distance from it, so that the unusual days themselves hardly count.
    Lines are summed per store and day first; a store has one row per day.
    """
    days = dated_lines(spark, root).groupBy("store_code", SALES_DATE).agg(F.sum("netsales").cast(TOTAL_TYPE).alias("netsales"))
    alike = Window.partitionBy("store_code", F.dayofweek(SALES_DATE))
    sold = F.col("netsales").cast("double")
    away = F.abs(sold - F.col("expected"))
    known = days.where("netsales IS NOT NULL").withColumn("expected", F.median(sold).over(alike))
    judged = known.withColumn("spread", F.median(away).over(alike))
    return judged.where((F.col("spread") > 0) & (away > factor * F.col("spread"))).select("store_code", SALES_DATE, "netsales", "expected", "spread")


UNUSUAL_SALES_DAYS_SQL = f"""
WITH d AS (SELECT store_code, t AS sales_date, CAST(sum(netsales) AS DECIMAL(38,4)) AS netsales FROM ({sql.typed_lines()}) WHERE t IS NOT NULL GROUP BY ALL),
e AS (SELECT *, median(CAST(netsales AS DOUBLE)) OVER (PARTITION BY store_code, dayofweek(sales_date)) AS expected FROM d WHERE netsales IS NOT NULL),
s AS (SELECT *, median(abs(CAST(netsales AS DOUBLE) - expected)) OVER (PARTITION BY store_code, dayofweek(sales_date)) AS spread FROM e)
SELECT * FROM s WHERE spread > 0 AND abs(CAST(netsales AS DOUBLE) - expected) > 5 * spread
"""
