"""Forecasts of each store's daily sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date
from tillroll.plans.comparisons import dated_lines
from tillroll.schema import SALES_DATE, TOTAL_TYPE


def forecast_sales(lines: DataFrame, cutoff, horizon: int = 28, weeks: int = 26, recent: int = 8, prior_weeks: float = 4.0) -> DataFrame:
    """Net sales expected of each store on each of the ``horizon`` days after ``cutoff``.

    A store's level is its mean day over the last ``recent`` weeks.  Its
    weekdays differ from that as they did over the last ``weeks`` weeks, drawn
    towards the mean of all weekdays as if ``prior_weeks`` more weeks had
    shown no difference, so that a few large sales do not shape a weekday.  Days
    without sales count as zero; a store silent for that long is expected to
    sell nothing.  Only lines dated up to ``cutoff`` are used.
    """
    last = as_date(cutoff)
    day, sold = F.col(SALES_DATE), F.col("netsales").cast("double")
    seen = lines.where(day.isNotNull() & (day <= F.lit(last)) & F.col("store_code").isNotNull())
    daily = seen.groupBy("store_code", SALES_DATE).agg(F.sum("netsales").cast(TOTAL_TYPE).alias("netsales"))

    def over(length: int):
        return F.when(day > F.lit(last - dt.timedelta(weeks=length)), sold)

    def total(amount):
        return F.coalesce(F.sum(amount), F.lit(0.0))

    weekdays = [total(F.when(F.weekday(SALES_DATE) == d, over(weeks))) for d in range(7)]
    stores = daily.groupBy("store_code").agg((total(over(recent)) / (7 * recent)).alias("level"), (total(over(weeks)) / (7 * weeks)).alias("mean"), F.array(*weekdays).alias("weekdays"))
    ahead = F.explode(F.sequence(F.lit(last + dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=horizon)))).alias(SALES_DATE)
    usual = F.get("weekdays", F.weekday(SALES_DATE))
    difference = (usual - weeks * F.col("mean")) / (weeks + prior_weeks)
    return stores.select("*", ahead).select("store_code", SALES_DATE, (F.col("level") + difference).alias("forecast"))


def store_sales_forecast(spark: SparkSession, root: str, cutoff="2025-05-31", horizon: int = 28) -> DataFrame:
    """Daily net sales expected of each store in the ``horizon`` days after ``cutoff``."""
    return forecast_sales(dated_lines(spark, root), cutoff, horizon)
