"""Monthly report from month-to-date snapshots.

MTD snapshots are cumulative, so a month's report comes from one snapshot:
the listed one with the latest as-of date in the month, whether or not it
holds rows.  Only the listing (one row per file) is used to choose it; the
snapshot rows are then semi-joined to the chosen files, narrowed to the
three reported measures and summed strictly by the keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_month
from tillroll.functions.measures import strict_sum
from tillroll.functions.names import english_month_name, parsed_as_of, parsed_period
from tillroll.schema import KEYS, MONTHLY_MEASURES, SNAPSHOT_MEASURES, monthly_columns

_MONTH = r"^\d{4}-(0[1-9]|1[0-2])$"
_ISO_DAY = r"^\d{4}-\d{2}-\d{2}$"


def parse_listing(listing: DataFrame) -> DataFrame:
    """file_name, period and as_of of each well-formed snapshot name."""
    out = listing.select(
        "file_name",
        parsed_period("file_name").alias("period"),
        parsed_as_of("file_name").alias("as_of"),
    )
    return out.where(F.col("as_of").isNotNull())


def mtd_listing(listing: DataFrame, first, last) -> DataFrame:
    """MTD snapshot entries of the months [first, last], empty snapshots included.

    An entry is sales-mtd-<yyyy-MM>-...RDS; its as_of is characters 11 to 20
    read as a date, NULL when they are not one.
    """
    lo, hi = as_month(first).strftime("%Y-%m"), as_month(last).strftime("%Y-%m")
    name = F.col("file_name")
    month = F.substring(name, 11, 7)
    day_text = F.substring(name, 11, 10)
    as_of = F.when(day_text.rlike(_ISO_DAY), F.try_to_date(day_text, "yyyy-MM-dd"))
    picked = listing.where(
        name.startswith("sales-mtd-")
        & name.endswith(".RDS")
        & month.rlike(_MONTH)
        & (F.substring(name, 18, 1) == "-")
        & month.between(lo, hi)
    )
    return picked.select("file_name", month.alias("month"), as_of.alias("as_of"))


def latest_per_month(entries: DataFrame) -> DataFrame:
    """Per month, the entry with the greatest as_of; ties to the smaller name."""
    best = F.min(F.struct((-F.unix_date("as_of")).alias("k"), F.col("file_name"), F.col("as_of")))
    chosen = entries.where(F.col("as_of").isNotNull()).groupBy("month").agg(best.alias("b"))
    return chosen.select("month", F.col("b.file_name").alias("file_name"), F.col("b.as_of").alias("as_of"))


def chosen_rows(chosen: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows of the chosen files, tagged with month, file_name and as_of.

    ``chosen`` has one row per month of the requested range, so it is
    broadcast whatever the size of the snapshot rows.
    """
    return F.broadcast(chosen).join(rows, "file_name").select(
        "month", "file_name", "as_of", *KEYS, *SNAPSHOT_MEASURES
    )


def measure_subset(rows: DataFrame) -> DataFrame:
    """Keys, then qty, netsales and profit, each as previous then current."""
    return rows.select(*KEYS, *monthly_columns(MONTHLY_MEASURES))


def strict_group_sum(rows: DataFrame, by: list[str], measures) -> DataFrame:
    """Sum by ``by`` where one NULL value makes the sum NULL."""
    return rows.groupBy(*by).agg(*[strict_sum(m).alias(m) for m in measures])


def report(chosen: DataFrame, rows: DataFrame, month_names: DataFrame | None = None) -> DataFrame:
    """The monthly report of the chosen snapshots.

    ``month_names`` (month_no, month_name) labels the months; English
    names are used when it is not given.
    """
    picked = chosen_rows(chosen, rows)
    summed = strict_group_sum(picked, ["month", "as_of", *KEYS], monthly_columns(MONTHLY_MEASURES))
    if month_names is None:
        label = english_month_name("as_of")
        out = summed.withColumn("month_name", label)
    else:
        names = F.broadcast(month_names.select("month_no", "month_name").distinct())
        out = summed.withColumn("month_no", F.month("as_of")).join(names, "month_no", "left")
    return out.select("month", *KEYS, *monthly_columns(MONTHLY_MEASURES), "month_name")
