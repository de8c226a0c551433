"""Monthly reports: each month's latest MTD snapshot, narrowed, summed and labelled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import as_month, yy
from tillroll.operators import monthly as M
from tillroll.plans import snapshots as S
from tillroll.plans.snapshots import FIRST_MONTH, LAST_MONTH, missing_months, strict_sum_sql
from tillroll.schema import KEYS, MONTHLY_MEASURES, monthly_columns


def report_from(listing: DataFrame, rows: DataFrame, first, last, month_names: DataFrame | None = None) -> DataFrame:
    """Monthly report of [first, last] from a snapshot listing and its rows."""
    chosen = M.latest_per_month(M.mtd_listing(listing, first, last))
    return M.report(chosen, rows, month_names)


def monthly_report(spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Quantity, net sales and profit by keys from each month's latest MTD snapshot."""
    return report_from(tables.snapshot_files(spark, root), tables.snapshot_rows(spark, root), first, last)


def require_months(listing: DataFrame, spark: SparkSession, first, last) -> None:
    """Fail naming the months of [first, last] that have no MTD snapshot."""
    missing = sorted(r.month for r in missing_months(listing, spark, first, last).collect())
    if missing:
        raise ValueError("no month-to-date snapshot for " + ", ".join(missing))


def monthly_report_strict(spark: SparkSession, root: str, first="2024-09", last=LAST_MONTH) -> DataFrame:
    """The monthly report, refusing a range with a month lacking an MTD snapshot."""
    listing = tables.snapshot_files(spark, root)
    require_months(listing, spark, first, last)
    return report_from(listing, tables.snapshot_rows(spark, root), first, last)


def year_labelled_month(df: DataFrame, month) -> DataFrame:
    """One month's report with two-digit years in the measure names, previous first."""
    m = as_month(month)
    cur, prev = yy(m.year), yy(m.year - 1)
    renamed = df.withColumnsRenamed(
        {f"{c}_{s}": f"{c}{cur if s == 'cur' else prev}" for c in MONTHLY_MEASURES for s in ("cur", "prev")}
    )
    names = [f"{c}{y}" for c in MONTHLY_MEASURES for y in (prev, cur)]
    return renamed.select(*KEYS, *names, "month_name", "month")


def monthly_report_year_labels(spark: SparkSession, root: str, month="2024-03") -> DataFrame:
    """One month's report in the export layout."""
    return year_labelled_month(monthly_report(spark, root, month, month), month)


def localized_monthly_report(
    spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH, lang: str = "id"
) -> DataFrame:
    """The monthly report with month names in the chosen language."""
    names = tables.month_names(spark, root).where(F.col("lang") == lang)
    return report_from(tables.snapshot_files(spark, root), tables.snapshot_rows(spark, root), first, last, names)


# Reference SQL (DuckDB) at the default parameters.

_MCOLS = monthly_columns(MONTHLY_MEASURES)


def _report_sql(first: str, last: str, names: str | None = None) -> str:
    label = (
        "['January','February','March','April','May','June','July','August','September','October',"
        "'November','December'][month(l.as_of)]"
        if names is None
        else f"(SELECT month_name FROM month_names n WHERE n.lang = '{names}' AND n.month_no = month(l.as_of))"
    )
    return f"""
SELECT l.month, {", ".join("r." + k for k in KEYS)}, {", ".join(strict_sum_sql("r." + c, c) for c in _MCOLS)},
       {label} AS month_name
FROM ({S._latest_sql(first, last)}) l JOIN snapshot_rows r ON r.file_name = l.file_name
GROUP BY l.month, l.as_of, {", ".join("r." + k for k in KEYS)}
"""


MONTHLY_REPORT_SQL = _report_sql(FIRST_MONTH, LAST_MONTH)

MONTHLY_REPORT_STRICT_SQL = _report_sql("2024-09", LAST_MONTH)

LOCALIZED_MONTHLY_REPORT_SQL = _report_sql(FIRST_MONTH, LAST_MONTH, "id")

MONTHLY_REPORT_YEAR_LABELS_SQL = (
    f"SELECT {', '.join(KEYS)}, "
    + ", ".join(f"{c}_prev AS {c}23, {c}_cur AS {c}24" for c in MONTHLY_MEASURES)
    + f", month_name, month FROM ({_report_sql('2024-03', '2024-03')})"
)
