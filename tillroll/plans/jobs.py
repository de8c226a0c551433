"""Batch jobs that write snapshot and monthly stores.

Every job writes whole units (one snapshot per period and as-of date, one
report per month) with dynamic partition overwrite, so a rerun after a stop
replaces the same units and leaves the same store as one uninterrupted run.
A job returns what it stored, read back from the store.

``store`` arguments name a store folder; without one a job writes to a new
folder under the session's shared checkpoint folder.  No job reads the
clock: run dates are parameters.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import as_date, as_month, check_range
from tillroll.functions.names import parsed_as_of
from tillroll.operators import monthly as M
from tillroll.operators.backfill import comparison_runs, needed_years
from tillroll.plans import monthly as monthly_sql
from tillroll.plans import snapshots as snapshots_sql
from tillroll.plans import sql_parts as sql
from tillroll.plans.comparisons import as_of_calendar
from tillroll.plans.snapshots import DEFAULT_CUTOFF, affected, snapshot_gaps
from tillroll.schema import KEYS, SNAPSHOT_MEASURES, SOURCE_FILE
from tillroll.sources import sales_files as sf
from tillroll.sources.stores import MonthlyStore, SnapshotStore
from tillroll.storage import fresh_dir, materialize

SNAPSHOT_COLUMNS = ["period", "as_of", *KEYS, *SNAPSHOT_MEASURES]


def snapshot_store(spark: SparkSession, store: str | None = None) -> SnapshotStore:
    return SnapshotStore(spark, store or fresh_dir(spark, "snapshots"))


def monthly_store(spark: SparkSession, store: str | None = None) -> MonthlyStore:
    return MonthlyStore(spark, store or fresh_dir(spark, "monthly"))


def sales_lines_for(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Typed lines of the top-level files the as-of dates of [start, end] read.

    Fails naming any such file whose header lacks a required column; only
    the folder listing is consulted for that.
    """
    listing = tables.files(spark, root)
    cond = F.lit(False)
    for y in needed_years(start, end):
        cond = cond | sf.is_year_file("file_path", y)
    sf.require_headers(listing.where(cond))
    raw = tables.lines(spark, root)
    ycond = F.lit(False)
    for y in needed_years(start, end):
        ycond = ycond | sf.is_year_file(SOURCE_FILE, y)
    return sf.typed(raw.where(ycond))


def write_snapshots(store: SnapshotStore, lines: DataFrame, start, end, pairs: DataFrame | None = None) -> DataFrame:
    """Compute and store the snapshots of [start, end], or of the stored (period, as_of) ``pairs`` within it.

    With ``pairs``, only the days from the first to the last of them are
    computed, and nothing is when there is none.  Returns the stored rows of
    the written snapshots.
    """
    lo, hi = check_range(start, end)
    units = as_of_calendar(lines.sparkSession, lo, hi)
    if pairs is not None:
        units = F.broadcast(pairs.where(F.col("as_of").between(F.lit(lo), F.lit(hi))))
        lo, hi = units.agg(F.min("as_of"), F.max("as_of")).first()
        if lo is None:
            return store.rows().where(F.lit(False)).select(*SNAPSHOT_COLUMNS)
    store.write_runs(comparison_runs(lines, lo, hi), units)
    written = store.rows().where(F.col("as_of").between(F.lit(lo), F.lit(hi)))
    if pairs is not None:
        written = written.join(units, ["period", "as_of"], "left_semi")
    return written.select(*SNAPSHOT_COLUMNS)


def daily_snapshot_job(
    spark: SparkSession, root: str, start="2024-12-25", end="2025-03-05", store: str | None = None
) -> DataFrame:
    """Write a YTD and an MTD snapshot for every as-of date of [start, end]."""
    lo, hi = check_range(start, end)
    lines = sales_lines_for(spark, root, lo, hi)
    return write_snapshots(snapshot_store(spark, store), lines, lo, hi)


def rolling_refresh_job(spark: SparkSession, root: str, run_date="2025-01-03", store: str | None = None) -> DataFrame:
    """Recompute the five days ending the day before the run date."""
    t = as_date(run_date)
    return daily_snapshot_job(spark, root, t - _dt.timedelta(days=5), t - _dt.timedelta(days=1), store)


def daily_scheduled_run(
    spark: SparkSession, root: str, run_date="2025-01-10", first_as_of="2024-12-20", store: str | None = None
) -> DataFrame:
    """Recompute every snapshot from a fixed first as-of date through yesterday."""
    t = as_date(run_date)
    yesterday = t - _dt.timedelta(days=1)
    check_range(first_as_of, yesterday, "scheduled run")
    return daily_snapshot_job(spark, root, first_as_of, yesterday, store)


def write_monthly(store: MonthlyStore, listing: DataFrame, rows: DataFrame, first, last) -> DataFrame:
    """Write each month's report that has an MTD snapshot; return the stored rows."""
    chosen = M.latest_per_month(M.mtd_listing(listing, first, last))
    report = M.report(chosen, rows)
    store.write(report, chosen.select("month"))
    lo, hi = as_month(first).strftime("%Y-%m"), as_month(last).strftime("%Y-%m")
    stored = store.rows().where(F.col("month").between(lo, hi))
    stored = stored.join(F.broadcast(chosen.select("month")), "month", "left_semi")
    return stored.select("month", *KEYS, "qty_prev", "qty_cur", "netsales_prev", "netsales_cur", "profit_prev", "profit_cur", "month_name")


def monthly_report_job(
    spark: SparkSession, root: str, first="2024-01", last="2025-06", store: str | None = None
) -> DataFrame:
    """Write the report of each month of [first, last] from its latest MTD snapshot."""
    check_range(as_month(first), as_month(last), "month range")
    listing, rows = tables.snapshot_files(spark, root), tables.snapshot_rows(spark, root)
    return write_monthly(monthly_store(spark, store), listing, rows, first, last)


def monthly_scheduled_run(
    spark: SparkSession, root: str, run_date="2025-03-01", first_month="2024-10", store: str | None = None
) -> DataFrame:
    """Rebuild the reports of every month from a first month through the open month."""
    return monthly_report_job(spark, root, first_month, as_month(run_date), store)


def sales_to_monthly_job(
    spark: SparkSession,
    root: str,
    start="2025-01-20",
    end="2025-03-10",
    snapshots: str | None = None,
    reports: str | None = None,
) -> DataFrame:
    """Daily snapshots of [start, end], then the reports of the months they touch."""
    lo, hi = check_range(start, end)
    snap = snapshot_store(spark, snapshots)
    write_snapshots(snap, sales_lines_for(spark, root, lo, hi), lo, hi)
    in_range = snap.listing().where(parsed_as_of("file_name").between(F.lit(lo), F.lit(hi)))
    return write_monthly(monthly_store(spark, reports), in_range, snap.file_rows(), lo, hi)


def monthly_sink(spark: SparkSession, root: str, first="2024-01", last="2025-06", store: str | None = None) -> DataFrame:
    """Write each month's report and report the rows stored per written month."""
    st = monthly_store(spark, store)
    listing, rows = tables.snapshot_files(spark, root), tables.snapshot_rows(spark, root)
    write_monthly(st, listing, rows, first, last)
    lo, hi = as_month(first).strftime("%Y-%m"), as_month(last).strftime("%Y-%m")
    written = M.latest_per_month(M.mtd_listing(listing, first, last)).select("month")
    return st.counts().where(F.col("month").between(lo, hi)).join(F.broadcast(written), "month", "left_semi").select("month", "n_rows")


def adopted_store(spark: SparkSession, root: str, store: str | None = None) -> SnapshotStore:
    """A snapshot store to which the data folder's export adds the snapshots it lacks; those it has stay as they are."""
    st = snapshot_store(spark, store)
    missing = materialize(tables.snapshot_files(spark, root).join(st.listing(), "file_name", "left_anti"))
    rows = tables.snapshot_rows(spark, root).join(missing, "file_name", "left_semi")
    st.fill_from_files(missing, rows)
    return st


def snapshot_overwrite(
    spark: SparkSession, root: str, start="2024-03-01", end="2024-03-15", store: str | None = None
) -> DataFrame:
    """Rewrite the snapshots of [start, end] in the existing store; return the whole store."""
    lo, hi = check_range(start, end)
    st = adopted_store(spark, root, store)
    write_snapshots(st, sales_lines_for(spark, root, lo, hi), lo, hi)
    return st.file_rows()


def backfill_resume_job(
    spark: SparkSession, root: str, start="2024-07-20", end="2024-09-10", store: str | None = None
) -> DataFrame:
    """Write only the snapshots of [start, end] the store still lacks."""
    lo, hi = check_range(start, end)
    st = adopted_store(spark, root, store)
    # Materialise the gaps before the store they are read from is written.
    gaps = materialize(snapshot_gaps(st.listing(), spark, lo, hi))
    return write_snapshots(st, sales_lines_for(spark, root, lo, hi), lo, hi, pairs=gaps)


def incremental_snapshot_refresh(
    spark: SparkSession,
    root: str,
    start="2024-12-20",
    end="2025-01-10",
    cutoff=DEFAULT_CUTOFF,
    store: str | None = None,
) -> DataFrame:
    """Rewrite only the snapshots that files delivered after the cutoff change."""
    lo, hi = check_range(start, end)
    st = adopted_store(spark, root, store)
    lines = sales_lines_for(spark, root, lo, hi)
    pairs = materialize(affected(lines, tables.files(spark, root), lo, hi, cutoff))
    return write_snapshots(st, lines, lo, hi, pairs=pairs)


# Reference SQL (DuckDB) at the default parameters.

BOTH = ("ytd", "mtd")

DAILY_SNAPSHOT_JOB_SQL = sql.backfill_sql(BOTH, "2024-12-25", "2025-03-05")

ROLLING_REFRESH_JOB_SQL = sql.backfill_sql(BOTH, "2024-12-29", "2025-01-02")

DAILY_SCHEDULED_RUN_SQL = sql.backfill_sql(BOTH, "2024-12-20", "2025-01-09")

MONTHLY_REPORT_JOB_SQL = monthly_sql._report_sql("2024-01", "2025-06")

MONTHLY_SCHEDULED_RUN_SQL = monthly_sql._report_sql("2024-10", "2025-03")

_MONTHLY_OUT = "qty_prev, qty_cur, netsales_prev, netsales_cur, profit_prev, profit_cur"

SALES_TO_MONTHLY_JOB_SQL = " UNION ALL ".join(
    f"SELECT '{month}' AS month, {sql.KEY_LIST}, {_MONTHLY_OUT}, '{name}' AS month_name "
    f"FROM ({sql.comparison_sql('mtd', last)})"
    for month, last, name in (
        ("2025-01", "2025-01-31", "January"),
        ("2025-02", "2025-02-28", "February"),
        ("2025-03", "2025-03-10", "March"),
    )
)

MONTHLY_SINK_SQL = f"""
SELECT l.month, CAST(count(r.month) AS BIGINT) AS n_rows
FROM ({snapshots_sql._latest_sql("2024-01", "2025-06")}) l
LEFT JOIN ({monthly_sql._report_sql("2024-01", "2025-06")}) r ON l.month = r.month
GROUP BY l.month
"""

_STORE_COLS = ", ".join([*KEYS, *SNAPSHOT_MEASURES])

SNAPSHOT_OVERWRITE_SQL = f"""
SELECT r.file_name, {", ".join("r." + c for c in [*KEYS, *SNAPSHOT_MEASURES])}
FROM snapshot_rows r JOIN ({snapshots_sql.SNAPSHOT_NAME_PARSE_SQL}) p ON r.file_name = p.file_name
WHERE p.as_of NOT BETWEEN DATE '2024-03-01' AND DATE '2024-03-15'
UNION ALL
SELECT 'sales-' || period || '-' || strftime(as_of, '%Y-%m-%d') || '.RDS' AS file_name, {_STORE_COLS}
FROM ({sql.backfill_sql(BOTH, "2024-03-01", "2024-03-15")})
"""

BACKFILL_RESUME_JOB_SQL = f"""
SELECT * FROM ({sql.backfill_sql(BOTH, "2024-07-20", "2024-09-10")})
WHERE 'sales-' || period || '-' || strftime(as_of, '%Y-%m-%d') || '.RDS' NOT IN (SELECT file_name FROM snapshot_files)
"""

INCREMENTAL_SNAPSHOT_REFRESH_SQL = f"""
SELECT * FROM ({sql.backfill_sql(BOTH, "2024-12-20", "2025-01-10")})
WHERE (period, as_of) IN (SELECT (period, as_of) FROM ({snapshots_sql.AFFECTED_SNAPSHOT_DATES_SQL}))
"""
