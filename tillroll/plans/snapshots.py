"""Reports on a snapshot folder: names, listings, choice, checks and drift.

A snapshot folder is given as a listing (``file_name``, ``modified_at``)
and the rows of its files tagged with ``file_name`` (see
:mod:`tillroll.tables`); a :class:`tillroll.sources.stores.SnapshotStore`
shows itself the same way.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.functions.dates import check_range
from tillroll.functions.names import english_month_name, month_text, snapshot_name
from tillroll.operators import monthly as M
from tillroll.operators.backfill import backfill, needed_years
from tillroll.plans import sql_parts as sql
from tillroll.plans.calendars import months_between
from tillroll.plans.comparisons import as_of_calendar, year_lines
from tillroll.schema import KEYS, MEASURES, MONTHLY_MEASURES, SALES_DATE, SNAPSHOT_MEASURES, SOURCE_FILE

FIRST_MONTH, LAST_MONTH = "2024-01", "2025-06"


def snapshot_name_parse(spark: SparkSession, root: str) -> DataFrame:
    """Period and as-of date recovered from each well-formed snapshot name."""
    return M.parse_listing(tables.snapshot_files(spark, root))


def snapshot_listing(spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """MTD snapshots listed for each month of the range, empty ones included."""
    return M.mtd_listing(tables.snapshot_files(spark, root), first, last)


def latest_snapshot_per_month(spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Per month, the MTD snapshot with the latest as-of date."""
    return M.latest_per_month(snapshot_listing(spark, root, first, last))


def snapshot_lineage(spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Rows of each month's chosen snapshot, tagged with month, file and as-of date."""
    chosen = latest_snapshot_per_month(spark, root, first, last)
    return M.chosen_rows(chosen, tables.snapshot_rows(spark, root))


def monthly_measure_subset(spark: SparkSession, root: str, file_name="sales-mtd-2024-03-13.RDS") -> DataFrame:
    """One snapshot's rows narrowed to the monthly measures, previous year first."""
    rows = tables.snapshot_rows(spark, root).where(F.col("file_name") == file_name)
    return M.measure_subset(rows)


def strict_grouped_sum(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot measures summed by file and keys; one NULL makes a sum NULL."""
    rows = tables.snapshot_rows(spark, root)
    return M.strict_group_sum(rows, ["file_name", *KEYS], SNAPSHOT_MEASURES)


def month_labels(spark: SparkSession, root: str) -> DataFrame:
    """MTD snapshots labelled with their month and English month name."""
    mtd = snapshot_name_parse(spark, root).where(F.col("period") == "mtd")
    return mtd.select(
        "file_name", "as_of", month_text("as_of").alias("month"), english_month_name("as_of").alias("month_name")
    )


def missing_months(listing: DataFrame, spark: SparkSession, first, last) -> DataFrame:
    """Months of [first, last] without any MTD snapshot entry."""
    present = M.mtd_listing(listing, first, last).where(F.col("as_of").isNotNull()).select("month").distinct()
    return months_between(spark, first, last).join(present, "month", "left_anti").select("month")


def missing_month_report(spark: SparkSession, root: str, first=FIRST_MONTH, last=LAST_MONTH) -> DataFrame:
    """Months of the range with no MTD snapshot, which the monthly job skips."""
    return missing_months(tables.snapshot_files(spark, root), spark, first, last)


def snapshot_gaps(listing: DataFrame, spark: SparkSession, start, end) -> DataFrame:
    """(period, as_of) pairs of [start, end] with no listed file of their exact name."""
    cal = as_of_calendar(spark, start, end).withColumn("file_name", snapshot_name("period", "as_of"))
    return cal.join(listing.select("file_name"), "file_name", "left_anti").select("period", "as_of")


def snapshot_gap_report(spark: SparkSession, root: str, start="2024-07-20", end="2024-09-10") -> DataFrame:
    """Snapshots of the range the folder lacks: what a stopped backfill still owes."""
    return snapshot_gaps(tables.snapshot_files(spark, root), spark, start, end)


def integrity(listing: DataFrame, rows: DataFrame) -> DataFrame:
    """Per file: listed or not, rows stored, and rows beyond one per group."""
    named = M.parse_listing(listing).select("file_name")
    names = rows.select("file_name").unionByName(named).distinct()
    per_group = rows.groupBy("file_name", *KEYS).agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_group.groupBy("file_name").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_groups"))
    listed = listing.select("file_name", F.lit(True).alias("_listed")).distinct()
    out = names.join(per_file, "file_name", "left").join(listed, "file_name", "left")
    n_rows = F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint")
    return out.select(
        "file_name",
        F.coalesce(F.col("_listed"), F.lit(False)).alias("listed"),
        n_rows.alias("n_rows"),
        (n_rows - F.coalesce(F.col("_groups"), F.lit(0))).cast("bigint").alias("n_extra"),
    )


def snapshot_integrity_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of unlisted files, row counts, and groups stored more than once."""
    return integrity(tables.snapshot_files(spark, root), tables.snapshot_rows(spark, root))


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def compare_snapshots(stored: DataFrame, computed: DataFrame) -> DataFrame:
    """Groups that differ between two sets of snapshot rows keyed by (period, as_of, keys).

    Each side holds one row per group and date.  Both are stacked and grouped
    once; status is 'stored_only', 'computed_only' or 'changed'.
    """
    unit = ["period", "as_of", *KEYS]
    s = stored.select(*unit, *SNAPSHOT_MEASURES, F.lit("s").alias("_side"))
    c = computed.select(*unit, *SNAPSHOT_MEASURES, F.lit("c").alias("_side"))
    aggs = [F.count(F.when(F.col("_side") == x, 1)).alias(f"_n{x}") for x in ("s", "c")]
    for m in SNAPSHOT_MEASURES:
        for x in ("s", "c"):
            aggs.append(F.max(F.when(F.col("_side") == x, F.col(m))).alias(f"{m}_{x}"))
    both = s.unionByName(c).groupBy(*unit).agg(*aggs)
    equal = F.lit(True)
    for m in SNAPSHOT_MEASURES:
        equal = equal & _same(F.col(f"{m}_s"), F.col(f"{m}_c"))
    status = (
        F.when(F.col("_nc") == 0, "stored_only")
        .when(F.col("_ns") == 0, "computed_only")
        .when(~equal, "changed")
    )
    return both.select(*unit, status.alias("status")).where(F.col("status").isNotNull())


def drift(listing: DataFrame, rows: DataFrame, lines: DataFrame, start, end) -> DataFrame:
    """Listed snapshots of [start, end] against a recomputation from the sales lines."""
    lo, hi = check_range(start, end)
    listed = M.parse_listing(listing).where(F.col("as_of").between(F.lit(lo), F.lit(hi)))
    stored_rows = rows.join(F.broadcast(listed), "file_name").select("period", "as_of", *KEYS, *SNAPSHOT_MEASURES)
    stored = M.strict_group_sum(stored_rows, ["period", "as_of", *KEYS], SNAPSHOT_MEASURES)
    pairs = F.broadcast(listed.select("period", "as_of").distinct())
    computed = backfill(lines, lo, hi).join(pairs, ["period", "as_of"], "left_semi")
    return compare_snapshots(stored, computed)


def snapshot_drift_check(spark: SparkSession, root: str, start="2024-02-20", end="2024-03-20") -> DataFrame:
    """Stored snapshots of the range against a recomputation from the sales files."""
    lines = year_lines(spark, root, needed_years(start, end))
    return drift(tables.snapshot_files(spark, root), tables.snapshot_rows(spark, root), lines, start, end)


def _micros(cutoff) -> int:
    """UTC microseconds of a cutoff given as an aware datetime or ISO text (UTC if naive)."""
    ts = cutoff if isinstance(cutoff, _dt.datetime) else _dt.datetime.fromisoformat(str(cutoff))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    return (ts - epoch) // _dt.timedelta(microseconds=1)


def delivered_by(listing: DataFrame, cutoff) -> DataFrame:
    """file_path of the files delivered at or before the cutoff."""
    return listing.where(F.unix_micros("delivered_at") <= F.lit(_micros(cutoff))).select(
        F.col("file_path").alias(SOURCE_FILE)
    )


_EARLY = "_early"


def flagged_backfill(lines: DataFrame, listing: DataFrame, start, end, cutoff) -> DataFrame:
    """Backfill rows from all files, each marked ``changed`` against the files up to the cutoff.

    Every measure is also summed over the lines of files delivered at or
    before the cutoff, with a count of those lines, in the same aggregate and
    running window.  A group changes at a date when it has no early line in
    that date's windows (it is new) or when some value differs, NULL equal to
    NULL.  Groups cannot vanish: the early files are a subset of all files.
    """
    lo, hi = check_range(start, end)
    early = delivered_by(listing, cutoff).withColumn(_EARLY, F.lit(True))
    flagged = lines.join(early, SOURCE_FILE, "left").withColumn(_EARLY, F.coalesce(F.col(_EARLY), F.lit(False)))
    early_cols = {f"{m}{_EARLY}": F.when(F.col(_EARLY), F.col(m)) for m in MEASURES}
    early_cols[f"n{_EARLY}"] = F.when(F.col(_EARLY), F.lit(1).cast("decimal(18,4)"))
    flagged = flagged.withColumns(early_cols)
    rows = backfill(flagged, lo, hi, measures=[*MEASURES, *early_cols])
    present = F.col(f"n{_EARLY}_cur").isNotNull() | F.col(f"n{_EARLY}_prev").isNotNull()
    same = present
    for m in MEASURES:
        for side in ("cur", "prev"):
            same = same & F.col(f"{m}_{side}").eqNullSafe(F.col(f"{m}{_EARLY}_{side}"))
    return rows.select("period", "as_of", *KEYS, *SNAPSHOT_MEASURES, (~same).alias("changed"))


def late_groups(lines: DataFrame, listing: DataFrame, start, end, cutoff) -> DataFrame:
    """Lines of the groups that files after the cutoff add to, as far as [start, end] reads them.

    Groups are told apart by a hash of their keys, which treats NULL as a
    value; two groups of one hash are both kept, which changes no result.
    """
    lo, hi = check_range(start, end)
    group = F.xxhash64(*KEYS).alias("_group")
    read = lines.where(F.col(SALES_DATE).between(F.lit(_dt.date(lo.year - 1, 1, 1)), F.lit(hi)))
    late = read.join(delivered_by(listing, cutoff), SOURCE_FILE, "left_anti").select(group).distinct()
    # Both sides are dealt out by group: were the late groups sent to every task instead, few tasks would read all the lines.
    return read.select("*", group).join(late.hint("shuffle_hash"), "_group", "left_semi").drop("_group")


def affected(lines: DataFrame, listing: DataFrame, start, end, cutoff) -> DataFrame:
    """Pairs of [start, end] whose comparison changes when files after the cutoff arrive.

    Only groups with a line in such a file can change, so only they are compared.
    """
    rows = flagged_backfill(late_groups(lines, listing, start, end, cutoff), listing, start, end, cutoff)
    return rows.where("changed").select("period", "as_of").distinct()


DEFAULT_CUTOFF = "2025-01-01T00:00:00+00:00"


def affected_snapshot_dates(
    spark: SparkSession, root: str, start="2024-12-20", end="2025-01-10", cutoff=DEFAULT_CUTOFF
) -> DataFrame:
    """Snapshots of the range that files delivered after the cutoff change."""
    lines = year_lines(spark, root, needed_years(start, end))
    return affected(lines, tables.files(spark, root), start, end, cutoff)


# Reference SQL (DuckDB) at the default parameters.

_PARSED = """
SELECT file_name, regexp_extract(file_name, '^sales-(ytd|mtd)-(\\d{4}-\\d{2}-\\d{2})\\.RDS$', 1) AS period,
       CAST(TRY_STRPTIME(NULLIF(regexp_extract(file_name, '^sales-(ytd|mtd)-(\\d{4}-\\d{2}-\\d{2})\\.RDS$', 2), ''),
                         '%Y-%m-%d') AS DATE) AS as_of
FROM snapshot_files"""

SNAPSHOT_NAME_PARSE_SQL = f"SELECT * FROM ({_PARSED}) WHERE as_of IS NOT NULL"


def _listing_sql(first: str, last: str) -> str:
    return f"""
SELECT file_name, substr(file_name, 11, 7) AS month,
       CASE WHEN regexp_full_match(substr(file_name, 11, 10), '\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN CAST(TRY_STRPTIME(substr(file_name, 11, 10), '%Y-%m-%d') AS DATE) END AS as_of
FROM snapshot_files
WHERE starts_with(file_name, 'sales-mtd-') AND suffix(file_name, '.RDS')
  AND regexp_full_match(substr(file_name, 11, 7), '\\d{{4}}-(0[1-9]|1[0-2])')
  AND substr(file_name, 18, 1) = '-' AND substr(file_name, 11, 7) BETWEEN '{first}' AND '{last}'"""


def _latest_sql(first: str, last: str) -> str:
    return f"""
SELECT month, arg_min(file_name, (-(as_of - DATE '1970-01-01'), file_name)) AS file_name, max(as_of) AS as_of
FROM ({_listing_sql(first, last)}) WHERE as_of IS NOT NULL GROUP BY month"""


SNAPSHOT_LISTING_SQL = _listing_sql(FIRST_MONTH, LAST_MONTH)

LATEST_SNAPSHOT_PER_MONTH_SQL = _latest_sql(FIRST_MONTH, LAST_MONTH)

_ALL_SNAPSHOT = ", ".join([*KEYS, *SNAPSHOT_MEASURES])

SNAPSHOT_LINEAGE_SQL = f"""
SELECT l.month, l.file_name, l.as_of, {", ".join("r." + c for c in [*KEYS, *SNAPSHOT_MEASURES])}
FROM ({_latest_sql(FIRST_MONTH, LAST_MONTH)}) l JOIN snapshot_rows r ON r.file_name = l.file_name
"""

_MONTHLY_COLS = [f"{m}_{s}" for m in MONTHLY_MEASURES for s in ("prev", "cur")]

MONTHLY_MEASURE_SUBSET_SQL = (
    f"SELECT {sql.KEY_LIST}, {', '.join(_MONTHLY_COLS)} FROM snapshot_rows "
    "WHERE file_name = 'sales-mtd-2024-03-13.RDS'"
)


def strict_sum_sql(c: str, alias: str | None = None) -> str:
    return f"CAST(CASE WHEN count({c}) = count(*) THEN sum({c}) END AS DECIMAL(28,4)) AS {alias or c}"


STRICT_GROUPED_SUM_SQL = (
    f"SELECT file_name, {sql.KEY_LIST}, {', '.join(strict_sum_sql(m) for m in SNAPSHOT_MEASURES)} "
    "FROM snapshot_rows GROUP BY ALL"
)

MONTH_LABELS_SQL = f"""
SELECT file_name, as_of, strftime(as_of, '%Y-%m') AS month,
       ['January','February','March','April','May','June','July','August','September','October',
        'November','December'][month(as_of)] AS month_name
FROM ({SNAPSHOT_NAME_PARSE_SQL}) WHERE period = 'mtd'
"""

MISSING_MONTH_REPORT_SQL = f"""
SELECT strftime(g, '%Y-%m') AS month
FROM generate_series(DATE '{FIRST_MONTH}-01', DATE '{LAST_MONTH}-01', INTERVAL 1 MONTH) s(g)
WHERE strftime(g, '%Y-%m') NOT IN (SELECT month FROM ({_listing_sql(FIRST_MONTH, LAST_MONTH)}) WHERE as_of IS NOT NULL)
"""

SNAPSHOT_GAP_REPORT_SQL = f"""
SELECT p.period, d.as_of
FROM ({sql.calendar("2024-07-20", "2024-09-10")}) d, (VALUES ('ytd'), ('mtd')) p(period)
WHERE 'sales-' || p.period || '-' || strftime(d.as_of, '%Y-%m-%d') || '.RDS' NOT IN (SELECT file_name FROM snapshot_files)
"""

SNAPSHOT_INTEGRITY_CHECK_SQL = f"""
WITH names AS (SELECT file_name FROM snapshot_rows UNION SELECT file_name FROM ({SNAPSHOT_NAME_PARSE_SQL})),
g AS (SELECT file_name, count(*) AS n FROM snapshot_rows GROUP BY file_name, {sql.KEY_LIST}),
f AS (SELECT file_name, sum(n) AS n_rows, count(*) AS n_groups FROM g GROUP BY file_name)
SELECT names.file_name, names.file_name IN (SELECT file_name FROM snapshot_files) AS listed,
       CAST(coalesce(f.n_rows, 0) AS BIGINT) AS n_rows,
       CAST(coalesce(f.n_rows, 0) - coalesce(f.n_groups, 0) AS BIGINT) AS n_extra
FROM names LEFT JOIN f ON names.file_name = f.file_name
"""


def _drift_sql(start: str, end: str) -> str:
    comp = sql.backfill_sql(("ytd", "mtd"), start, end)
    sums = ", ".join(strict_sum_sql(m) for m in SNAPSHOT_MEASURES)
    same = " AND ".join(f"s.{m} IS NOT DISTINCT FROM c.{m}" for m in SNAPSHOT_MEASURES)
    return f"""
WITH listed AS (SELECT * FROM ({SNAPSHOT_NAME_PARSE_SQL}) WHERE as_of BETWEEN DATE '{start}' AND DATE '{end}'),
s AS (SELECT l.period, l.as_of, {", ".join("r." + k for k in KEYS)}, {sums}
      FROM snapshot_rows r JOIN listed l ON r.file_name = l.file_name GROUP BY ALL),
c AS (SELECT * FROM ({comp}) x WHERE (period, as_of) IN (SELECT (period, as_of) FROM listed))
SELECT coalesce(s.period, c.period) AS period, coalesce(s.as_of, c.as_of) AS as_of, {sql.coalesced_keys('s', 'c')},
       CASE WHEN c.period IS NULL THEN 'stored_only' WHEN s.period IS NULL THEN 'computed_only'
            ELSE 'changed' END AS status
FROM s FULL OUTER JOIN c ON s.period = c.period AND s.as_of = c.as_of AND {sql.null_safe_on('s', 'c')}
WHERE s.period IS NULL OR c.period IS NULL OR NOT ({same})
"""


SNAPSHOT_DRIFT_CHECK_SQL = _drift_sql("2024-02-20", "2024-03-20")


def _affected_sql(start: str, end: str, cutoff: str) -> str:
    new = sql.backfill_sql(("ytd", "mtd"), start, end)
    old_where = (
        f"{sql.top_level()} AND source_file IN (SELECT file_path FROM sales_files "
        f"WHERE delivered_at <= TIMESTAMPTZ '{cutoff}')"
    )
    old = sql.backfill_sql(("ytd", "mtd"), start, end, lines_where=old_where)
    return f"""
SELECT DISTINCT period, as_of FROM (
  (SELECT * FROM ({new}) EXCEPT ALL SELECT * FROM ({old}))
  UNION ALL
  (SELECT * FROM ({old}) EXCEPT ALL SELECT * FROM ({new})))
"""


AFFECTED_SNAPSHOT_DATES_SQL = _affected_sql("2024-12-20", "2025-01-10", DEFAULT_CUTOFF)
