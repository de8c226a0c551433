"""Period-to-date comparisons for every as-of date of a range, in one plan.

Re-aggregating a whole year for every as-of date (what a per-date loop does)
reads the facts once per date.  Here the facts are read once:

1. **Daily totals.**  Lines are summed by (date, keys, file-year lag),
   partial-aggregated before the shuffle.  Days before the range are summed
   into opening balances, and days that no window holds are not read on, so a
   five-day run shuffles a handful of rows per group.  A line counts towards a current
   year and a previous year only if its file is one that as-of year reads
   (a file labelled YY is read for the years 20YY and 20YY+1); the lag
   between the line's year and its file's label says which.
2. **Events.**  Each daily total becomes a current-year event at its own date
   and a previous-year event at the first date of the following year whose
   prior day is on or after it (29 February moves to 1 March for YTD and drops
   out of MTD, whose previous window never holds it).  An event belongs
   to a period anchor: the first day of its year (YTD) or month (MTD).
3. **Carry forward.**  A window per (period, anchor, keys) ordered by position
   gives running sums of both sides.  A running row holds for every as-of
   date from its position up to the day before the next event, so one
   ``explode(sequence(...))`` emits each output row exactly once; nothing
   joins every fact row to every date.

A window partition holds at most four events per calendar day of one period
(current and previous side, two file labels each), so a store with a third
of all lines is no harder than any other.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import (
    check_range,
    is_leap_day,
    next_year_position,
    period_end,
)
from tillroll.schema import CUR, KEYS, MEASURES, PERIODS, PREV, SALES_DATE, SUM_TYPE, side_columns
from tillroll.sources.sales_files import year_label


def needed_years(start, end) -> list[int]:
    """File years read by the as-of dates of [start, end]."""
    lo, hi = check_range(start, end)
    return list(range(lo.year - 1, hi.year + 1))


def _prior(day: _dt.date) -> _dt.date:
    """The same day one year earlier; 29 February becomes 28 February."""
    return day.replace(year=day.year - 1, day=28) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def counted_day(t: Column, lo: _dt.date, hi: _dt.date, periods: Sequence[str]) -> Column:
    """The day a sale on ``t`` is summed under for the as-of dates of [lo, hi], NULL when none of them reads it.

    Days on which some as-of date's window ends keep their own date.  Days
    before them are always read together, so each stretch of them is summed
    under its last day: an opening balance per month to date and, for YTD,
    one for the months before.  A day that opens one year but ends windows
    of the next (a range across New Year) keeps its own date.
    """
    day = _dt.timedelta(days=1)
    before = lo - day
    ends = t.between(F.lit(_prior(before) + day), F.lit(_prior(hi))) | t.between(F.lit(lo), F.lit(hi))
    out = F.when(ends, t)
    for year, last in ((lo.year - 1, _prior(before)), (lo.year, before)):
        month = _dt.date(year, lo.month, 1)
        stretches = [(month, last)]
        if "ytd" in periods:
            stretches.append((_dt.date(year, 1, 1), month - day))
        for first, end in stretches:
            if first <= end:
                out = out.when(t.between(F.lit(first), F.lit(end)), F.lit(end))
    return out


def labelled_lines(lines: DataFrame, source_col: str = "source_file") -> DataFrame:
    """Typed lines with the year label of their file as ``_label``.

    Lines that already carry ``_label`` (such as daily totals kept per file
    label) are used as they are.
    """
    if "_label" in lines.columns:
        return lines
    return lines.withColumn("_label", year_label(source_col))


def daily_side_totals(
    lines: DataFrame,
    lo: _dt.date,
    hi: _dt.date,
    periods: Sequence[str] = PERIODS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    date_col: str = SALES_DATE,
) -> DataFrame:
    """Per (counted day, keys, lag): sums and line count of the lines that as-of dates of [lo, hi] read.

    ``lines`` are typed lines with ``_label``.  The lag (y - L) mod 100 of a
    line dated in year y from a file labelled L decides its use: it counts for
    the current side of as-of year y when the lag is 0 or 1 (that year reads
    the file), and for the previous side of as-of year y + 1 when it is 99 or
    0.  Other lags are never read by a window that holds the line.
    """
    t = F.col(date_col)
    lag = F.pmod(F.year(t) - F.col("_label"), F.lit(100))
    return (
        # Stored totals are read only as far as their files hold these days.
        lines.where(t.between(F.lit(_dt.date(lo.year - 1, 1, 1)), F.lit(hi)))
        .withColumn("_lag", lag)
        .withColumn(date_col, counted_day(t, lo, hi, periods))
        .where(F.col(date_col).isNotNull() & F.col("_lag").isin(0, 1, 99))
        .groupBy(date_col, *keys, "_lag")
        .agg(*[F.sum(m).alias(m) for m in measures], F.count(F.lit(1)).alias("_n"))
    )


def _events(daily: DataFrame, periods: Sequence[str], keys, measures, date_col) -> DataFrame:
    """Each daily total as up to one current and one previous event per period.

    One ``explode`` over the (period, side) pairs keeps a single scan and
    aggregate of the lines under every event.
    """
    t = F.col(date_col)
    pairs = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(s).alias("s")) for p in periods for s in (CUR, PREV)])
    e = daily.select("*", F.explode(pairs).alias("_e"))
    period, is_cur = F.col("_e.p"), F.col("_e.s") == CUR
    lag = F.col("_lag")
    pos = F.when(is_cur, t).when(period == "ytd", next_year_position(t)).otherwise(F.add_months(t, 12))
    keep = F.when(is_cur, lag.isin(0, 1)).otherwise(lag.isin(99, 0) & ~((period == "mtd") & is_leap_day(t)))
    zero = F.lit(0).cast("bigint")
    cols = [period.alias("period"), pos.alias("_pos"), *keys]
    for m in measures:
        cols.append(F.when(is_cur, F.col(m)).alias(f"{m}_{CUR}"))
        cols.append(F.when(~is_cur, F.col(m)).alias(f"{m}_{PREV}"))
    cols += [
        F.when(is_cur, F.col("_n")).otherwise(zero).alias("_n_cur"),
        F.when(is_cur, zero).otherwise(F.col("_n")).alias("_n_prev"),
    ]
    out = e.where(keep).select(*cols)
    anchor = F.when(F.col("period") == "ytd", F.trunc("_pos", "year")).otherwise(F.trunc("_pos", "month"))
    return out.withColumn("_anchor", anchor)


def range_events(
    lines: DataFrame,
    lo: _dt.date,
    hi: _dt.date,
    periods: Sequence[str] = PERIODS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    date_col: str = SALES_DATE,
) -> DataFrame:
    """The events that as-of dates of [lo, hi] read: period, ``_anchor``, ``_pos``, keys, m_cur, m_prev, ``_n_cur``, ``_n_prev``."""
    for p in periods:
        if p not in PERIODS:
            raise ValueError(f"period must be 'ytd' or 'mtd', not {p!r}")
    daily = daily_side_totals(labelled_lines(lines), lo, hi, periods, keys, measures, date_col)
    first_anchor = {p: (lo.replace(month=1, day=1) if p == "ytd" else lo.replace(day=1)) for p in periods}
    relevant = F.lit(False)
    for p in periods:
        relevant = relevant | ((F.col("period") == p) & (F.col("_anchor") >= F.lit(first_anchor[p])))
    return _events(daily, periods, keys, measures, date_col).where(relevant & (F.col("_pos") <= F.lit(hi)))


def carry_forward(events: DataFrame, lo: _dt.date, hi: _dt.date, keys: Sequence[str], totals: dict[str, tuple[str, str]]) -> DataFrame:
    """Running totals of the events, one row for each run of dates in [lo, hi] without a new event.

    ``totals`` maps each result column to the event column summed up and its type.
    """
    # Events tied on a position get one running row each; only the last of
    # them reaches the next position, the others cover no date and drop out.
    order = Window.partitionBy("period", "_anchor", *keys).orderBy("_pos")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = [F.sum(c).over(running).cast(dtype).alias(name) for name, (c, dtype) in totals.items()]
    nxt = F.lead("_pos").over(order)
    anchor_end = F.when(F.col("period") == "ytd", period_end(F.col("_anchor"), "ytd")).otherwise(period_end(F.col("_anchor"), "mtd"))
    carried = events.select(
        "period",
        *keys,
        *sums,
        F.greatest(F.col("_pos"), F.lit(lo)).alias("valid_from"),
        F.least(F.coalesce(F.date_sub(nxt, 1), anchor_end), anchor_end, F.lit(hi)).alias("valid_to"),
    )
    return carried.where(F.col("valid_from") <= F.col("valid_to"))


def each_date(runs: DataFrame) -> DataFrame:
    """Every run once for each of its dates: period, as_of, then the other columns."""
    as_of = F.explode(F.sequence("valid_from", "valid_to")).alias("as_of")
    return runs.select("period", as_of, *[c for c in runs.columns if c not in ("period", "valid_from", "valid_to")])


def in_stretches(runs: DataFrame, days: int) -> DataFrame:
    """The runs cut where a stretch of ``days`` calendar days begins, with the number of their stretch as ``stretch``."""
    number = [F.floor(F.unix_date(c) / days).cast("int") for c in ("valid_from", "valid_to")]
    first = F.date_from_unix_date(F.col("stretch") * days)
    cut = runs.withColumn("stretch", F.explode(F.sequence(*number)))
    return cut.withColumns({"valid_from": F.greatest("valid_from", first), "valid_to": F.least("valid_to", F.date_add(first, days - 1))})


def comparison_runs(
    lines: DataFrame,
    start,
    end,
    periods: Sequence[str] = PERIODS,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    date_col: str = SALES_DATE,
    dtype: str = SUM_TYPE,
    with_counts: bool = False,
) -> DataFrame:
    """YTD and/or MTD comparisons of the as-of dates in [start, end], one row for each run of dates without sales.

    ``lines`` are typed lines (see :func:`tillroll.sources.sales_files.typed`)
    of any set of files; each line's file label decides which as-of years
    may use it.  Returns period, keys, m_cur and m_prev per measure, and the
    first and last as-of date the row holds for, ``valid_from`` and ``valid_to``.
    Runs of a group never overlap; neighbours may hold the same figures.  With
    ``with_counts`` each row also holds ``n_cur`` and ``n_prev``, the lines of
    each window, so a group whose lines are all unparsable still shows which
    years it sold in.
    """
    lo, hi = check_range(start, end)
    totals = {c: (c, dtype) for c in side_columns(measures)}
    if with_counts:
        totals |= {"n_cur": ("_n_cur", "bigint"), "n_prev": ("_n_prev", "bigint")}
    return carry_forward(range_events(lines, lo, hi, periods, keys, measures, date_col), lo, hi, keys, totals)


def backfill(lines: DataFrame, start, end, periods: Sequence[str] = PERIODS, with_counts: bool = False, **options) -> DataFrame:
    """YTD and/or MTD comparison rows for every as-of date in [start, end].

    Each run of :func:`comparison_runs`, which also takes the other options,
    is given out once for each of its dates: period, as_of, keys, and m_cur,
    m_prev per measure.  Dates without any group give no rows.
    """
    return each_date(comparison_runs(lines, start, end, periods, with_counts=with_counts, **options))


def merged_runs(runs: DataFrame, keys: Sequence[str] = KEYS, measures: Sequence[str] = MEASURES) -> DataFrame:
    """The runs with neighbours of equal figures joined to one; a day between two runs keeps them apart."""
    unit, sides = ["period", *keys], side_columns(measures)
    order = Window.partitionBy(*unit).orderBy("valid_from")
    before = F.lag("valid_to").over(order)
    same = F.struct(*sides).eqNullSafe(F.lag(F.struct(*sides)).over(order)) & (F.date_add(before, 1) == F.col("valid_from"))
    end = F.last("valid_to").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    marked = runs.select("*", before.alias("_before"), end.alias("_end"), F.when(same, False).otherwise(True).alias("_new"))
    # A merged run ends where the row before the next one ends.
    valid_to = F.coalesce(F.lead("_before").over(order), "_end").alias("valid_to")
    return marked.where("_new").select(*unit, "valid_from", valid_to, *sides)
