"""YTD and MTD snapshots of a date range kept current while sales files stream in.

The stream maintains labelled daily totals (see
:mod:`tillroll.streaming.daily_totals`).  After each micro-batch has stored its
totals, the (period, as_of) pairs of the range those totals fall
into are restated from the whole totals table and written to the snapshot
store, replacing the earlier content of exactly those snapshots.  A line
dated t reaches the current side of every as-of date from t to the end of
its period, and the previous side of the same span one year later, so a
late line restates only the dates it enters.  Snapshots of the range that the
store still lacks are written too, empty ones included.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.dates import check_range, is_leap_day, next_year_position, period_end
from tillroll.operators.backfill import backfill
from tillroll.plans.comparisons import as_of_calendar
from tillroll.schema import PERIODS, SALES_DATE
from tillroll.sources.stores import SnapshotStore
from tillroll.storage import materialize
from tillroll.streaming.daily_totals import DailyTotalsTable, run


def touched_pairs(changed: DataFrame, lo: _dt.date, hi: _dt.date) -> DataFrame:
    """(period, as_of) pairs of [lo, hi] whose windows hold a changed day total."""
    t = F.col(SALES_DATE)
    lag = F.pmod(F.year(t) - F.col("_label"), F.lit(100))
    days = changed.select(SALES_DATE, "_label").distinct()
    spans = []
    for period in PERIODS:
        cur = days.where(lag.isin(0, 1)).select(t.alias("_from"))
        prev_src = days.where(lag.isin(99, 0))
        if period == "ytd":
            prev = prev_src.select(next_year_position(t).alias("_from"))
        else:
            prev = prev_src.where(~is_leap_day(t)).select(F.add_months(t, 12).alias("_from"))
        for side in (cur, prev):
            spans.append(
                side.select(
                    F.lit(period).alias("period"),
                    F.greatest(F.col("_from"), F.lit(lo)).alias("_lo"),
                    F.least(period_end(F.col("_from"), period), F.lit(hi)).alias("_hi"),
                )
            )
    out = spans[0]
    for s in spans[1:]:
        out = out.unionByName(s)
    out = out.where(F.col("_lo") <= F.col("_hi")).distinct()
    return out.select("period", F.explode(F.sequence("_lo", "_hi")).alias("as_of")).distinct()


def run_refresh(
    lines_stream: DataFrame,
    totals: DailyTotalsTable,
    store: SnapshotStore,
    checkpoint: str,
    start,
    end,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream that keeps the snapshots of [start, end] in ``store`` current."""
    lo, hi = check_range(start, end)
    spark = lines_stream.sparkSession

    def restate(changed: DataFrame, batch_id: int) -> None:
        unwritten = as_of_calendar(spark, lo, hi).join(store.units_listed(), ["period", "as_of"], "left_anti")
        pairs = materialize(touched_pairs(changed, lo, hi).unionByName(unwritten).distinct())
        span = pairs.agg(F.min("as_of").alias("lo"), F.max("as_of").alias("hi")).first()
        if span.lo is None:
            return
        rows = backfill(totals.as_lines(), span.lo, span.hi)
        store.write(rows.join(F.broadcast(pairs), ["period", "as_of"], "left_semi"), pairs)

    return run(lines_stream, totals, checkpoint, on_batch=restate, available_now=available_now)
