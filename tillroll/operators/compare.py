"""Period-to-date comparison for one as-of date: this year beside last year.

The two windows are summed in one aggregate over the lines of either window.
That is one scan and one shuffle instead of two aggregates and a join, and
a group present in one window only gets NULLs on the other side for free.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import as_date, yy
from tillroll.operators.aggregate import side_by_side
from tillroll.schema import CUR, KEYS, MEASURES, PREV, SALES_DATE, SUM_TYPE, side_columns


def prior_day(d: _dt.date) -> _dt.date:
    """Same month and day a year earlier; 29 February becomes 28 February."""
    if d.month == 2 and d.day == 29:
        return _dt.date(d.year - 1, 2, 28)
    return d.replace(year=d.year - 1)


@dataclass(frozen=True)
class Windows:
    """Both windows of a period as of one date; ends are inclusive."""

    period: str
    as_of: _dt.date
    cur_lo: _dt.date
    cur_hi: _dt.date
    prev_lo: _dt.date
    prev_hi: _dt.date

    @property
    def years(self) -> tuple[int, int]:
        """The as-of year and the year before: the file years a run reads."""
        return self.as_of.year, self.as_of.year - 1

    @property
    def labels(self) -> tuple[str, str]:
        return yy(self.as_of.year), yy(self.as_of.year - 1)


def windows(as_of, period: str) -> Windows:
    """Current window [period start, d]; previous [same start a year back, prior d]."""
    if period not in ("ytd", "mtd"):
        raise ValueError(f"period must be 'ytd' or 'mtd', not {period!r}")
    d = as_date(as_of)
    lo = d.replace(month=1, day=1) if period == "ytd" else d.replace(day=1)
    return Windows(period, d, lo, d, lo.replace(year=lo.year - 1), prior_day(d))


def period_comparison(
    lines: DataFrame,
    as_of,
    period: str,
    keys: Sequence[str] = KEYS,
    measures: Sequence[str] = MEASURES,
    date_col: str = SALES_DATE,
    with_counts: bool = False,
    dtype: str = SUM_TYPE,
) -> DataFrame:
    """Sums of each window by ``keys``, current year first.

    ``lines`` are typed lines (a parsed date and decimal measures) of the
    files the as-of date reads.  With ``with_counts`` the result also holds
    ``n_cur`` and ``n_prev``, the number of lines of each window, which tell
    whether a group sold in both years even when its values are NULL.
    """
    w = windows(as_of, period)
    date = F.col(date_col)
    in_cur = date.between(F.lit(w.cur_lo), F.lit(w.cur_hi))
    in_prev = date.between(F.lit(w.prev_lo), F.lit(w.prev_hi))
    out = side_by_side(lines, in_cur, in_prev, keys, measures, dtype, with_counts)
    return out.select(*keys, *side_columns(measures), *(["n_cur", "n_prev"] if with_counts else []))


def key_status(n_cur, n_prev):
    """'both', 'current_only' or 'previous_only' from per-window line counts."""
    n_cur, n_prev = F.col(n_cur) if isinstance(n_cur, str) else n_cur, F.col(n_prev) if isinstance(n_prev, str) else n_prev
    return (
        F.when((n_cur > 0) & (n_prev > 0), "both")
        .when(n_cur > 0, "current_only")
        .when(n_prev > 0, "previous_only")
    )


def year_labelled(df: DataFrame, as_of, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Rename m_cur and m_prev to m<YY> and m<PP> after the as-of year."""
    d = as_date(as_of)
    cur, prev = yy(d.year), yy(d.year - 1)
    mapping = {}
    for m in measures:
        mapping[f"{m}_{CUR}"] = f"{m}{cur}"
        mapping[f"{m}_{PREV}"] = f"{m}{prev}"
    return df.withColumnsRenamed(mapping)
