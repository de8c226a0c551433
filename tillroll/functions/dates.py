"""Calendar expressions: lenient date parsing and period window bounds.

Everything here returns a Column, so a bound is computed per row inside the
JVM and one plan covers any number of as-of dates.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sales date: yyyy-MM-dd, optionally followed by a space or 'T' and anything,
# with any surrounding white space.
_ISO_DATE_PREFIX = r"(?s)^\s*(\d{4}-\d{2}-\d{2})(?:[ T].*|\s*)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sales_date(c) -> Column:
    """Date named by a sales date text, or NULL.

    The trimmed text must start with a valid calendar date written
    yyyy-MM-dd, followed by nothing or by a space or 'T' and anything.
    Other shapes (dd/MM/yyyy, bare years, 2023-02-29, empty) give NULL.
    """
    head = F.regexp_extract(_col(c), _ISO_DATE_PREFIX, 1)
    # A strict cast: an impossible day such as 2023-02-29 gives NULL.
    return head.try_cast("date")


def prior_date(c) -> Column:
    """The same month and day one year earlier; 29 February becomes 28 February."""
    return F.add_months(_col(c), -12)


def year_start(c) -> Column:
    return F.trunc(_col(c), "year")


def period_end(c, period: str) -> Column:
    """Last day of the year (ytd) or month (mtd) containing the date."""
    if period == "ytd":
        return F.date_sub(F.add_months(year_start(c), 12), 1)
    return F.last_day(_col(c))


def is_leap_day(c) -> Column:
    c = _col(c)
    return (F.month(c) == 2) & (F.dayofmonth(c) == 29)


def next_year_position(c) -> Column:
    """Earliest date of the following year whose prior_date is on or after c.

    A previous-year sale on date t belongs to the previous-year window of
    every as-of date d with prior_date(d) >= t, that is to every d on or after
    this position.  29 February has no twin, so it moves to 1 March.
    """
    c = _col(c)
    return F.when(is_leap_day(c), F.date_add(F.add_months(c, 12), 1)).otherwise(
        F.add_months(c, 12)
    )


def two_digit_year(c) -> Column:
    """Zero-padded last two digits of the year: 2000 gives '00', 2024 '24'."""
    return F.lpad(F.pmod(F.year(_col(c)), F.lit(100)).cast("string"), 2, "0")


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / micros_per_day).cast("int"))


def as_date(value) -> _dt.date:
    """Accept a date, a datetime or yyyy-MM-dd text."""
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    return _dt.date.fromisoformat(str(value))


def as_month(value) -> _dt.date:
    """First day of a month given as a date or yyyy-MM / yyyy-MM-dd text."""
    if isinstance(value, (_dt.date, _dt.datetime)):
        d = as_date(value)
    else:
        text = str(value)
        d = _dt.date.fromisoformat(text + "-01" if len(text) == 7 else text)
    return d.replace(day=1)


def yy(year: int) -> str:
    """Two-digit label of a year, zero padded."""
    return f"{year % 100:02d}"


def check_range(start, end, what: str = "date range") -> tuple[_dt.date, _dt.date]:
    """Validate start <= end before any data is read."""
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"{what}: start {lo.isoformat()} is after end {hi.isoformat()}")
    return lo, hi
