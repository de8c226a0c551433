"""Snapshot and report file names, and month labels.

Snapshot files are named sales-<period>-<yyyy-MM-dd>.RDS and monthly reports
sales-month-<yyyy-MM>.RDS.  The rows inside carry neither period nor date, so
the name is the only place they are recorded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; labels never follow the machine locale.
ENGLISH_MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_SNAPSHOT_NAME = r"^sales-(ytd|mtd)-(\d{4}-\d{2}-\d{2})\.RDS$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def snapshot_name(period, as_of) -> Column:
    """sales-<period>-<yyyy-MM-dd>.RDS"""
    return F.concat(
        F.lit("sales-"), _col(period), F.lit("-"), F.date_format(_col(as_of), "yyyy-MM-dd"), F.lit(".RDS")
    )


def parsed_period(name) -> Column:
    """'ytd' or 'mtd' when the name is a well-formed snapshot name, else NULL."""
    name = _col(name)
    p = F.regexp_extract(name, _SNAPSHOT_NAME, 1)
    return F.when(parsed_as_of(name).isNotNull(), p)


def parsed_as_of(name) -> Column:
    """As-of date of a well-formed snapshot name with a valid date, else NULL."""
    d = F.regexp_extract(_col(name), _SNAPSHOT_NAME, 2)
    return F.try_to_date(F.nullif(d, F.lit("")), "yyyy-MM-dd")


def month_text(d) -> Column:
    """yyyy-MM text of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def english_month_name(d) -> Column:
    """Full English name of the date's month."""
    names = F.array(*[F.lit(n) for n in ENGLISH_MONTHS])
    return F.element_at(names, F.month(_col(d)))
