"""Lenient conversion of measure text to exact decimals, and strict sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schema import SUM_TYPE, VALUE_TYPE

# A measure: optional sign, digits, optionally a point and one to four digits,
# with any surrounding white space.
_PLAIN_NUMBER = r"^\s*[+-]?\d+(\.\d{1,4})?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_decimal(c, dtype: str = VALUE_TYPE) -> Column:
    """Exact value of measure text, NULL when it is not a plain number.

    Surrounding white space is ignored.  Thousands separators, 'n/a',
    exponents, letters and empty text give NULL instead of failing the job,
    as do numbers too large for the type.
    """
    text = _col(c)
    # The cast itself ignores surrounding white space.
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast(dtype))


def exact_sum(c, dtype: str = SUM_TYPE) -> Column:
    """Sum skipping NULLs; NULL when no value is present."""
    return F.sum(_col(c)).cast(dtype)


def strict_sum(c, dtype: str = SUM_TYPE) -> Column:
    """Sum that is NULL as soon as one summed value is NULL."""
    c = _col(c)
    return F.when(F.count(c) == F.count(F.lit(1)), F.sum(c)).cast(dtype)
