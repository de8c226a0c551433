"""Column names and types shared by every report.

A sales line carries a date, eleven grouping keys (store and merchandise
hierarchy plus a channel label) and six additive measures.  All of them
arrive as text; the reports parse the date once and the measures leniently.
"""

from __future__ import annotations

# The eleven grouping keys, in the order the reports list them.
KEYS: tuple[str, ...] = (
    "store_code",
    "store_desc",
    "directorate_code",
    "directorate_name",
    "div",
    "divdesc",
    "cat",
    "catdesc",
    "subcat",
    "subcatdesc",
    "system",
)

# The six additive measures, in report order.
MEASURES: tuple[str, ...] = ("netsales", "qty", "sales", "cogs", "ppn", "profit")

# The measures the monthly report keeps, in its order.
MONTHLY_MEASURES: tuple[str, ...] = ("qty", "netsales", "profit")

DATE_TEXT = "tanggal"
SALES_DATE = "sales_date"
SOURCE_FILE = "source_file"

# Columns of a standard sales file header, in the order the export writes them.
STANDARD_COLUMNS: tuple[str, ...] = (
    "tanggal",
    "store_code",
    "store_desc",
    "directorate_code",
    "directorate_name",
    "div",
    "divdesc",
    "cat",
    "catdesc",
    "subcat",
    "subcatdesc",
    "system",
    "article_code",
    "article_desc",
    "netsales",
    "qty",
    "sales",
    "cogs",
    "ppn",
    "profit",
)

# Header columns a file must have for the reports to read it.
REQUIRED_COLUMNS: tuple[str, ...] = tuple(
    c for c in STANDARD_COLUMNS if c not in ("article_code", "article_desc")
)

# Optional trailing column some exports add.
NOTE = "note"

# Exact types: parsed line values and summed totals.
VALUE_TYPE = "decimal(18,4)"
SUM_TYPE = "decimal(28,4)"
TOTAL_TYPE = "decimal(38,4)"

PERIODS: tuple[str, ...] = ("ytd", "mtd")
CUR = "cur"
PREV = "prev"


def side_columns(measures=MEASURES) -> list[str]:
    """Snapshot measure columns: each measure as current, then previous."""
    return [f"{m}_{s}" for m in measures for s in (CUR, PREV)]


def monthly_columns(measures=MONTHLY_MEASURES) -> list[str]:
    """Monthly report measure columns: each measure as previous, then current."""
    return [f"{m}_{s}" for m in measures for s in (PREV, CUR)]


SNAPSHOT_MEASURES: tuple[str, ...] = tuple(side_columns())
