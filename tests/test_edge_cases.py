"""Window edges, leap days, NULL keys and bad values on a hand-made fixture.

Every line sits in the export of its own year; expected net sales were
worked out by hand from the rows below.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import lines_frame, measure_cols
from tillroll.operators.backfill import backfill
from tillroll.operators.compare import period_comparison
from tillroll.sources.sales_files import typed

# tanggal, store_code, store_desc, system, netsales (None is an empty field)
FIXTURE = [
    ("2019-01-01", "001", "ALPHA", "A", "1"),
    ("2019-02-28", "001", "ALPHA", "A", "2"),
    ("2019-03-10", "001", "ALPHA", "A", "4"),
    ("2019-03-11", "001", "ALPHA", "A", "8"),
    ("2019-03-05", "002", "BETA", "A", "16"),
    ("2019-03-02", "003", "GAMMA", None, "32"),
    ("2020-01-01", "001", "ALPHA", "A", "100"),
    ("2020-02-29", "001", "ALPHA", "A", "200"),
    ("2020-03-01", "001", "ALPHA", "A", "400"),
    ("2020-03-10", "001", "ALPHA", "A", "800"),
    ("2020-03-10", "001", "ALPHA", "A", "800"),
    ("2020-03-10", "001", "ALPHA", "A", "abc"),
    ("2020-03-11", "001", "ALPHA", "A", "-50"),
    ("2020-03-05", "002", "BETA NEW", "A", "30"),
    ("2020-03-02", "003", "GAMMA", None, "60"),
    ("2020-03-03", "004", "DELTA", "A", None),
    ("not-a-date", "001", "ALPHA", "A", "9999"),
    ("2021-02-28", "001", "ALPHA", "A", "7"),
]

N = None
EXPECTED = {
    ("ytd", "2020-03-10"): {"ALPHA": (2300, 7), "BETA": (N, 16), "BETA NEW": (30, N), "GAMMA": (60, 32), "DELTA": (N, N)},
    ("mtd", "2020-03-10"): {"ALPHA": (2000, 4), "BETA": (N, 16), "BETA NEW": (30, N), "GAMMA": (60, 32), "DELTA": (N, N)},
    ("mtd", "2020-03-11"): {"ALPHA": (1950, 12), "BETA": (N, 16), "BETA NEW": (30, N), "GAMMA": (60, 32), "DELTA": (N, N)},
    ("mtd", "2020-02-29"): {"ALPHA": (200, 2)},
    ("mtd", "2021-02-28"): {"ALPHA": (7, N)},
    ("ytd", "2021-02-28"): {"ALPHA": (7, 100)},
    ("ytd", "2021-03-01"): {"ALPHA": (7, 700)},
    ("mtd", "2020-06-15"): {},
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = []
    for tanggal, code, desc, system, netsales in FIXTURE:
        year = tanggal[2:4] if tanggal[:2] == "20" else "20"
        rows.append(
            {
                "source_file": f"sales_article_{year}_0101_r00.csv",
                "tanggal": tanggal,
                "store_code": code,
                "store_desc": desc,
                "system": system,
                "note": "made-up fixture row",
                **measure_cols(netsales),
            }
        )
    return typed(lines_frame(spark, rows)).cache()


def _as_table(df):
    out = {}
    for r in df.collect():
        cur = None if r.netsales_cur is None else int(r.netsales_cur)
        prev = None if r.netsales_prev is None else int(r.netsales_prev)
        out[r.store_desc] = (cur, prev)
    return out


@pytest.mark.parametrize("period,as_of", list(EXPECTED), ids=[f"{p}-{d}" for p, d in EXPECTED])
def test_single_date_comparison(lines, period, as_of):
    assert _as_table(period_comparison(lines, as_of, period)) == EXPECTED[(period, as_of)]


@pytest.mark.parametrize("period,as_of", list(EXPECTED), ids=[f"{p}-{d}" for p, d in EXPECTED])
def test_backfill_at_date(lines, period, as_of):
    d = dt.date.fromisoformat(as_of)
    got = backfill(lines, d - dt.timedelta(days=3), d, periods=(period,)).where(F.col("as_of") == d)
    assert _as_table(got) == EXPECTED[(period, as_of)]


def test_measures_are_not_swapped(lines):
    r = period_comparison(lines, "2020-03-10", "ytd").where(F.col("store_desc") == "ALPHA").first()
    assert r.qty_cur == 2 * r.netsales_cur and r.profit_cur == 6 * r.netsales_cur
    assert r.netsales_cur == Decimal("2300.0000")


def test_null_key_is_its_own_group(lines):
    df = period_comparison(lines, "2020-03-10", "ytd")
    assert df.where(F.col("system").isNull()).count() == 1
    assert df.count() == 5
