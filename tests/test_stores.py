"""Snapshot and monthly stores: unit replacement, empty units, month choice."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillroll.operators import monthly as M
from tillroll.operators.backfill import in_stretches
from tillroll.plans.jobs import daily_snapshot_job, write_monthly
from tillroll.plans.monthly import report_from, require_months
from tillroll.schema import KEYS, SNAPSHOT_MEASURES
from tillroll.sources.stores import MonthlyStore, SnapshotStore

D = dt.date


def _rows(spark, items):
    """Snapshot rows (period, as_of, store_code, netsales_cur); other values NULL."""
    cols = ["period", "as_of", *KEYS, *SNAPSHOT_MEASURES]
    data = []
    for period, as_of, store, value in items:
        row = {c: None for c in cols}
        row.update(period=period, as_of=as_of, store_code=store, netsales_cur=None if value is None else Decimal(value))
        data.append(tuple(row[c] for c in cols))
    schema = "period string, as_of date, " + ", ".join(f"{k} string" for k in KEYS) + ", " + ", ".join(
        f"{m} decimal(28,4)" for m in SNAPSHOT_MEASURES
    )
    return spark.createDataFrame(data, schema)


def _units(spark, pairs):
    return spark.createDataFrame(pairs, "period string, as_of date")


@pytest.fixture()
def store(spark):
    return SnapshotStore(spark, tempfile.mkdtemp(prefix="run-snapshots-"))


def test_rewrite_replaces_one_date_and_keeps_others(spark, store):
    a, b = D(2024, 3, 10), D(2024, 3, 11)
    store.write(_rows(spark, [("ytd", a, "001", 1), ("ytd", b, "001", 2)]), _units(spark, [("ytd", a), ("ytd", b)]))
    store.write(_rows(spark, [("ytd", a, "002", 5)]), _units(spark, [("ytd", a)]))
    got = {(r.as_of, r.store_code, int(r.netsales_cur)) for r in store.rows().collect()}
    assert got == {(a, "002", 5), (b, "001", 2)}


def test_empty_rewrite_clears_and_stays_listed(spark, store):
    a = D(2024, 3, 10)
    store.write(_rows(spark, [("mtd", a, "001", 1)]), _units(spark, [("mtd", a)]))
    store.write(_rows(spark, []), _units(spark, [("mtd", a)]))
    assert store.rows().count() == 0
    assert [tuple(r) for r in store.listing().collect()] == [("sales-mtd-2024-03-10.RDS", "mtd", a)]
    assert [tuple(r) for r in store.counts().collect()] == [("mtd", a, 0)]


def test_missing_store_reads_empty(spark):
    st = SnapshotStore(spark, tempfile.mkdtemp(prefix="run-empty-") + "/absent")
    assert st.rows().count() == 0 and st.listing().count() == 0


def _listing(spark, names):
    return spark.createDataFrame([(n, dt.datetime(2024, 1, 1)) for n in names], "file_name string, modified_at timestamp")


def _file_rows(spark, items):
    cols = ["file_name", *KEYS, *SNAPSHOT_MEASURES]
    data = []
    for name, store, qty_cur in items:
        row = {c: None for c in cols}
        row.update(file_name=name, store_code=store, qty_cur=None if qty_cur is None else Decimal(qty_cur))
        data.append(tuple(row[c] for c in cols))
    schema = "file_name string, " + ", ".join(f"{k} string" for k in KEYS) + ", " + ", ".join(
        f"{m} decimal(28,4)" for m in SNAPSHOT_MEASURES
    )
    return spark.createDataFrame(data, schema)


def test_month_uses_latest_listed_snapshot_only(spark):
    listing = _listing(spark, ["sales-mtd-2020-03-10.RDS", "sales-mtd-2020-03-11.RDS", "sales-ytd-2020-03-12.RDS"])
    rows = _file_rows(spark, [("sales-mtd-2020-03-10.RDS", "001", 5), ("sales-mtd-2020-03-10.RDS", "009", 1), ("sales-mtd-2020-03-11.RDS", "001", 7)])
    got = [(r.month, r.store_code, int(r.qty_cur), r.month_name) for r in report_from(listing, rows, "2020-03", "2020-03").collect()]
    assert got == [("2020-03", "001", 7, "March")]


def test_empty_latest_snapshot_gives_empty_report(spark):
    listing = _listing(spark, ["sales-mtd-2024-11-10.RDS", "sales-mtd-2024-11-29.RDS"])
    rows = _file_rows(spark, [("sales-mtd-2024-11-10.RDS", "001", 5)])
    assert report_from(listing, rows, "2024-11", "2024-11").count() == 0
    chosen = M.latest_per_month(M.mtd_listing(listing, "2024-11", "2024-11")).collect()
    assert [(r.month, r.file_name) for r in chosen] == [("2024-11", "sales-mtd-2024-11-29.RDS")]


def test_strict_sum_and_repeated_rows(spark):
    listing = _listing(spark, ["sales-mtd-2024-05-31.RDS"])
    rows = _file_rows(spark, [("sales-mtd-2024-05-31.RDS", "001", 5), ("sales-mtd-2024-05-31.RDS", "001", None),
                              ("sales-mtd-2024-05-31.RDS", "002", 3), ("sales-mtd-2024-05-31.RDS", "002", 3)])
    got = {r.store_code: r.qty_cur for r in report_from(listing, rows, "2024-05", "2024-05").collect()}
    assert got == {"001": None, "002": Decimal("6.0000")}


def test_strict_months_and_monthly_store(spark):
    listing = _listing(spark, ["sales-mtd-2024-07-31.RDS", "sales-mtd-2024-09-30.RDS", "sales-mtd-2024-08-xx.RDS.bak"])
    with pytest.raises(ValueError, match="2024-08"):
        require_months(listing, spark, "2024-07", "2024-09")
    rows = _file_rows(spark, [("sales-mtd-2024-07-31.RDS", "001", 1)])
    st = MonthlyStore(spark, tempfile.mkdtemp(prefix="run-monthly-"))
    out = write_monthly(st, listing, rows, "2024-07", "2024-09")
    assert out.count() == 1
    assert {(r.month, r.n_rows) for r in st.counts().collect()} == {("2024-07", 1), ("2024-09", 0)}
    write_monthly(st, listing, _file_rows(spark, []), "2024-07", "2024-07")
    assert {(r.month, r.n_rows) for r in st.counts().collect()} == {("2024-07", 0), ("2024-09", 0)}


def test_a_small_snapshot_is_one_file(spark, sf0001, tmp_path):
    store = tmp_path / "store"
    daily_snapshot_job(spark, sf0001, "2024-02-27", "2024-03-02", str(store))
    files = [len(list(unit.glob("*.parquet"))) for unit in store.glob("period=*/as_of=*")]
    assert files == [1] * 10


def test_a_run_is_written_on_each_listed_date_and_travels_once_for_a_few(spark, store):
    first, last = dt.date(2024, 2, 27), dt.date(2024, 3, 7)
    runs = _rows(spark, [("ytd", first, "001", 1)]).withColumnRenamed("as_of", "valid_from").withColumn("valid_to", F.lit(last))
    cut = in_stretches(runs, 3).select("valid_from", "valid_to").collect()
    days = [r.valid_from + dt.timedelta(days=n) for r in cut for n in range((r.valid_to - r.valid_from).days + 1)]
    assert sorted(days) == [first + dt.timedelta(days=n) for n in range(10)] and len(cut) <= 5
    listed = [("ytd", first), ("ytd", last), ("mtd", first)]
    store.write_runs(runs, _units(spark, listed))
    assert sorted((r.period, r.as_of) for r in store.rows().collect()) == sorted(listed[:2])
    assert sorted((r.period, r.as_of) for r in store.listing().collect()) == sorted(listed)
