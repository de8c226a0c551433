"""Parquet stores for snapshots and monthly reports.

A store is one Parquet table partitioned by its unit: (period, as_of) for
snapshots, month for reports.  Writing a set of units replaces exactly those
partitions (dynamic partition overwrite) and leaves the rest untouched.

Every written unit also gets one placeholder row.  That keeps an empty unit
listed, and makes its rewrite replace earlier content even when the new
content has no rows, since a unit with no row would otherwise not be
touched by the overwrite.  Readers never see the placeholder.  A unit is
stored as one file, or as several of Spark's advisory partition size.

For exchange with the older export layout, a store can be shown as a file
listing (``file_name``) and rows tagged with ``file_name``, and can be filled
from such a listing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.names import parsed_as_of, parsed_period, snapshot_name
from tillroll.operators.backfill import each_date, in_stretches
from tillroll.schema import KEYS, MONTHLY_MEASURES, SNAPSHOT_MEASURES, SUM_TYPE, monthly_columns
from tillroll.storage import read_or_empty

PLACEHOLDER = "placeholder"
# Days of snapshots that are written together.
STRETCH = 3


def _decimal() -> T.DecimalType:
    p, s = SUM_TYPE[len("decimal(") : -1].split(",")
    return T.DecimalType(int(p), int(s))


class PartitionedStore:
    """A Parquet table whose partitions are replaced one unit at a time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        units: Sequence[T.StructField],
        measures: Sequence[str],
        labels: Sequence[str] = (),
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.units = list(units)
        self.unit_names = [f.name for f in self.units]
        self.columns = [*KEYS, *measures, *labels]
        fields = [T.StructField(PLACEHOLDER, T.BooleanType())]
        fields += [T.StructField(k, T.StringType()) for k in KEYS]
        fields += [T.StructField(c, _decimal()) for c in measures]
        fields += [T.StructField(c, T.StringType()) for c in labels]
        self.schema = T.StructType(fields + self.units)

    def _table(self) -> DataFrame:
        return read_or_empty(self.spark, self.root, self.schema)

    def rows(self) -> DataFrame:
        """Stored rows with their unit columns; placeholders removed."""
        return self._table().where(~F.col(PLACEHOLDER)).select(*self.unit_names, *self.columns)

    def units_listed(self) -> DataFrame:
        """One row per written unit, empty ones included."""
        return self._table().where(F.col(PLACEHOLDER)).select(*self.unit_names).distinct()

    def counts(self) -> DataFrame:
        """Rows stored per written unit, 0 for empty ones."""
        t = self._table()
        return t.groupBy(*self.unit_names).agg(F.count(F.when(~F.col(PLACEHOLDER), 1)).alias("n_rows"))

    def write(self, rows: DataFrame, units: DataFrame) -> None:
        """Replace the given units with ``rows``; other units stay as stored.

        ``units`` lists every unit written, so a unit without rows is stored
        empty; every row must belong to a listed unit.
        """
        # A unit's rows and placeholder meet in one task, which Spark splits where a unit is large.
        self._replace(self._marked(rows, units, self.unit_names).hint("rebalance", *self.unit_names))

    def _marked(self, rows: DataFrame, units: DataFrame, where: Sequence[str]) -> DataFrame:
        """The rows and a placeholder for each of ``units``; the columns ``where`` tell the unit of both."""
        real = rows.select(F.lit(False).alias(PLACEHOLDER), *[F.col(c).cast(self.schema[c].dataType).alias(c) for c in self.columns], *where)
        marks = units.select(F.lit(True).alias(PLACEHOLDER), *[F.lit(None).cast(self.schema[c].dataType).alias(c) for c in self.columns], *where)
        return real.unionByName(marks)

    def _replace(self, table: DataFrame) -> None:
        """Store ``table`` in place of the units it holds."""
        units = [F.col(u).cast(self.schema[u].dataType).alias(u) for u in self.unit_names]
        writer = table.select(PLACEHOLDER, *self.columns, *units).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(*self.unit_names).parquet(self.root)


class SnapshotStore(PartitionedStore):
    """YTD and MTD snapshots, one unit per (period, as_of)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            [T.StructField("period", T.StringType()), T.StructField("as_of", T.DateType())],
            SNAPSHOT_MEASURES,
        )

    def write_runs(self, runs: DataFrame, units: DataFrame) -> None:
        """Replace the given units with ``runs``, whose rows hold for every listed date from ``valid_from`` to ``valid_to``.

        A row travels once for each stretch of a few days and is given out to
        its dates only where they are written.  Longer stretches would move
        still less, but leave a task more rows to write than its memory holds.
        """
        days = in_stretches(units.select("period", F.col("as_of").alias("valid_from"), F.col("as_of").alias("valid_to")), STRETCH)
        # Stretches without a listed date stay behind.
        needed = in_stretches(runs, STRETCH).join(F.broadcast(days), ["period", "stretch"], "left_semi")
        table = self._marked(needed, days, ["period", "stretch", "valid_from", "valid_to"])
        self._replace(each_date(table.hint("rebalance", "period", "stretch")).join(F.broadcast(units), ["period", "as_of"], "left_semi"))

    def listing(self) -> DataFrame:
        """file_name, period and as_of of every written snapshot."""
        return self.units_listed().select(
            snapshot_name("period", "as_of").alias("file_name"), "period", "as_of"
        )

    def file_rows(self) -> DataFrame:
        """Stored rows tagged with the file name of their snapshot."""
        return self.rows().select(
            snapshot_name("period", "as_of").alias("file_name"), *KEYS, *SNAPSHOT_MEASURES
        )

    def fill_from_files(self, listing: DataFrame, rows: DataFrame) -> None:
        """Store the snapshots of an export listing and the rows of its files.

        Entries whose name is not a well-formed snapshot name (monthly
        reports, leftovers, invalid dates) are not snapshots and are skipped.
        """
        named = listing.select(
            "file_name",
            parsed_period("file_name").alias("period"),
            parsed_as_of("file_name").alias("as_of"),
        ).where(F.col("as_of").isNotNull())
        tagged = rows.join(named, "file_name").select("period", "as_of", *KEYS, *SNAPSHOT_MEASURES)
        self.write(tagged, named.select("period", "as_of"))


class MonthlyStore(PartitionedStore):
    """Monthly reports, one unit per month (yyyy-MM)."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark,
            root,
            [T.StructField("month", T.StringType())],
            monthly_columns(MONTHLY_MEASURES),
            ["month_name"],
        )
