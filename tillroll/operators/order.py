"""Consecutive positions after a global sort, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the rows are range-partitioned and sorted by Spark, each task numbers
its own rows, and a per-partition offset (one small row per partition) is
added.  The sorted, numbered rows are written once to the shared folder, so
the offsets and the rows they apply to come from the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.storage import materialize


def with_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order``; ties get distinct positions."""
    ordered = materialize(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()),
        "ordered",
    )
    per_part = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    # One row per partition: the running count before it is its offset.
    prefix = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_n").over(prefix), F.lit(0)).alias("_offset"))
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("bigint"))
        .drop("_part", "_mono", "_first", "_offset")
    )
