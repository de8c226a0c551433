"""Connected components of a table of links, found by Spark in a few rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.storage import materialize


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node to the smallest among them and itself: its ``larger`` ones, or else the smaller ones and itself."""
    if larger:
        links = links.union(links.select("b", "a"))
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    near = links.join(least, "a")
    moved = near.filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else near.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` holds pairs ``a``, ``b`` of long numbers.  Larger and smaller
    neighbours are pointed to the least one in turns until nothing changes,
    which takes about as many rounds as the logarithm of the longest path.
    No task needs all links of a node: minima are summed up before shuffling.
    Every round is written to the shared folder, so a lost executor costs no
    more than the current round.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b")).distinct()
    before = None
    while True:
        links = materialize(_star(_star(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            ends = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(ends)
        before = now
