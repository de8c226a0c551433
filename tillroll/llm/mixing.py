"""Interleave the documents of several sources so that each keeps to its target weight."""

from __future__ import annotations

import heapq
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_ROWS = 4096
BLOCK_ROWS = 64


def even_weights(docs: DataFrame, exponent: float = 0.7, passes: float = 2.0, block_rows: int = 1) -> DataFrame:
    """Target weight per source, leaning towards the smaller ones: ``source``, ``weight``.

    A source with n rows weighs n ** ``exponent`` relative to the largest,
    but never more than lets it be read ``passes`` times while the largest is
    read once.  Weights count blocks of ``block_rows`` rows; for ``mix`` give
    its own block size, so that a source that fills no block is through in time.
    """
    sizes = docs.groupBy("source").count()
    largest = sizes.agg(F.max("count")).scalar()
    times = F.least(F.lit(float(passes)), F.pow(largest / F.col("count"), F.lit(1 - exponent)))
    return sizes.select("source", (F.ceil(F.col("count") / block_rows) * times).alias("weight"))


def _deal(sources: list[tuple[int, float]]) -> tuple[array, array]:
    """The source read in each slot, and which of its turns that is, for sources given as (blocks, weight).

    Turn n of a source with share s of all slots may start at slot n / s and is
    due by (n + 1) / s; of the sources that may start, the one due first takes
    the slot.  Whole numbers keep the shares exact however long the mix is.
    """
    ratios = [weight.as_integer_ratio() for _, weight in sources]
    scale = max((below for _, below in ratios), default=1)
    shares = [above * (scale // below) for above, below in ratios]
    length, unread = sum(shares), len(sources)
    waiting, ready, turns = [], [(-(-length // share), i) for i, share in enumerate(shares)], [0] * len(sources)
    heapq.heapify(ready)
    owners, taken = array("i"), array("q")
    while unread:
        while waiting and waiting[0][0] <= len(owners):
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(turns[i] + 1) * length // shares[i]), i))
        _, i = heapq.heappop(ready)
        owners.append(i)
        taken.append(turns[i])
        turns[i] += 1
        unread -= turns[i] == sources[i][0]
        heapq.heappush(waiting, (-(-turns[i] * length // shares[i]), i))
    return owners, taken


def schedule(sizes: DataFrame, weights: DataFrame, block_rows: int) -> DataFrame:
    """One row per slot of the mix: its ``slot``, and the ``key``, ``block`` and ``pass`` of the source that is read.

    Every source gets each of its turns between release and deadline, so after
    any number of slots it is less than one block away from its weight.  The
    mix ends when each source has been read completely.  The slots are dealt
    one after the other on the driver, from the sizes alone: one short step
    and some 40 bytes for each block of rows.
    """
    known = sizes.join(weights.select(_key("source"), "weight"), "key", "left").select("key", "source", "rows", F.col("weight").cast("double").alias("weight"))
    sources = sorted(known.collect(), key=lambda r: r.key)
    for r in sources:
        if r.weight is None or not 0 < r.weight < float("inf"):
            raise ValueError(f"no positive weight for source {'null' if r.source is None else r.source}")
    blocks = np.array([-(-r.rows // block_rows) for r in sources], np.int64)
    owners, turns = (np.frombuffer(x, x.typecode) if x else np.zeros(0, x.typecode) for x in _deal([(int(n), r.weight) for n, r in zip(blocks, sources, strict=True)]))
    own = blocks[owners]
    table = {"key": pa.array([r.key for r in sources], pa.string()).take(pa.array(owners)), "block": turns % own, "pass": turns // own, "slot": np.arange(len(turns))}
    return sizes.sparkSession.createDataFrame(pa.table(table))


def _key(name: str):
    """A source's name as a join key that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias("key")


def mix(docs: DataFrame, weights: DataFrame, block_rows: int = BLOCK_ROWS, seed: int = 11) -> DataFrame:
    """Every document as the struct ``row``, with the ``slot``, ``pass`` and ``block`` of each time it is read.

    ``weights`` gives each source a positive ``weight``; a missing one fails
    by name.  Each source is dealt at random into blocks of ``block_rows``
    rows, and reading the blocks by ``slot`` gives every source its share
    from start to end, less than one block off.  No document is left out:
    sources that end early are read again (pass 1, 2, ...) until the last one
    is through.  Null is a source of its own; ids may repeat or be null.

    A source's rows are numbered in cells of about 4,096 rows whose sizes are
    summed up, so a source with a third of all rows is never in one task.
    """
    cells = max(1, -(-docs.count() // CELL_ROWS))
    keyed = docs.select(F.struct("*").alias("row"), _key("source"), F.xxhash64(F.lit(seed), "doc_id").alias("draw")).withColumn("cell", F.pmod("draw", F.lit(cells)))
    counts = keyed.groupBy("key", "cell").agg(F.count("*").alias("rows"))
    before = counts.withColumn("offset", F.sum("rows").over(Window.partitionBy("key").orderBy("cell")) - F.col("rows")).drop("rows")
    sizes = docs.groupBy("source").agg(F.count("*").alias("rows")).select("source", "rows", _key("source"))
    in_cell = F.row_number().over(Window.partitionBy("key", "cell").orderBy("draw", "row.doc_id")) - 1
    placed = keyed.withColumn("place", in_cell).join(before, ["key", "cell"])
    blocks = placed.withColumn("block", F.floor((F.col("offset") + F.col("place")) / block_rows))
    # Dealt by key, so that the slots are sent to every task only while they are few.
    slots = schedule(sizes, weights, block_rows).repartition("key", "block")
    return blocks.join(slots, ["key", "block"]).select("row", "slot", "pass", "block")
