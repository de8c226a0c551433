"""Put documents into shards in random order: scatter into buckets, then shuffle each bucket in memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

OUTPUT_BYTES = 4 << 20


def _shuffle_bucket(seed: int):
    """Fisher-Yates shuffle of the rows of each bucket in a partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        bucket, draw = (table.column(c).to_numpy() for c in ("bucket", "draw"))
        # Rows arrive in any order after a shuffle; a fixed order first makes a repeated task give the same result.
        order = np.lexsort((draw, bucket))
        place = np.empty(len(order), np.int64)
        edges = np.flatnonzero(np.r_[True, np.diff(bucket[order]) != 0, True])
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            np.random.default_rng((seed, int(bucket[order[start]]))).shuffle(order[start:end])
            place[start:end] = np.arange(end - start)
        rows = max(1, int(len(order) * OUTPUT_BYTES / max(1, table.nbytes)))
        for start in range(0, len(order), rows):
            part = table.select(["row", "bucket"]).take(pa.array(order[start : start + rows])).combine_chunks()
            yield from part.append_column("place", pa.array(place[start : start + rows])).to_batches()

    return run


def shard(docs: DataFrame, shards: int = 8, seed: int = 5, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Every document as the struct ``row``, with its ``shard`` and its ``slot`` in it, counted from 0.

    The first pass sends each row to one of the buckets by a seeded hash of
    its id and text; there are as many buckets as keep each near
    ``bucket_bytes`` of text.  The second shuffles each bucket in memory.
    Laid end to end, the buckets are one random order, which is cut into
    shards whose row counts differ by one at most.

    The same rows and seed always give the same shards.  Null and empty texts
    and null ids are placed like any other; identical rows share a bucket and
    each gets its own slot.  With fewer rows than shards, some stay empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    total, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length(text).cast("long")), F.lit(0))).first()
    buckets = max(1, -(-size // bucket_bytes))
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    bucket = F.pmod(draw, F.lit(buckets)).cast("int")
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("rows"))
    # One row per 32 MB of text.
    before = counts.select("bucket", (F.sum("rows").over(Window.orderBy("bucket")) - F.col("rows")).alias("offset"))
    sent = docs.select(F.struct("*").alias("row"), bucket.alias("bucket"), F.xxhash64(F.lit(seed + 1), draw).alias("draw"))
    schema = T.StructType([sent.schema["row"], sent.schema["bucket"], T.StructField("place", T.LongType())])
    shuffled = sent.repartitionById(buckets, F.col("bucket")).mapInArrow(_shuffle_bucket(seed), schema)
    position = F.col("offset") + F.col("place")
    number = F.floor(position * shards / F.lit(max(1, total))).cast("int")
    first = F.ceil(F.col("shard") * F.lit(total) / shards)
    placed = shuffled.join(F.broadcast(before), "bucket").withColumn("position", position).withColumn("shard", number)
    return placed.select("row", "shard", (F.col("position") - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, folder: str, shards: int = 8, seed: int = 5) -> None:
    """Write the documents as Parquet under ``folder``/shard=N, each file in shuffled order; ``folder`` must be new."""
    placed = shard(docs, shards, seed)
    placed.select("row.*", "slot", "shard").write.partitionBy("shard").parquet(folder)
