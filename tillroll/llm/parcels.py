"""Send array data between Spark tasks as parcels: one compressed Arrow table for each receiving task.

Plain rows cost more to shuffle than what they hold when a text gives
hundreds of small values.  A sending task therefore sorts its values by
receiver and writes one row per receiver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "receiver int, parcel binary"
_OPTIONS = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))


def receivers(docs: DataFrame) -> int:
    """Number of receiving tasks: the session's shuffle partitions."""
    return int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def pack(table: pa.Table, receiver: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row per receiver, with its rows of ``table``, which are sorted by receiver."""
    edges = np.flatnonzero(np.r_[True, receiver[1:] != receiver[:-1], True]) if len(receiver) else np.zeros(1, int)
    for start, end in zip(edges[:-1], edges[1:], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=_OPTIONS) as stream:
            stream.write_table(table.slice(start, end - start))
        yield pa.RecordBatch.from_arrays([pa.array([receiver[start]], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["receiver", "parcel"])


def deliver(parcels: DataFrame, count: int) -> DataFrame:
    """The parcels with each receiver's in a partition of its own."""
    return parcels.repartitionById(count, F.col("receiver"))


def unpack(batches: Iterator[pa.RecordBatch]) -> pa.Table | None:
    """All rows sent to this partition, or None if there are none."""
    tables = [pa.ipc.open_stream(p.as_buffer()).read_all() for batch in batches for p in batch.column("parcel")]
    return pa.concat_tables(tables).combine_chunks() if tables else None
