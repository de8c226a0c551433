"""Cluster vectors around centroids, with distances looked up in tables of squared differences."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.vectors import SUMS, moved, whole_vectors
from tillroll.storage import materialize


def distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each centroid (row) to each point (column).

    The points hold few different numbers in each dimension.  For each of
    these and each centroid the squared difference is worked out once; a
    distance is then the sum of what stands in the table for a point's numbers.
    """
    size = points.shape[1]
    entries, occurring = pd.factorize((points * size + np.arange(size)).ravel())
    value, dimension = np.divmod(occurring, size)
    found = np.empty((len(centroids), len(points)), np.int64)
    for i, centroid in enumerate(centroids):
        table = (value - centroid[dimension]) ** 2
        found[i] = table[entries].reshape(points.shape).sum(axis=1)
    return found


def _points(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _add_up(centroids: np.ndarray):
    """Per centroid, the number and the sum of the vectors nearest to it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            points = _points(batch.column("vector"), centroids.shape[1])
            nearest = distances(points, centroids).argmin(axis=0)
            counts += np.bincount(nearest, minlength=len(centroids))
            for i in np.unique(nearest):
                totals[i] += points[nearest == i].sum(axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(totals[used]), pa.list_(pa.int64()))], ["centre", "n", "totals"])

    return run


def _assign(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(_points(batch.column("vector"), centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(found.argmin(axis=0), pa.int32()), pa.array(found.min(axis=0))], ["row", "cluster", "distance"])

    return run


def cluster_vectors(vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, seed: int = 3) -> DataFrame:
    """Every usable row as the struct ``row``, with its ``cluster`` and the squared ``distance`` to its centroid.

    ``cluster_inertia`` and ``inertia`` sum up the distances over the cluster
    and over all rows; ``centroid_sha256`` is the digest of the centroid's
    components, written as decimal numbers with commas.

    Rows are left out when ``embedding`` is null, has another length than
    ``size``, or holds null or non-finite components.  Components count as
    floor(1024 * x).  The first centroids are the vectors whose ids have the
    smallest seeded digests; each round assigns every vector to the nearest
    one (the first of equals) and moves it to the mean of its vectors, rounded
    down.  With fewer vectors than ``clusters`` there are fewer clusters.
    Repeated and null ids are clustered like any other row.

    The vectors are written once and read in every round; only sums for each
    centroid leave a task.
    """
    spark = vectors.sparkSession
    points = materialize(whole_vectors(vectors, size), "whole-vectors")
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("row.vec_id").cast("string")), 256)
    centroids = np.array([r.vector for r in points.orderBy(first.asc_nulls_last(), "vector").limit(clusters).collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids, points.select("vector").mapInArrow(_add_up(centroids), SUMS))
    schema = T.StructType([points.schema["row"], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    placed = materialize(points.mapInArrow(_assign(centroids), schema), "clustered-vectors")
    inertia = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    summary = [(i, n, sum(inertia.values()), digests[i]) for i, n in inertia.items()]
    about = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(about), "cluster").select("row", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
