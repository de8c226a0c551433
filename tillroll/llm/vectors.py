"""Vectors in whole numbers, so that clustering gives the same result on every machine and in every order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
#: Larger components are held at this bound, which keeps every squared distance within 64 bits.
BOUND = 2**27
#: What a task reports of the vectors it assigned to each centre.
SUMS = "centre int, n long, totals array<long>"


def whole_vectors(vectors: DataFrame, size: int, scale: int = SCALE) -> DataFrame:
    """The rows whose ``embedding`` has ``size`` finite components, as the struct ``row``, with floor(``scale`` * x) of each as ``vector``."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.greatest(F.lit(-BOUND), F.least(F.lit(BOUND), F.floor(x.cast("double") * scale))).cast("int"))
    return vectors.filter((F.size("embedding") == size) & finite).select(F.struct("*").alias("row"), whole.alias("vector"))


def moved(centres: np.ndarray, sums: DataFrame) -> np.ndarray:
    """Every centre moved to the mean of its vectors, rounded down; a centre without any stays.

    ``sums`` has the fields of ``SUMS``, at most one row for each centre and
    task; one row per centre reaches the driver.
    """
    totals = [F.sum(F.col("totals")[i].cast("decimal(38,0)")) for i in range(centres.shape[1])]
    new = centres.copy()
    for centre, n, *summed in sums.groupBy("centre").agg(F.sum("n"), *totals).collect():
        new[centre] = [int(t) // n for t in summed]
    return new
