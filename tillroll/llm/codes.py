"""Compress vectors to a few bytes: each part of a vector becomes the number of the nearest entry in a codebook.

Codebooks are learned by Lloyd's rounds over cover trees.  Each tree holds the
parts of one block of vectors; a node covers all points within its radius.
When a node's centre is so much closer to one entry than to any other that no
point within the radius can decide otherwise, the whole subtree is assigned at
once, its sum taken from cumulative sums.  Only the other nodes are opened.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.llm.vectors import SUMS, moved, whole_vectors
from tillroll.llm.words import ranges
from tillroll.storage import materialize

BLOCK_ROWS = 4096
LEAF_POINTS = 16
SHRINK = 1.3
_TREE = "struct<order: array<int>, first: array<int>, last: array<int>, centre: array<int>, radius: array<double>, child: array<int>, children: array<int>>"


class Tree(NamedTuple):
    """A cover tree over the rows of an array.

    ``order`` lists the rows so that each node has a run of it, from ``first``
    to before ``last``.  ``centre`` is a row, ``radius`` the distance from it
    to the farthest row of the node.  A node's ``children`` follow one another
    from ``child``; a leaf has none.
    """

    order: np.ndarray
    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of each point (row) to each centre (column), for whole numbers."""
    if points.size and centres.size and points.shape[1] * (2 * max(np.abs(points).max(), np.abs(centres).max())) ** 2 >= 2**53:
        return np.stack([((points - c) ** 2).sum(axis=1) for c in centres], axis=1)
    # All products and sums are whole numbers that a double holds exactly.
    a, b = points.astype(float), centres.astype(float)
    return ((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)).astype(np.int64)


def plant(points: np.ndarray) -> Tree:
    """Cover tree of the points: each level's balls are smaller, and no centre lies in another ball of its parent."""
    order = np.arange(len(points))
    reach = np.sqrt(((points - points[0]) ** 2).sum(axis=1))
    nodes = [(0, len(points), 0, reach.max())]
    child, children = [], []
    for first, last, centre, radius in nodes:
        child.append(len(nodes))
        if last - first > LEAF_POINTS and radius > 0:
            rest, done = order[first:last].copy(), first
            while len(rest):
                away = np.sqrt(((points[rest] - points[centre]) ** 2).sum(axis=1))
                near = away <= radius / SHRINK
                own = rest[near]
                order[done : done + len(own)] = own
                nodes.append((done, done + len(own), centre, away[near].max()))
                done += len(own)
                rest = rest[~near]
                centre = rest[0] if len(rest) else centre
        children.append(len(nodes) - child[-1])
    first, last, centre, radius = (np.array(x) for x in zip(*nodes, strict=True))
    return Tree(order, first, last, centre, radius, np.array(child), np.array(children))


def assign(tree: Tree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``tree.order`` (their starts and ends, in no order) with the nearest entry of each, the first of equals."""
    found, open_nodes = [], np.zeros(1, np.int64)
    while len(open_nodes):
        squared = squared_distances(points[tree.centre[open_nodes]], entries)
        at, nearest = np.arange(len(open_nodes)), squared.argmin(axis=1)
        away = np.sqrt(squared)
        best = away[at, nearest]
        away[at, nearest] = np.inf
        radius = tree.radius[open_nodes]
        # The small margin outweighs rounding; when in doubt a node is opened, which is always right.
        sure = (away.min(axis=1) - best > 2 * radius + 1e-5) | (radius == 0)
        found.append((tree.first[open_nodes[sure]], tree.last[open_nodes[sure]], nearest[sure]))
        unsure = open_nodes[~sure]
        leaf = tree.children[unsure] == 0
        single = ranges(tree.first[unsure[leaf]], (tree.last - tree.first)[unsure[leaf]])
        found.append((single, single + 1, squared_distances(points[tree.order[single]], entries).argmin(axis=1)))
        open_nodes = ranges(tree.child[unsure], tree.children[unsure])
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _grow(parts: int, size: int):
    """Blocks of rows with their vectors and a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                vectors = block.column("vector").flatten()
                points = _parts(vectors, parts, size)
                one = pa.array([0, block.num_rows], pa.int32())
                trees = pa.array([[plant(p)._asdict() for p in points]], _tree_type())
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(one, block.column("row")), pa.array([vectors.to_numpy()], pa.list_(pa.int32())), trees], ["rows", "vectors", "trees"])

    return run


def _tree_type() -> pa.DataType:
    kinds = {"radius": pa.float64()}
    return pa.list_(pa.struct([(f, pa.list_(kinds.get(f, pa.int32()))) for f in Tree._fields]))


def _parts(vectors: pa.Array, parts: int, size: int) -> np.ndarray:
    """The vectors' parts by position: part, vector, component."""
    return vectors.to_numpy().astype(np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2)


def _blocks(batches: Iterator[pa.RecordBatch], parts: int, size: int) -> Iterator[tuple[pa.Array, np.ndarray, list[Tree]]]:
    """The stored blocks: their rows, parts and trees."""
    for batch in batches:
        for i in range(batch.num_rows):
            trees = batch.column("trees")[i].values
            stored = [Tree(*(trees.field(f)[p].values.to_numpy() for f in Tree._fields)) for p in range(parts)]
            yield batch.column("rows")[i].values if "rows" in batch.schema.names else None, _parts(batch.column("vectors")[i].values, parts, size), stored


def _add_up(codebooks: np.ndarray, parts: int, size: int):
    """Per codebook entry, the number and the sum of the parts nearest to it; entries are numbered through all codebooks."""
    books = codebooks.reshape(parts, -1, size // parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for _, points, trees in _blocks(batches, parts, size):
            for p, tree in enumerate(trees):
                first, last, entry = assign(tree, points[p], books[p])
                sums = np.zeros((len(tree.order) + 1, size // parts), np.int64)
                np.cumsum(points[p][tree.order], axis=0, out=sums[1:])
                np.add.at(counts[p], entry, last - first)
                np.add.at(totals[p], entry, sums[last] - sums[first])
        used = np.flatnonzero(counts)
        sums = totals.reshape(codebooks.shape)[used]
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts.ravel()[used]), pa.array(list(sums), pa.list_(pa.int64()))], ["centre", "n", "totals"])

    return run


def _encode(codebooks: np.ndarray, parts: int, size: int):
    books = codebooks.reshape(parts, -1, size // parts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, points, trees in _blocks(batches, parts, size):
            codes, error = np.empty((len(rows), parts), np.int32), np.zeros(len(rows), np.int64)
            for p, tree in enumerate(trees):
                first, last, entry = assign(tree, points[p], books[p])
                codes[tree.order[ranges(first, last - first)], p] = np.repeat(entry, last - first)
                error += ((points[p] - books[p][codes[:, p]]) ** 2).sum(axis=1)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * parts), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([rows, lists, pa.array(error)], ["row", "codes", "error"])

    return run


class Compressed(NamedTuple):
    """``codes``: every usable row as the struct ``row``, its ``codes`` (an entry number for each part) and its squared ``error``.

    ``codebooks`` holds the entries by part, entry and component.
    """

    codes: DataFrame
    codebooks: np.ndarray


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, size: int = 64) -> Compressed:
    """Learn a codebook for each of the ``parts`` of the vectors, and encode every vector with them.

    Rows are left out when ``embedding`` is null, has another length than
    ``size``, or holds null or non-finite components.  Components count as
    floor(1024 * x).  The codebooks start as the parts of the vectors with the
    smallest ids; each round assigns every part to its nearest entry (the
    first of equals) and moves the entry to the mean of its parts, rounded
    down.  With fewer vectors than ``entries`` the codebooks are shorter.
    Rows that repeat an id or have none are encoded like any other.

    Blocks of vectors are written once with their trees and read in every
    round; only sums for each entry leave a task.
    """
    if size % parts:
        raise ValueError(f"vectors of {size} components cannot be cut into {parts} equal parts")
    usable = whole_vectors(vectors, size)
    first = usable.orderBy(F.col("row.vec_id").asc_nulls_last(), "vector").select("vector").limit(entries).collect()
    codebooks = np.array([r.vector for r in first], np.int64).reshape(-1, parts, size // parts).transpose(1, 0, 2).reshape(-1, size // parts)
    row = usable.schema["row"].dataType
    stored = T.StructType([T.StructField("rows", T.ArrayType(row)), T.StructField("vectors", T.ArrayType(T.IntegerType())), T.StructField("trees", T.ArrayType(T.StructType.fromDDL("tree " + _TREE)["tree"].dataType))])
    blocks = materialize(usable.mapInArrow(_grow(parts, size), stored), "vector-trees")
    for _ in range(rounds if len(codebooks) else 0):
        codebooks = moved(codebooks, blocks.select("vectors", "trees").mapInArrow(_add_up(codebooks, parts, size), SUMS))
    result = T.StructType([T.StructField("row", row), T.StructField("codes", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType())])
    return Compressed(blocks.mapInArrow(_encode(codebooks, parts, size), result), codebooks.reshape(parts, -1, size // parts))
