"""Clusters and codes of vectors, against plain versions that compare everything with everything."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tillroll.llm import codes, queries
from tillroll.llm.centroids import cluster_vectors, distances
from tillroll.llm.codes import compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, row string, cluster string, vector int"


def whole(vector, size):
    """The vector in whole numbers, or None if it is left out."""
    if vector is None or len(vector) != size or any(x is None or not math.isfinite(x) for x in vector):
        return None
    return [math.floor(1024 * x) for x in vector]


def far(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b, strict=True))


def lloyd(points, centres, rounds):
    """Plain rounds of assigning and moving; returns the centres and each point's nearest one."""

    def nearest(p):
        return int(((np.array(centres) - p) ** 2).sum(axis=1).argmin())

    for _ in range(rounds):
        groups = defaultdict(list)
        for p in points:
            groups[nearest(p)].append(p)
        for i, own in groups.items():
            centres[i] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return centres, [nearest(p) for p in points]


def digest(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def expected_clusters(rows, clusters, rounds, size):
    kept = [(i, v) for i, e in rows if (v := whole(e, size))]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"3:{r[0]}".encode()).hexdigest())[:clusters]
    centres, nearest = lloyd([v for _, v in kept], [list(v) for _, v in first], rounds)
    away = [far(v, centres[c]) for (_, v), c in zip(kept, nearest, strict=True)]
    own = defaultdict(int)
    for c, d in zip(nearest, away, strict=True):
        own[c] += d
    return {(i, c, d, own[c], sum(away), digest(centres[c])) for (i, _), c, d in zip(kept, nearest, away, strict=True)}


def expected_codes(rows, entries, rounds, size):
    kept = sorted((i, v, label) for i, e, label in rows if (v := whole(e, size)))
    width, found, books = size // 4, [], []
    for p in range(4):
        parts = [v[p * width : (p + 1) * width] for _, v, _ in kept]
        centres, nearest = lloyd(parts, [list(x) for x in parts[:entries]], rounds)
        found.append([(c, far(x, centres[c])) for x, c in zip(parts, nearest, strict=True)])
        books += [x for c in centres for x in c]
    codes_of = list(zip(*found, strict=True))
    sums = defaultdict(int)
    for (_, _, label), c in zip(kept, codes_of, strict=True):
        sums[label] += sum(e for _, e in c)
    return {(i, "".join(f"{n:02x}" for n, _ in c), sum(e for _, e in c), sums[label], digest(books)) for (i, _, label), c in zip(kept, codes_of, strict=True)}


def made_up(size, rows=300, seed=1):
    """Invented vectors around few centres, with copies, very large numbers, and some that cannot be used."""
    draw = random.Random(seed)
    around = [[draw.uniform(-1, 1) for _ in range(size)] for _ in range(6)]
    vectors = [None, [], [0.5] * (size - 1), [None] * size, [float("nan")] + [0.0] * (size - 1), [0.0] * (size - 1) + [float("-inf")], [3e4] * size]
    while len(vectors) < rows:
        vectors.append(draw.choice(vectors[7:]) if len(vectors) > 10 and draw.random() < 0.3 else [float(np.float32(x + draw.gauss(0, 0.1))) for x in draw.choice(around)])
    draw.shuffle(vectors)
    return [(7 * i, v, draw.choice([None, 1, 2])) for i, v in enumerate(vectors)]


def frame(spark, rows):
    return spark.createDataFrame([(i, v, label, "r", "c", 0) for i, v, label in rows], SCHEMA).repartition(3)


@pytest.mark.parametrize(("size", "clusters"), [(8, 5), (3, 1)])
def test_clusters_of_made_up_vectors(spark, size, clusters):
    rows = made_up(size)
    found = cluster_vectors(frame(spark, rows), clusters, rounds=4, size=size).drop("row").columns
    placed = cluster_vectors(frame(spark, rows), clusters, rounds=4, size=size).select("row.vec_id", *found)
    assert {tuple(r) for r in placed.collect()} == expected_clusters([r[:2] for r in rows], clusters, 4, size)


def test_clusters_of_few_repeated_or_no_vectors(spark):
    rows = [(1, [0.5, 0.5], 1), (1, [0.5, 0.5], 1), (None, [0.1, 0.5], None)]
    found = cluster_vectors(frame(spark, rows), size=2).select("row.vec_id", "distance").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 0), (1, 0), (None, 0)]
    assert cluster_vectors(frame(spark, rows).limit(0), size=2).count() == 0


def test_distances_from_tables():
    draw = np.random.default_rng(1)
    points, centres = draw.integers(-(2**27), 2**27, (50, 9)), draw.integers(-9, 9, (4, 9))
    assert (distances(points, centres) == ((centres[:, None] - points) ** 2).sum(axis=2)).all()


@pytest.mark.parametrize("entries", [20, 256])
def test_codes_of_made_up_vectors(spark, entries):
    rows = made_up(8, rows=400, seed=2)
    found = compress_vectors(frame(spark, rows), entries=entries, rounds=3, size=8)
    expected = expected_codes(rows, entries, 3, 8)
    assert {(r[0], bytes(r[1]).hex(), r[2]) for r in found.codes.select("row.vec_id", "codes", "error").collect()} == {r[:3] for r in expected}
    assert digest(found.codebooks.ravel().tolist()) == next(iter(expected))[4]


def test_codes_of_few_repeated_or_no_vectors(spark):
    rows = [(1, [0.5] * 4, 1), (1, [0.5] * 4, 1), (None, [0.1] * 4, None)]
    found = compress_vectors(frame(spark, rows), size=4).codes.select("row.vec_id", "codes", "error").collect()
    assert sorted(map(tuple, found), key=str) == [(1, [0] * 4, 0), (1, [0] * 4, 0), (None, [2] * 4, 0)]
    assert compress_vectors(frame(spark, rows).limit(0), size=4).codes.count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(frame(spark, rows), size=6)


def test_trees_cover_their_points_and_assign_whole_subtrees():
    draw = np.random.default_rng(3)
    points = np.repeat(draw.integers(-5000, 5000, (40, 3)), 30, axis=0) + draw.integers(-9, 9, (1200, 3))
    tree = codes.plant(points)
    for i in range(len(tree.first)):
        own = points[tree.order[tree.first[i] : tree.last[i]]]
        assert np.sqrt(((own - points[tree.centre[i]]) ** 2).sum(axis=1)).max() <= tree.radius[i]
    entries = draw.integers(-5000, 5000, (12, 3))
    first, last, entry = codes.assign(tree, points, entries)
    assert len(first) < 200
    assert sorted(i for a, b in zip(first, last, strict=True) for i in range(a, b)) == list(range(1200))
    nearest = ((points[:, None] - entries) ** 2).sum(axis=2).argmin(axis=1)
    assert all((nearest[tree.order[a:b]] == e).all() for a, b, e in zip(first, last, entry, strict=True))


def test_stored_embeddings(spark, sf0001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
    assert {tuple(r) for r in queries.vector_clusters(spark, sf0001).collect()} == expected_clusters([r[:2] for r in rows], 8, 10, 64)
    assert {tuple(r) for r in queries.vector_codes(spark, sf0001).collect()} == expected_codes(rows, 256, 4, 64)
