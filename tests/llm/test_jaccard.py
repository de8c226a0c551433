from __future__ import annotations

import random
import re

import pytest

from tests.llm.cases import frame, made_up, stored
from tillroll.llm import jaccard
from tillroll.llm.components import connected
from tillroll.llm.jaccard import similar_groups
from tillroll.storage import materialize

WORD = re.compile("[^\x20\x09-\x0d]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text):
    words = WORD.findall((text or "").translate(CAPITALS))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute_force(docs):
    """Compare every pair of different sets and follow the links."""
    sets = {}
    for i, text in docs:
        sets.setdefault(shingles(text), []).append(i)
    head = {s: s for s in sets}

    def top(s):
        while head[s] is not s:
            s = head[s]
        return s

    order = sorted(filter(None, sets), key=len)
    for n, a in enumerate(order):
        for b in order[n + 1 :]:
            if 100 * len(a) < 75 * len(b):
                break
            if 100 * len(a & b) >= 75 * len(a | b):
                head[top(a)] = top(b)
    least = {}
    for s, ids in sets.items():
        least[top(s)] = min(ids + [least.get(top(s), min(ids))])
    return {(i, len(s), least[top(s)] if s else i) for s, ids in sets.items() for i in ids}


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_of_made_up_texts(spark, seed):
    """Near copies with one to nine changed words lie on both sides of the threshold."""
    docs = made_up(seed, rows=260)
    assert {tuple(r) for r in similar_groups(frame(spark, docs)).collect()} == brute_force(docs)


def near_copies(count, changes, base=150):
    """Copies of one made-up text, each with as many words changed as given, far enough apart to change five shingles each."""
    draw = random.Random(count)
    texts = []
    for i in range(count):
        words = [f"w{n}" for n in range(base)]
        for n in draw.sample(range(base // 6), changes):
            words[6 * n] = f"new{n}-{draw.randrange(count // 20)}"
        texts.append((i, " ".join(words)))
    return texts


def test_pairs_of_unlinked_near_copies_grow_slowly(spark):
    """Five changes, each shared with a few others, leave every copy too far from what is usual, though any two share most shingles."""
    found = []
    for count in (200, 400, 800):
        sets = materialize(jaccard.candidates(frame(spark, near_copies(count, 5))))
        alone = spark.createDataFrame([], "node long, component long")
        found.append(jaccard._remaining_pairs(jaccard._placed_prefixes(sets, alone), sets, 75).count())
    assert found[1] < 2.5 * found[0] and found[2] < 2.5 * found[1], found


@pytest.mark.parametrize("changes", [4])
def test_groups_of_near_copies(spark, changes):
    docs = near_copies(150, changes) + [(1000 + i, t) for i, t in near_copies(40, changes - 2)]
    assert {tuple(r) for r in similar_groups(frame(spark, docs)).collect()} == brute_force(docs)


def test_groups_of_stored_texts(spark, sf001):
    docs = stored(spark, sf001)
    found = [tuple(r) for r in similar_groups(spark.read.parquet(f"{sf001}/documents.parquet")).collect()]
    assert len(found) == len(docs)
    assert set(found) == brute_force(docs)


def test_repeated_rows_and_no_rows(spark):
    docs = frame(spark, [(4, "a b"), (4, "a b"), (2, "A  b"), (9, None), (9, None), (None, "x y")])
    found = sorted(((r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(docs).collect()), key=str)
    assert found == [(2, 1, 2), (4, 1, 2), (4, 1, 2), (9, 0, 9), (9, 0, 9), (None, 1, None)]
    assert similar_groups(docs.limit(0)).count() == 0


def test_components_of_paths_rings_and_stars(spark):
    links = [(i, i + 1) for i in range(100, 140)] + [(7, 1), (1, 9), (9, 7)] + [(50, i) for i in range(60, 90)] + [(3, 3)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(100, 141)} | {1: 1, 7: 1, 9: 1} | {i: 50 for i in [50, *range(60, 90)]}
