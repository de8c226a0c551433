from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.cases import frame, made_up, stored
from tillroll.llm.decontamination import is_contaminated, judge_contamination

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def split(text):
    return WORD.findall((text or "").translate(CAPITALS))


def brute_force(docs, items):
    windows = {}
    for name, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i : i + 13]), set()).add(name)
    sizes, found = {len(w) for w in windows}, set()
    for i, text in docs:
        words, hit, names = split(text), set(), set()
        for n in sizes:
            for start in range(len(words) - n + 1):
                if owners := windows.get(tuple(words[start : start + n])):
                    hit.update(range(start, start + n))
                    names |= owners
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        found.add((i, len(words), len(hit), len(names), digest, bool(hit) and 20 * len(hit) >= len(words)))
    return found


def judged(docs, benchmark):
    frame = judge_contamination(docs, benchmark).select("row.doc_id", "result.*", is_contaminated().alias("bad"))
    return {(r.doc_id, r.n_words, r.n_hit, len(r["items"]), r.items_sha256, r.bad) for r in frame.collect()}


def test_made_up_items(spark):
    docs = made_up()
    long = [t for _, t in docs if t and len(t) > 400]
    items = [("10", long[0]), ("9", long[0].upper()), ("9", long[0]), ("7", " ".join(long[1].split()[5:30])), ("é", "a"), (None, " ".join(long[2].split()[:2])), ("n", None), ("e", " -- ")]
    docs += [(8000, ", ".join(long[0].split()[3:16])), (8001, " ".join(long[0].split()[3:15]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    assert judged(frame(spark, docs), benchmark) == brute_force(docs, [(n or "", t) for n, t in items])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.001"])
def test_stored_benchmark(spark, sf001, size):
    root = sf001.replace("sf0.01", size)
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    items = [(str(r.item_id), r.text) for r in benchmark.collect()]
    found = judged(spark.read.parquet(f"{root}/documents.parquet"), benchmark)
    assert found == brute_force(stored(spark, root), items)
    assert any(bad for *_, bad in found)


def test_no_items_and_no_documents(spark):
    docs = frame(spark, made_up())
    none = spark.createDataFrame([], "item_id long, text string")
    assert {r[2:4] for r in judged(docs, none)} == {(0, 0)}
    assert judged(docs.limit(0), spark.createDataFrame([(1, "a b")], "item_id long, text string")) == set()


def test_more_than_two_million_windows(spark):
    numbers = spark.range(2100).select(F.col("id").alias("item_id"), F.expr("concat_ws(' ', transform(sequence(0, 1011), i -> id * 1012 + i))").alias("text"))
    texts = [(1, " ".join(map(str, range(5, 25)))), (2, "no item has this"), (3, " ".join(map(str, range(2_125_000, 2_125_013))))]
    found = judge_contamination(frame(spark, texts), numbers).select("row.doc_id", "result.n_hit", "result.items").collect()
    assert {(r.doc_id, r.n_hit, *r["items"]) for r in found} == {(1, 20, "0"), (2, 0), (3, 13, "2099")}
