from __future__ import annotations

import hashlib
import re
from collections import defaultdict

from tests.llm.cases import frame, made_up, stored
from tillroll.llm.exact import mark_duplicates, merged_groups


def brute_force(docs):
    groups = defaultdict(list)
    for i, text in docs:
        groups[re.sub("[\x20\x09-\x0d]+", " ", text or "")].append(i)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids}


def test_groups_of_made_up_texts(spark):
    docs = made_up()
    assert {tuple(r) for r in mark_duplicates(frame(spark, docs)).collect()} == brute_force(docs)


def test_groups_of_stored_texts(spark, sf001):
    docs = stored(spark, sf001)
    found = [tuple(r) for r in mark_duplicates(spark.read.parquet(f"{sf001}/documents.parquet")).collect()]
    assert len(found) == len(docs)
    assert set(found) == brute_force(docs)


def test_any_tree_gives_the_same_groups(spark):
    docs = frame(spark, made_up(2))
    deep = merged_groups(docs, fan_in=2, levels=4).collect()
    assert sorted(map(str, deep)) == sorted(map(str, merged_groups(docs, fan_in=50, levels=1).collect()))


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = frame(spark, [(5, "a"), (5, "a"), (None, "a"), (None, "b")])
    found = sorted(((r.doc_id or 0, r.keep_id, r.group_size, r.kept) for r in mark_duplicates(docs).collect()), key=str)
    assert found == [(0, 5, 3, False), (0, None, 1, True), (5, 5, 3, True), (5, 5, 3, True)]
    assert mark_duplicates(docs.limit(0)).count() == 0
