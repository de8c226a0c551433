from __future__ import annotations

import hashlib
import re

import pytest

from tests.llm.cases import frame, made_up, stored
from tillroll.llm.repeats import remove_repeated_passages

WORD = re.compile("[^\x20\x09-\x0d]+")


def brute_force(docs, size=20):
    seen, found = set(), set()
    for i, text in sorted(docs):
        words, gone = WORD.findall(text or ""), set()
        for start in range(len(words) - size + 1):
            window = tuple(words[start : start + size])
            if window in seen:
                gone.update(range(start, start + size))
            seen.add(window)
        kept = " ".join(w for n, w in enumerate(words) if n not in gone)
        found.add((i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return found


def result(docs, **options):
    return [tuple(r) for r in remove_repeated_passages(docs, **options).drop("kept").collect()]


@pytest.mark.parametrize("size", [4, 20])
def test_made_up_texts(spark, size):
    docs = made_up()
    assert set(result(frame(spark, docs), size=size)) == brute_force(docs, size)


def test_stored_texts(spark, sf001):
    docs = stored(spark, sf001)
    found = result(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert len(found) == len(docs)
    assert set(found) == brute_force(docs)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = " ".join(map(str, range(25)))
    docs = frame(spark, [(1, text), (1, text), (None, text), (None, "a b"), (3, None)])
    found = sorted((r[:3] for r in result(docs)), key=str)
    assert found == [(1, 25, 0), (1, 25, 0), (3, 0, 0), (None, 2, 0), (None, 25, 25)]
    assert result(docs.limit(0)) == []
