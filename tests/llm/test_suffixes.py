from __future__ import annotations

import hashlib
import random

import pytest

from tests.llm.cases import frame, made_up, stored
from tillroll.llm.suffixes import maximal_repeats, remove_known_strings


def brute_force(docs, size=50):
    seen, found = set(), set()
    for i, text in sorted(docs):
        data = (text or "").encode()
        own = [data[k : k + size] for k in range(len(data) - size + 1)]
        gone = bytearray(len(data))
        for k, string in enumerate(own):
            if string in seen:
                gone[k : k + size] = b"\1" * size
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        runs = sum(1 for k in range(len(gone)) if gone[k] and (k == 0 or not gone[k - 1]))
        found.add((i, len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return found


def result(docs, **options):
    return [tuple(r) for r in remove_known_strings(docs, **options).drop("kept").collect()]


@pytest.mark.parametrize("size", [14, 50])
def test_made_up_texts(spark, size):
    docs = made_up()
    assert set(result(frame(spark, docs), size=size)) == brute_force(docs, size)


def test_stored_texts(spark, sf001):
    docs = stored(spark, sf001)
    found = result(spark.read.parquet(f"{sf001}/documents.parquet"))
    assert len(found) == len(docs)
    assert set(found) == brute_force(docs)


def test_repeated_rows_null_ids_and_no_rows(spark):
    docs = frame(spark, [(1, "ab" * 40), (1, "ab" * 40), (None, "ab" * 40), (3, None), (4, "x" * 60)])
    found = sorted((r[:4] for r in result(docs)), key=str)
    assert found == [(1, 80, 0, 0), (1, 80, 0, 0), (3, 0, 0, 0), (4, 60, 0, 0), (None, 80, 80, 1)]
    assert result(docs.limit(0)) == []


def test_long_texts_of_one_repeated_word(spark):
    docs = [(1, "word " * 3000), (2, "a " + "word " * 2500 + "b"), (3, "word " * 40 + "x" + "word " * 900)]
    assert set(result(frame(spark, docs))) == brute_force(docs)


def test_maximal_repeats_of_random_strings():
    """Each repeat is a string whose places cannot all be extended, with every place of it."""
    draw = random.Random(3)
    for _ in range(200):
        text = bytes(draw.choice(b"ab") for _ in range(draw.randint(2, 30)))
        before = [256, *text[:-1]]
        order, repeats = maximal_repeats(text, list(range(len(text))), [len(text)] * len(text), before, 2)
        found = {(text[order[r.low] : order[r.low] + r.length], tuple(sorted(order[r.low : r.high]))) for r in repeats}
        expected = set()
        for string in {text[a:b] for a in range(len(text)) for b in range(a + 2, len(text) + 1)}:
            places = [i for i in range(len(text)) if text.startswith(string, i)]
            lefts, rights = {before[i] for i in places}, [text[i + len(string) : i + len(string) + 1] for i in places]
            if len(places) > 1 and (len(lefts) > 1 or 256 in lefts) and (len(set(rights)) > 1 or b"" in rights):
                expected.add((string, tuple(places)))
        assert found == expected
