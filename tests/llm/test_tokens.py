from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from tests.llm.cases import frame, made_up, stored
from tillroll.llm.tokens import count_tokens, load_vocabulary, symbol_counts


@pytest.fixture(scope="module")
def path():
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k.json"


def expected(path, docs):
    library = Tokenizer.from_file(path)
    return {(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 1024) for i, t in docs}


def test_counts_equal_the_library(spark, sf001, path):
    docs = stored(spark, sf001)
    assert {tuple(r) for r in count_tokens(spark.read.parquet(f"{sf001}/documents.parquet")).collect()} == expected(path, docs)


def test_odd_texts(spark, path):
    docs = made_up() + [(9001, "a" * 5000), (9002, "🎉👩‍👩‍👧 ١٢٣ ½ it's THEY'LL  x \u0085\u2028y\r\n\r\n"), (9003, "\x00\x1f\x1e b")]
    assert {tuple(r) for r in count_tokens(frame(spark, docs), path).collect()} == expected(path, docs)
    assert count_tokens(frame(spark, docs).limit(0), path).count() == 0


def test_random_bytes_merge_as_in_the_library(path):
    draw = random.Random(5)
    library, vocabulary = Tokenizer.from_file(path), load_vocabulary(path)
    words = ["".join(draw.choice("aabeinorst") for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    counts = symbol_counts([w.encode() for w in words], vocabulary)
    assert counts.tolist() == [len(e.ids) for e in library.encode_batch(words)]


def test_other_kinds_of_tokenizer_are_refused(path):
    with pytest.raises(ValueError, match="byte-level"):
        load_vocabulary(path.replace("byte_bpe_50k", "word_bpe_49k"))
