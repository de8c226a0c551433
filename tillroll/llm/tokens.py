"""Count the tokens that a byte-level BPE vocabulary makes of whole texts."""

from __future__ import annotations

import json
import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import judge_texts

#: How byte-level BPE vocabularies of this family cut text before merging.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
BLOCK_CHARS = 1 << 20
KNOWN_WORDS = 1 << 18
_NEVER = np.iinfo(np.int64).max


class Vocabulary(NamedTuple):
    """Symbol of each byte, and the merges: sorted pair keys, their ranks, and the symbol that each rank makes."""

    byte_symbol: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    made: np.ndarray
    specials: tuple[str, ...]


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(hidden)) for b in range(256)]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file of the byte-level BPE kind; any other kind is refused."""
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut = spec["model"], spec["pre_tokenizer"] or {}
    if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or spec["normalizer"] or model.get("ignore_merges"):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocabulary = model["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([_pair(vocabulary[a], vocabulary[b]) for a, b in merges], np.int64)
    made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    specials = tuple(t["content"] for t in spec["added_tokens"])
    return Vocabulary(np.array([vocabulary[c] for c in _byte_letters()], np.int64), pairs[order], order, made, specials)


def _pair(left, right):
    return (left << 32) | right


def symbol_counts(words: list[bytes], vocabulary: Vocabulary) -> np.ndarray:
    """How many symbols each word keeps once no pair can be merged.

    All words lie end to end in one array.  In each round every word merges
    its pair of lowest rank, at all places where it stands, from the left.
    """
    lengths = np.array([len(w) for w in words], np.int64)
    counts = lengths.copy()
    symbols = vocabulary.byte_symbol[np.frombuffer(b"".join(words), np.uint8)]
    word = np.repeat(np.arange(len(words)), lengths)
    while len(symbols) > 1:
        pairs = _pair(symbols[:-1], symbols[1:])
        at = np.minimum(np.searchsorted(vocabulary.pairs, pairs), len(vocabulary.pairs) - 1)
        rank = np.full(len(symbols), _NEVER)
        rank[:-1] = np.where((vocabulary.pairs[at] == pairs) & (word[:-1] == word[1:]), vocabulary.ranks[at], _NEVER)
        starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        sizes = np.diff(np.r_[starts, len(word)])
        lowest = np.minimum.reduceat(rank, starts)
        counts[word[starts]] = sizes
        merging = (rank == np.repeat(lowest, sizes)) & (rank != _NEVER)
        # In a run of overlapping pairs (a a a), every second one is merged.
        hits = np.flatnonzero(merging)
        run_start = np.r_[True, np.diff(hits) != 1] if len(hits) else np.zeros(0, bool)
        in_run = np.arange(len(hits)) - np.maximum.accumulate(np.where(run_start, np.arange(len(hits)), 0))
        hits = hits[in_run % 2 == 0]
        symbols[hits] = vocabulary.made[rank[hits]]
        keep = np.repeat(lowest != _NEVER, sizes)
        keep[hits + 1] = False
        symbols, word = symbols[keep], word[keep]
    if len(symbols):
        counts[word] = 1
    return counts


class TokenCounter:
    """Token counts of texts; words already counted are remembered, up to a bounded number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.find = regex.compile(PRE_TOKEN).findall
        self.special = regex.compile("|".join(map(regex.escape, sorted(vocabulary.specials, key=len, reverse=True)))) if vocabulary.specials else None
        self.known: dict[str, int] = {}

    def _words(self, text: str) -> tuple[list[str], int]:
        if self.special is None or not (found := self.special.findall(text)):
            return self.find(text), 0
        return [w for part in self.special.split(text) for w in self.find(part)], len(found)

    def _count(self, texts: list[str]) -> list[int]:
        cut = [self._words(t) for t in texts]
        new = sorted({w for words, _ in cut for w in words}.difference(self.known))
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
            new = sorted({w for words, _ in cut for w in words})
        if new:
            self.known.update(zip(new, symbol_counts([w.encode() for w in new], self.vocabulary).tolist(), strict=True))
        return [sum(map(self.known.__getitem__, words)) + specials for words, specials in cut]

    def __call__(self, texts: pa.Array) -> dict[str, object]:
        counts, waiting, chars = [], [], 0
        for text in texts:
            waiting.append(text.as_py() or "")
            chars += len(waiting[-1])
            if chars > BLOCK_CHARS:
                counts += self._count(waiting)
                waiting, chars = [], 0
        return {"n_tokens": pa.array(counts + self._count(waiting), pa.int64())}


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 1024) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a byte-level BPE tokenizer file, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names; the caller's
    process reads it, and tasks get the vocabulary itself.  A special token's
    text inside a document counts as that one token.  Null counts as empty:
    no bytes, no tokens.  Other columns of ``docs`` are not read.
    """
    vocabulary = load_vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    counted = judge_texts(sized, lambda: TokenCounter(vocabulary), "n_tokens long", ["doc_id", "n_bytes"])
    return counted.select("row.*", "result.n_tokens", (F.col("result.n_tokens") > limit).alias("over_limit"))
