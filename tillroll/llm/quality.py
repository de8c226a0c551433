"""Score text quality with a logistic regression on hashed word n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import judge_texts
from tillroll.llm.words import NOT_BLANK, U64, Words, blocks, mix, slice_hashes, split

BITS = 18
#: Shape of a byte: letters and digits of a kind look alike, punctuation stays as it is.
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[0x30:0x3A] = ord("0")
_SHAPE[0x41:0x5B] = ord("A")
_SHAPE[0x61:0x7B] = ord("a")
_SHAPE[0x80:] = ord("a")
_SAME = U64(0x5BD1E995)


def _shapes(words: Words) -> np.ndarray:
    """Hash of each word's shape: its bytes' kinds, repeats of a kind written once ("Hello!!" is "Aa!")."""
    kind = _SHAPE[words.data]
    keep = np.ones(len(kind), bool)
    keep[1:] = kind[1:] != kind[:-1]
    keep[words.starts] = True
    place = np.cumsum(keep)
    return slice_hashes(kind[keep], place[words.starts] - 1, place[words.ends - 1])


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of a block as feature numbers, and each row's first one.

    Each word gives four: the word, the word with its predecessor, and both
    again for word shapes.  A word that equals its predecessor is hashed as a
    repeat, so repetition is learned whatever the word.
    """
    if not len(words.starts):
        return np.zeros(0, np.int64), np.zeros(len(words.first), np.int64)
    word, shape = slice_hashes(words.data, words.starts, words.ends), _shapes(words)
    before_word, before_shape = np.r_[U64(0), word[:-1]], np.r_[U64(0), shape[:-1]]
    heads = words.first[:-1][np.diff(words.first) > 0]
    before_word[heads] = before_shape[heads] = 0
    same = before_word == word
    word[same] = before_word[same] = _SAME
    grams = [word, word * U64(3) + before_word, shape * U64(5), shape * U64(7) + before_shape]
    return (mix(np.stack(grams, 1).ravel()) >> U64(64 - BITS)).astype(np.int64), 4 * words.first


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class Leader:
    """Follow-the-regularised-leader updates of a sparse logistic regression; the last weight is the intercept."""

    def __init__(self, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.01, l2: float = 0.1):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.sums, self.squares = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[at]
        return -np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0) / ((self.smoothing + np.sqrt(self.squares[at])) / self.rate + self.l2)

    def update(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (_logistic(weights @ values) - label) * values
        squares = self.squares[at] + slope**2
        self.sums[at] += slope - (np.sqrt(squares) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = squares


def _scale(count):
    """A feature's value is its share of a text's features, times 20."""
    return 20 / np.maximum(count, 1)


def _train(passes: int):
    """Learn from all rows of a partition, in an order that a repeated task keeps."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            keys, labels = batch.column("doc_id").to_pylist(), batch.column("quality").to_pylist()
            for block in blocks(batch.column("text")):
                found, first = features(split(block, NOT_BLANK))
                for i in range(len(first) - 1):
                    at, counts = np.unique(found[first[i] : first[i + 1]], return_counts=True)
                    examples.append((str(keys[block.first + i]), labels[block.first + i], np.r_[at, 1 << BITS].astype(np.int32), np.r_[counts * _scale(counts.sum()), 1].astype(np.float32)))
        examples.sort(key=lambda e: e[0])
        model = Leader()
        for turn in range(passes):
            for i in np.random.default_rng(turn).permutation(len(examples)):
                _, label, at, values = examples[i]
                model.update(at, values, label)
        yield pa.RecordBatch.from_pydict({"weights": pa.array([model.weights().astype(np.float32).tobytes()], pa.binary())})

    return run


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000, passes: int = 4) -> np.ndarray:
    """Weights learned from at most ``sample_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` gives ``doc_id`` and ``quality`` (1 or 0; other values are left
    out).  The sample is small enough for one task, and the weights have a
    fixed size.  Without any example every text scores one half.
    """
    sample = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    examples = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = examples.repartition(1).mapInArrow(_train(passes), "weights binary").first()
    return np.frombuffer(found.weights, np.float32) if found else np.zeros((1 << BITS) + 1, np.float32)


def _scorer(weights: np.ndarray):
    def score(texts: pa.Array) -> dict[str, object]:
        scores = [np.zeros(0)]
        for block in blocks(texts):
            found, first = features(split(block, NOT_BLANK))
            sums = np.r_[0, np.cumsum(weights[found], dtype=np.float64)]
            scores.append((sums[first[1:]] - sums[first[:-1]]) * _scale(np.diff(first)) + weights[-1])
        return {"score": _logistic(np.concatenate(scores))}

    return score


def score_quality(docs: DataFrame, weights: np.ndarray, keep: list[str] | None = None) -> DataFrame:
    """Each document as ``row`` beside ``result.score``, from 0 to 1; higher means good quality is likelier.

    Only the text is looked at, the whole of it.  Null, empty and blank texts
    get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    return judge_texts(docs, lambda: _scorer(shared.value), "score double", keep)


def held_out(doc_id="doc_id"):
    """Documents whose labels are never learned from: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))
