"""Remove passages of words that already stand earlier in the corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.recurring import Pieces, Windows, covered, texts_with_spans, words_of
from tillroll.llm.words import blocks, mix, ranges, window_hashes, within_rows

ANCHOR = 3


def later_windows(size: int):
    """Sort all windows of the pieces; every one but the first of its kind is reported."""

    def find(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = words_of(pieces.block)
        at = within_rows(words.first, size)
        piece = np.searchsorted(words.first, at, "right") - 1
        doc, start = pieces.doc[piece], pieces.start[piece] + at - words.first[piece]
        # Two independent hashes, 128 bits, stand for the words of a window.
        one, two = window_hashes(words.values, size)[at], window_hashes(mix(words.values), size)[at]
        order = np.lexsort((start, doc, two, one))
        new = np.r_[True, (one[order][1:] != one[order][:-1]) | (two[order][1:] != two[order][:-1])] if len(order) else np.zeros(0, bool)
        head = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))] if len(order) else order
        later = np.sort(order[(doc[order] != doc[head]) | (start[order] != start[head])])
        return merge_runs(at[later], piece[later], words.first, size)

    return find


def merge_runs(at: np.ndarray, piece: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows at consecutive places as one span each: piece, start and end within it."""
    new = np.r_[True, (at[1:] != at[:-1] + 1) | (piece[1:] != piece[:-1])] if len(at) else np.zeros(0, bool)
    low = np.flatnonzero(new)
    high = np.r_[low[1:], len(at)] - 1
    return piece[low], at[low] - first[piece[low]], at[high] + size - first[piece[low]] if len(at) else at


def _cut_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_words, n_removed, kept = [], [], []
        for block in blocks(batch.column("text")):
            words = words_of(block)
            keep = ~covered(batch, block, words)
            total = np.r_[0, np.cumsum(keep)][words.first]
            n_words += np.diff(words.first).tolist()
            n_removed += (np.diff(words.first) - np.diff(total)).tolist()
            length = (words.ends - words.starts)[keep] + 1
            ends = np.r_[0, np.cumsum(length)]
            text = np.r_[words.data, np.uint8(0x20)][ranges(words.starts[keep], length)]
            text[ends[1:] - 1] = 0x20
            text = text.tobytes()
            kept += [text[a : max(a, b - 1)] for a, b in zip(ends[total[:-1]].tolist(), ends[total[1:]].tolist(), strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "kept": pa.array([k.decode() for k in kept], pa.string()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
        )


def remove_repeated_passages(docs: DataFrame, size: int = 20) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept (the text left) and kept_sha256.

    A word goes when some ``size`` consecutive words around it also start
    earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the texts as given.  The words that stay are joined
    by single spaces.  Null, empty and short texts lose nothing; rows that
    repeat an id count as one document, and null ids come last.  Other
    columns of ``docs`` are not read.

    Windows that share a minimiser meet in one task, which sorts them.  Equal
    pieces within a task are settled there, so a passage that every document
    quotes travels about once per task.
    """
    found = texts_with_spans(docs, Windows(words_of, size, min(ANCHOR, size), across=False), later_windows(size))
    return found.mapInArrow(_cut_words, "doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")
