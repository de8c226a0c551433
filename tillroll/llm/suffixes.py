"""Remove byte strings that other documents already have, found as maximal repeats in suffix arrays."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cmp_to_key
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.llm.recurring import Pieces, Windows, bytes_of, covered, texts_with_spans
from tillroll.llm.words import BYTE_CODES, blocks, ranges, slice_hashes, window_hashes, within_rows

ANCHOR = 20
_EDGE = 256


class Repeat(NamedTuple):
    """A string that cannot be extended at all its places alike: its length and all places, as ranks low to high - 1 in the suffix array."""

    length: int
    low: int
    high: int


def common_prefix(text: bytes, a: int, b: int, most: int) -> int:
    """Length of the longest common prefix, up to ``most``, of what starts at ``a`` and at ``b``."""
    done, step = 0, 64
    while done < most:
        size = min(step, most - done)
        if text[a + done : a + done + size] == text[b + done : b + done + size]:
            done, step = done + size, 2 * step
        elif size == 1:
            break
        else:
            step = size // 2
    return done


def maximal_repeats(text: bytes, starts: list[int], ends: list[int], before: list[int], least: int) -> tuple[list[int], list[Repeat]]:
    """The suffix array of the suffixes from ``starts`` to ``ends`` of ``text``, and all maximal repeats of ``least`` bytes or more.

    ``before`` holds the byte left of each suffix, or 256 at the edge of a
    piece.  Neighbours' common prefixes are scanned with a stack, which gives
    every interval of suffixes with a longer prefix in common than with the
    ones around them.  An interval counts if the bytes to its left differ, or
    one of them is an edge.  An interval comes before those that contain it.
    """

    def prefix(i: int, j: int) -> int:
        return common_prefix(text, starts[i], starts[j], min(ends[i] - starts[i], ends[j] - starts[j]))

    def compare(i: int, j: int) -> int:
        n = prefix(i, j)
        if starts[i] + n == ends[i] or starts[j] + n == ends[j]:
            return ends[i] - starts[i] - (ends[j] - starts[j])
        return text[starts[i] + n] - text[starts[j] + n]

    order = sorted(range(len(starts)), key=cmp_to_key(compare))
    prefixes = [prefix(i, j) for i, j in zip(order, order[1:], strict=False)]
    repeats: list[Repeat] = []
    stack: list[tuple[int, int, frozenset[int]]] = []
    for i, length in enumerate([*prefixes, -1]):
        low, lefts = i, frozenset([before[order[i]]])
        while stack and stack[-1][0] > length:
            depth, start, seen = stack.pop()
            low, lefts = start, lefts | seen
            if depth >= least and (len(lefts) > 1 or _EDGE in lefts):
                repeats.append(Repeat(depth, low, i + 1))
        if stack and stack[-1][0] == length:
            _, low, seen = stack.pop()
            lefts |= seen
        stack.append((length, low, lefts))
    return order, repeats


def known_strings(size: int):
    """Report every place of a repeat in a document that is not the first to have it."""

    def find(pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, first = pieces.block.data, pieces.block.offsets
        at = within_rows(first, size)
        none = np.zeros(0, np.int64)
        if not len(at):
            return none, none, none
        piece = np.searchsorted(first, at, "right") - 1
        hashes = window_hashes(BYTE_CODES[data], size)[at]
        order = np.argsort(hashes, kind="stable")
        starts = np.flatnonzero(np.r_[True, hashes[order][1:] != hashes[order][:-1]])
        at, piece = at[order], piece[order]
        doc = pieces.doc[piece]
        left = np.where(at == first[piece], _EDGE, data[at - 1].astype(np.int64))
        # Suffixes that start alike are neighbours in the suffix array.  Where they stand in one document only,
        # or follow the same byte everywhere, no repeat starts, nor does one within a part of them.
        across = np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
        highest = np.maximum.reduceat(left, starts)
        groups = np.flatnonzero(across & ((np.minimum.reduceat(left, starts) < highest) | (highest == _EDGE)))
        if not len(groups):
            return none, none, none
        bounds = np.r_[starts, len(at)]
        sizes = bounds[groups + 1] - bounds[groups]
        member, group = ranges(bounds[groups], sizes), np.repeat(groups, sizes)
        at, piece, doc, left = at[member], piece[member], doc[member], left[member]
        end = first[piece + 1]
        whole = slice_hashes(data, at, end)
        order = np.lexsort((whole, group))
        at, piece, doc, left, end, whole, group = (x[order] for x in (at, piece, doc, left, end, whole, group))
        # Suffixes that are equal to their ends are one leaf of the tree; its first document stands for it further up.
        leaf = np.flatnonzero(np.r_[True, (group[1:] != group[:-1]) | (whole[1:] != whole[:-1])])
        members = np.diff(np.r_[leaf, len(at)])
        known = doc > np.repeat(np.minimum.reduceat(doc, leaf), members)
        left = np.where(np.repeat(np.minimum.reduceat(left, leaf) < np.maximum.reduceat(left, leaf), members), _EDGE, left)
        found_piece, found_start, found_end = [piece[known]], [at[known]], [end[known]]
        at, piece, doc, left, end, group = (x[~known] for x in (at, piece, doc, left, end, group))
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        bounds, several = np.r_[starts, len(at)], np.minimum.reduceat(doc, starts) < np.maximum.reduceat(doc, starts)
        text = data.tobytes()
        for g in np.flatnonzero(several).tolist():
            own = slice(bounds[g], bounds[g + 1])
            ranked, repeats = maximal_repeats(text, at[own].tolist(), end[own].tolist(), left[own].tolist(), size)
            ranked, told = np.array(ranked) + bounds[g], np.zeros(len(ranked), bool)
            for length, low, high in repeats:
                places = ranked[low:high]
                # A place that a longer repeat has covered needs no shorter one.
                new = (doc[places] > doc[places].min()) & ~told[low:high]
                told[low:high] |= new
                found_piece.append(piece[places[new]])
                found_start.append(at[places[new]])
                found_end.append(at[places[new]] + length)
        piece = np.concatenate(found_piece)
        return piece, np.concatenate(found_start) - first[piece], np.concatenate(found_end) - first[piece]

    return find


def _cut_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n_bytes, n_removed, n_spans, kept = [], [], [], []
        for block in blocks(batch.column("text")):
            gone = covered(batch, block, bytes_of(block))
            opens = gone.copy()
            inner = np.flatnonzero(gone[:-1]) + 1
            opens[inner[~np.isin(inner, block.offsets)]] = False
            lost, spans = np.r_[0, np.cumsum(gone)][block.offsets], np.r_[0, np.cumsum(opens)][block.offsets]
            text = block.data[~gone].tobytes()
            n_bytes += np.diff(block.offsets).tolist()
            n_removed += np.diff(lost).tolist()
            n_spans += np.diff(spans).tolist()
            left = (block.offsets - lost).tolist()
            kept += [text[a:b] for a, b in zip(left[:-1], left[1:], strict=True)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch.column("doc_id"),
                "n_bytes": pa.array(n_bytes, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "n_spans": pa.array(n_spans, pa.int64()),
                "kept": pa.array(kept, pa.binary()),
                "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            }
        )


def remove_known_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (the bytes left) and kept_sha256.

    A byte goes when some ``size`` bytes of UTF-8 around it also start in a
    document with a smaller id; repeats within one document stay.  Strings
    are judged on the texts as given and never cross documents.  ``n_spans``
    counts the maximal runs removed.  A cut may fall inside a character, so
    ``kept`` is binary.  Null, empty and short texts lose nothing; rows that
    repeat an id count as one document, and null ids come last.  Other
    columns of ``docs`` are not read.
    """
    found = texts_with_spans(docs, Windows(bytes_of, size, min(ANCHOR, size), across=True), known_strings(size))
    return found.mapInArrow(_cut_bytes, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string")
