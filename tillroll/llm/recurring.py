"""Bring together the places of a corpus where the same window of words or bytes may stand.

A window's least hash of a few consecutive symbols (its minimiser) depends on
the window alone, so equal windows share it.  Consecutive windows with one
minimiser travel as one piece of text to the task that the minimiser names,
and that task sees every place of each of its windows.  Minimisers that occur
only once in all documents are found first, so most text never travels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm import parcels
from tillroll.llm.words import BYTE_CODES, NOT_BLANK, U64, Block, blocks, mix, ranges, slice_hashes, sliding_min, split, window_hashes, within_rows

SENT_TOGETHER = 1_000_000
SLICE_BYTES = 1 << 19
PIECE_BYTES = 1 << 22
_NO_ID = (1 << 63) - 1
_SEVERAL = -(1 << 63)
SPANS = "doc long, text_key long, start long, end long"


class Symbols(NamedTuple):
    """Symbols of a block: a hash and byte bounds of each, and each row's first one (one more than rows)."""

    data: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def words_of(block: Block) -> Symbols:
    words = split(block, NOT_BLANK)
    return Symbols(words.data, slice_hashes(words.data, words.starts, words.ends), words.starts, words.ends, words.first)


def bytes_of(block: Block) -> Symbols:
    at = np.arange(len(block.data) + 1)
    return Symbols(block.data, BYTE_CODES[block.data], at[:-1], at[1:], block.offsets)


class Windows(NamedTuple):
    """What counts as the same: ``size`` consecutive symbols; minimisers are ``anchor`` symbols long.

    With ``across`` a window only matters where another document has it too.
    """

    symbols: Callable[[Block], Symbols]
    size: int
    anchor: int
    across: bool


class Pieces(NamedTuple):
    """Pieces of text that share minimisers, as a block with one row each, and where each stands."""

    block: Block
    doc: np.ndarray
    start: np.ndarray


#: Finds, in pieces, the symbols to report: piece number, first symbol and end in the piece.
Finder = Callable[[Pieces], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _code(hashes: np.ndarray, count: int) -> np.ndarray:
    """A minimiser's name: its receiver, then 40 more bits."""
    mixed = mix(hashes)
    return ((((mixed >> U64(40)) * U64(count)) >> U64(24)) << U64(40) | mixed & U64((1 << 40) - 1)).astype(np.int64)


def _any_receiver(doc: np.ndarray, count: int) -> np.ndarray:
    return (_code(doc.view(np.uint64), count) >> 40).astype(np.int32)


def _least(symbols: Symbols, windows: Windows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all possible minimisers, the starts of all windows, and each window's minimiser."""
    grams = window_hashes(symbols.values, windows.anchor)
    at = within_rows(symbols.first, windows.size)
    return grams, at, sliding_min(grams, windows.size - windows.anchor + 1)[at] if len(at) else np.zeros(0, np.uint64)


def _send_minimisers(windows: Windows, count: int):
    """Name every minimiser's documents to its receiver; those seen twice in this task are known to recur."""

    def flush(waiting) -> Iterator[pa.RecordBatch]:
        if not waiting:
            return
        code, doc = (np.concatenate(x) for x in zip(*waiting, strict=True))
        order = np.argsort(code, kind="stable")
        code, doc = code[order], doc[order]
        new = np.r_[True, code[1:] != code[:-1]] if len(code) else np.zeros(0, bool)
        known = np.repeat(np.diff(np.r_[np.flatnonzero(new), len(code)]) > 1, np.diff(np.r_[np.flatnonzero(new), len(code)]))
        marks = code[new & known]
        codes = np.r_[code[~known], marks, code[known]]
        docs = np.r_[doc[~known], np.full(len(marks), _SEVERAL), doc[known]]
        settled = np.arange(len(codes)) >= len(codes) - int(known.sum())
        receiver = np.where(settled, _any_receiver(docs, count), codes >> 40).astype(np.int32)
        order = np.lexsort((docs, receiver))
        yield from parcels.pack(pa.table({"code": codes[order], "doc": docs[order], "settled": settled[order]}), receiver[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            ids = batch.column("doc").to_numpy()
            for block in blocks(batch.column("text")):
                symbols = windows.symbols(block)
                grams, at, least = _least(symbols, windows)
                reach = windows.size - windows.anchor + 1
                around = np.zeros(len(grams) + reach - 1, np.uint64)
                around[at + reach - 1] = least
                places = np.flatnonzero(~sliding_min(~around, reach) == grams) if len(at) else at
                row = np.searchsorted(symbols.first, places, "right") - 1
                waiting.append((_code(grams[places], count), ids[block.first + row]))
                held += len(places)
                if held > SENT_TOGETHER:
                    yield from flush(waiting)
                    waiting, held = [], 0
        yield from flush(waiting)

    return run


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The minimisers that stand in several places, with each of their documents."""
    table = parcels.unpack(batches)
    if table is None:
        return
    code, doc, settled = (table[c].to_numpy() for c in ("code", "doc", "settled"))
    _, which = np.unique(code[~settled], return_inverse=True)
    often = np.bincount(which, 1 + (doc[~settled] == _SEVERAL))[which] > 1 if len(which) else np.zeros(0, bool)
    keep = settled.copy()
    keep[~settled] = often & (doc[~settled] != _SEVERAL)
    yield from pa.table({"doc": doc[keep], "code": code[keep]}).to_batches(max_chunksize=100_000)


def _send_pieces(windows: Windows, count: int):
    """Send the text around recurring minimisers; of equal pieces in a block only the first has to travel."""

    def flush(parts) -> Iterator[pa.RecordBatch]:
        if not parts:
            return
        code, doc, key, start, length, settled, size, data = (np.concatenate(x) for x in zip(*parts, strict=True))
        receiver = np.where(settled, _any_receiver(doc, count), code >> 40).astype(np.int32)
        order = np.argsort(receiver, kind="stable")
        offsets = np.cumsum(size) - size
        text = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(order), [None, pa.py_buffer(np.r_[0, np.cumsum(size[order])]), pa.py_buffer(data[ranges(offsets[order], size[order])])])
        table = pa.table({"code": code[order], "doc": doc[order], "text_key": key[order], "start": start[order], "length": length[order], "settled": settled[order], "piece": text})
        yield from parcels.pack(table, receiver[order])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, keys, hints = batch.column("doc").to_numpy(), batch.column("text_key").to_numpy(), batch.column("codes")
            hint_first, hint_codes = hints.offsets.to_numpy(), hints.values.to_numpy()
            parts, held = [], 0
            for block in blocks(batch.column("text")):
                symbols = windows.symbols(block)
                _, at, least = _least(symbols, windows)
                if not len(at):
                    continue
                cut = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1)])
                start, end, code = at[cut], at[np.r_[cut[1:], len(at)] - 1] + windows.size, _code(least[cut], count)
                row = np.searchsorted(symbols.first, start, "right") - 1
                own = slice(hint_first[block.first], hint_first[block.first + len(block.offsets) - 1])
                hint_row = np.repeat(np.arange(len(block.offsets) - 1), np.diff(hint_first[block.first : block.first + len(block.offsets)]))
                named = lambda c, r: mix(c.view(np.uint64) * U64(3) + mix(r.astype(np.uint64)))
                keep = np.isin(named(code, row), named(hint_codes[own], hint_row))
                start, end, code, row = start[keep], end[keep], code[keep], row[keep]
                low, high, doc = symbols.starts[start], symbols.ends[end - 1], ids[block.first + row]
                same = slice_hashes(symbols.data, low, high)
                order = np.lexsort((start - symbols.first[row], doc, same))
                head = np.maximum.accumulate(np.where(np.r_[True, same[order][1:] != same[order][:-1]], np.arange(len(order)), 0)) if len(order) else order
                later = doc[order] > doc[order][head]
                if not windows.across:
                    later |= (start - symbols.first[row])[order] > (start - symbols.first[row])[order][head]
                settled = np.zeros(len(order), bool)
                settled[order] = later
                size = np.where(settled, 0, high - low)
                parts.append((code, doc, keys[block.first + row], start - symbols.first[row], end - start, settled, size, symbols.data[ranges(low, size)]))
                held += len(parts[-1][-1])
                if held > PIECE_BYTES:
                    yield from flush(parts)
                    parts, held = [], 0
            yield from flush(parts)

    return run


def _find(finder: Finder):
    """Run the finder over the pieces of a few minimisers at a time, never splitting one minimiser."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = parcels.unpack(batches)
        if table is None:
            return
        code, doc, key, start, length, settled = (table[c].to_numpy() for c in ("code", "doc", "text_key", "start", "length", "settled"))
        spans = lambda rows, low, high: pa.table({"doc": doc[rows], "text_key": key[rows], "start": start[rows] + low, "end": start[rows] + high}).to_batches(max_chunksize=100_000)
        yield from spans(np.flatnonzero(settled), 0, length[settled])
        order = np.flatnonzero(~settled)
        order = order[np.argsort(code[order], kind="stable")]
        pieces = table["piece"].combine_chunks().take(pa.array(order))
        sizes = np.cumsum(np.diff(np.frombuffer(pieces.buffers()[1], np.int64)[pieces.offset : pieces.offset + len(pieces) + 1])) if len(order) else order
        edges = np.flatnonzero(np.r_[True, code[order][1:] != code[order][:-1], True]) if len(order) else np.zeros(1, np.int64)
        low = 0
        while low < len(order):
            full = int(np.searchsorted(sizes, (sizes[low - 1] if low else 0) + SLICE_BYTES, "right"))
            high = int(edges[max(np.searchsorted(edges, full, "right") - 1, np.searchsorted(edges, low, "right"))])
            for block in blocks(pieces.slice(low, high - low), 1 << 62):
                rows = order[low:high]
                piece, first, end = finder(Pieces(block, doc[rows], start[rows]))
                yield from spans(rows[piece], first, end)
            low = high

    return run


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Documents partitioned by id, with a hash of the text that tells rows of one id apart; a null id comes last."""
    text = F.coalesce("text", F.lit(""))
    doc = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID))
    return docs.select(doc.alias("doc"), F.xxhash64(text).alias("text_key"), text.alias("text")).repartition("doc")


def texts_with_spans(docs: DataFrame, windows: Windows, finder: Finder) -> DataFrame:
    """Each document (doc_id, text_key, text) with the ``spans`` (text_key, start, end) that the finder reports in it.

    The texts are shuffled once, by id, and that shuffle serves both the
    search and the result.
    """
    count = parcels.receivers(docs)
    texts = keyed_texts(docs)
    plain = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    named = parcels.deliver(plain.mapInArrow(_send_minimisers(windows, count), parcels.SCHEMA), count).mapInArrow(_recurring, "doc long, code long")
    hints = named.groupBy("doc").agg(F.collect_list("code").alias("codes"))
    sent = texts.join(hints, "doc").select("doc", "text_key", "text", "codes").mapInArrow(_send_pieces(windows, count), parcels.SCHEMA)
    spans = parcels.deliver(sent, count).mapInArrow(_find(finder), SPANS)
    own = spans.groupBy("doc").agg(F.collect_list(F.struct("text_key", "start", "end")).alias("spans"))
    return texts.join(own, "doc", "left").select(F.nullif("doc", F.lit(_NO_ID)).alias("doc_id"), "text_key", "text", "spans")


def covered(batch: pa.RecordBatch, block: Block, symbols: Symbols) -> np.ndarray:
    """Which symbols of a block lie in a span of their row."""
    spans, keys = batch.column("spans"), batch.column("text_key").to_numpy()
    first = spans.offsets.to_numpy()[block.first : block.first + len(block.offsets)]
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    text_key, start, end = (spans.values.field(i).to_numpy()[first[0] : first[-1]] for i in range(3))
    own = text_key == keys[block.first + row]
    steps = np.zeros(len(symbols.starts) + 1, np.int64)
    np.add.at(steps, symbols.first[row[own]] + start[own], 1)
    np.add.at(steps, symbols.first[row[own]] + end[own], -1)
    return np.cumsum(steps[:-1]) > 0
