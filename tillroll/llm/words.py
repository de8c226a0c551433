"""Array work on batches of texts inside Spark tasks.

Texts arrive as Arrow columns.  They are cut into blocks of a bounded number
of bytes, and words, hashes and window minima are computed for a whole block
at once with numpy, never text by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
BLOCK_BYTES = 1 << 19
_RANDOM = np.random.default_rng(20240229)
BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = U64(0xD6E8FEB86659FD93)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Table of 256 flags, true for the bytes in the inclusive ranges."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


#: Everything but the space and the control characters tab to carriage return.
NOT_BLANK = ~byte_set((0x20, 0x20), (0x09, 0x0D))
#: ASCII digits and letters and every byte of a non-ASCII character.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


class Block(NamedTuple):
    """Consecutive rows of a batch: their UTF-8 bytes and where each row starts (one more offset than rows)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: byte bounds in ``data``, and each row's first word (one more than rows)."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The column's rows in blocks of about ``limit`` bytes; a longer text is a block of its own.  Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    if len(column) == 0:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Block(row, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row])
        row = last


def split(block: Block, inside: np.ndarray, lower: bool = False) -> Words:
    """Maximal runs of bytes in the set ``inside``, never across rows; ``lower`` lower-cases A-Z first."""
    data = _LOWER[block.data] if lower else block.data
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(block.offsets), np.int64))
    flags = inside[data]
    before = np.empty_like(flags)
    before[0] = False
    before[1:] = flags[:-1]
    cuts = block.offsets[block.offsets < len(data)]
    before[cuts] = False
    starts = np.flatnonzero(flags & ~before)
    after = np.empty_like(flags)
    after[-1] = False
    after[:-1] = flags[1:]
    after[cuts[cuts > 0] - 1] = False
    ends = np.flatnonzero(flags & ~after) + 1
    return Words(data, starts, ends, np.searchsorted(starts, block.offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers.get("up", ())) < size:
        size = max(size, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.cumprod(table, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slice_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte slice [start, end); equal bytes hash alike wherever they stand."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """64-bit hash of each run of ``size`` consecutive values, one per start position."""
    if len(values) < size:
        return np.zeros(0, np.uint64)
    total, width, done, done_width = values, 1, None, 0
    while True:
        if size & width:
            done = total if done is None else done[: len(values) - done_width - width + 1] * _step_power(width) + total[done_width : len(values) - width + 1]
            done_width += width
        if done_width == size:
            return mix(done[: len(values) - size + 1])
        total = total[: len(values) - 2 * width + 1] * _step_power(width) + total[width : len(values) - width + 1]
        width *= 2


def _step_power(n: int) -> np.uint64:
    return U64(pow(int(_STEP), n, 1 << 64))


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least of each run of ``size`` consecutive values, one per start position."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[: len(values) - width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def within_rows(first: np.ndarray, size: int) -> np.ndarray:
    """Start positions of windows of ``size`` symbols that lie inside one row; ``first`` is each row's first symbol."""
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], counts)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``count`` numbers each, in one array."""
    total = int(counts.sum())
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + shift
