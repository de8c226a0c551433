"""Find passages of benchmark items in documents, by joining runs of words."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import judge_texts
from tillroll.llm.words import ALPHANUMERIC, U64, Block, Words, blocks, slice_hashes, split, window_hashes, within_rows

WINDOW = 13
FILTER_BITS = 1 << 27
SENT_ROWS = 10_000
SPREAD = 64
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct word windows of the items, with the items that hold them: ``words``, ``items``.

    An item of fewer words than ``window``, but not none, is one window.  A
    null item id counts as an empty one.
    """
    words = F.regexp_extract_all(F.translate("text", _CAPITALS, _CAPITALS.lower()), F.lit(_WORD), F.lit(0))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("all")).filter(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - window + 1))
    cut = items.select("item", F.explode(F.transform(starts, lambda i: F.slice("all", i, window))).alias("words"))
    return cut.groupBy("words").agg(F.sort_array(F.collect_set("item")).alias("items"))


def _word_hashes(block: Block) -> tuple[Words, np.ndarray]:
    words = split(block, ALPHANUMERIC, lower=True)
    return words, slice_hashes(words.data, words.starts, words.ends)


def _places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of the filter that stand for each hash."""
    return (hashes & U64(FILTER_BITS - 1)).astype(np.int64), ((hashes >> U64(32)) & U64(FILTER_BITS - 1)).astype(np.int64)


def _filter_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's bits for a partition's windows, 64 to a row."""
    for batch in batches:
        for block in blocks(batch.column(0)):
            words, hashes = _word_hashes(block)
            counts = np.diff(words.first)
            for n in np.unique(counts[counts > 0]).tolist():
                bits = np.concatenate(_places(window_hashes(hashes, n)[words.first[:-1][counts == n]]))
                yield pa.RecordBatch.from_pydict({"place": bits >> 6, "bits": (U64(1) << (bits & 63).astype(np.uint64)).view(np.int64)})


def _filter(windows: DataFrame) -> np.ndarray:
    """A Bloom filter over the windows, as bytes; it has the same size for any number of them."""
    rows = windows.select("window").mapInArrow(_filter_bits, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(FILTER_BITS // 64, np.int64)
    found[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return found.view(np.uint8)


def _text(words: Words, start: int, count: int) -> bytes:
    return b" ".join(words.data[a:b].tobytes() for a, b in zip(words.starts[start : start + count], words.ends[start : start + count], strict=True))


def _digests(block: Block) -> list[bytes]:
    return [hashlib.sha256(block.data[a:b]).digest() for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]


def _candidates(lengths: list[int], shared):
    """Runs of words that pass the filter, with their text's digest and their place in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for block in blocks(batch.column(0)):
                words, hashes = _word_hashes(block)
                for n in lengths:
                    at = within_rows(words.first, n)
                    if not len(at):
                        continue
                    keys = window_hashes(hashes, n)[at]
                    for place in range(2):
                        bit = _places(keys)[place]
                        passed = (bits[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 > 0
                        at, keys = at[passed], keys[passed]
                    row = np.searchsorted(words.first, at, "right") - 1
                    digest = {r: hashlib.sha256(block.data[block.offsets[r] : block.offsets[r + 1]]).digest() for r in np.unique(row).tolist()}
                    start = at - words.first[row]
                    for i in range(0, len(at), SENT_ROWS):
                        part = slice(i, i + SENT_ROWS)
                        texts = pa.array([_text(words, x, n) for x in at[part].tolist()], pa.binary()).cast(pa.string())
                        yield pa.RecordBatch.from_pydict({"digest": pa.array([digest[r] for r in row[part].tolist()], pa.binary()), "start": start[part], "stop": start[part] + n, "window": texts})

    return run


def _measure(texts: pa.Array) -> dict[str, object]:
    n_words, digests = [], []
    for block in blocks(texts):
        n_words += np.diff(split(block, ALPHANUMERIC).first).tolist()
        digests += _digests(block)
    return {"n_words": pa.array(n_words, pa.int64()), "digest": pa.array(digests, pa.binary())}


#: Words covered by spans (array<struct<start, stop>>, sorted), each counted once.
_COVERED = """
aggregate(spans, named_struct('n', 0L, 'reach', 0L),
  (a, s) -> named_struct('n', a.n + greatest(0L, s.stop - greatest(s.start, a.reach)), 'reach', greatest(a.reach, s.stop)),
  a -> a.n)
"""


def judge_contamination(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None, window: int = WINDOW) -> DataFrame:
    """Each document as ``row`` beside its ``result``: words, words inside benchmark windows, and the items found.

    Words are runs of ASCII letters (case ignored), digits and non-ASCII
    characters.  Every run of ``window`` words of an item counts wherever it
    stands in a document, with any punctuation between.  ``result`` has
    n_words, n_hit, items (ids as text, sorted) and items_sha256 (of the ids
    joined by commas).  Null, empty and wordless texts have no words and no
    hits; an empty benchmark hits nothing; repeated items count once.

    Documents are read twice.  Tasks get a filter of fixed size, and only runs
    of words that pass it are joined with the windows, word for word; so the
    benchmark may have any number of windows.  What is found is put together
    per distinct text and joined to the documents by the text's digest.
    """
    windows = item_windows(benchmark, window).select(F.array_join("words", " ").alias("window"), F.size("words").alias("length"), "items")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    shared = docs.sparkSession.sparkContext.broadcast(_filter(windows))
    candidates = docs.select("text").mapInArrow(_candidates(lengths, shared), "digest binary, start long, stop long, window string")
    hits = candidates.join(windows.select("window", "items"), "window").groupBy("digest")
    found = hits.agg(F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("spans"), F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    counted = found.select("digest", F.expr(_COVERED).alias("n_hit"), "items")
    measured = judge_texts(docs, lambda: _measure, "n_words long, digest binary", keep).select("row", "result.n_words", "result.digest")
    items = F.coalesce("items", F.array().cast("array<string>"))
    result = F.struct("n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), items.alias("items"), F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"))
    # Copies of one text are spread over many tasks; what was found is short, so it is sent to each.
    spread = measured.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(SPREAD)))
    everywhere = counted.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return spread.join(everywhere, ["digest", "part"], "left").select("row", result.alias("result"))


def is_contaminated():
    """At least a twentieth of a document's words stand in benchmark windows."""
    return (F.col("result.n_hit") > 0) & (20 * F.col("result.n_hit") >= F.col("result.n_words"))
