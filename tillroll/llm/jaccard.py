"""Groups of documents whose sets of word n-grams are similar: an exact join over prefixes ordered by rarity."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import parcels
from tillroll.llm.components import connected
from tillroll.llm.rows import judge_texts
from tillroll.llm.words import NOT_BLANK, U64, Block, blocks, mix, ranges, slice_hashes, split, window_hashes, within_rows
from tillroll.storage import materialize

SHINGLE = 5
PERCENT = 75
FEW = 32
SENT_TOGETHER = 2_000_000
_CODE = 32


class Sets(NamedTuple):
    """Distinct shingle hashes of each row of a block, sorted; each row's first one; a digest of each row's set."""

    shingles: np.ndarray
    first: np.ndarray
    digests: np.ndarray


def shingle_sets(block: Block, size: int) -> Sets:
    """Sets of ``size``-word shingles; a text with fewer words, but not none, has its whole sequence as the only one."""
    words = split(block, NOT_BLANK, lower=True)
    hashes, counts = slice_hashes(words.data, words.starts, words.ends), np.diff(words.first)
    at = within_rows(words.first, size)
    found, rows = [window_hashes(hashes, size)[at]], [np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        if len(short):
            found.append(window_hashes(hashes, n)[words.first[short]])
            rows.append(short)
    shingles, row = np.concatenate(found), np.concatenate(rows)
    order = np.lexsort((shingles, row))
    shingles, row = shingles[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (shingles[1:] != shingles[:-1])
    shingles, row = shingles[new], row[new]
    first = np.searchsorted(row, np.arange(len(counts) + 1))
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles), out=sums[1:])
    return Sets(shingles, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64))


def _summarise(size: int):
    def run(texts: pa.Array) -> dict[str, object]:
        sets = [shingle_sets(b, size) for b in blocks(texts)]
        return {"n_shingles": np.concatenate([np.diff(s.first) for s in sets]), "digest": np.concatenate([s.digests for s in sets])}

    return run


def _least_overlap(size, percent: int):
    """Shingles that a set of this size must share with any similar one: the size times the threshold, rounded up."""
    return -(-size * percent // 100)


def _send_shingles(size: int, count: int):
    """Send every distinct set's shingles to the receivers that their hashes name."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        waiting: list[tuple[np.ndarray, ...]] = []
        held = 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                sets = shingle_sets(block, size)
                sizes = np.diff(sets.first)
                rows = np.array([i for i, d in enumerate(sets.digests.tolist()) if sizes[i] and not (d in seen or seen.add(d))], np.int64)
                waiting.append((sets.shingles[ranges(sets.first[rows], sizes[rows])], sets.digests[rows], sizes[rows]))
                held += len(waiting[-1][0])
                if held > SENT_TOGETHER:
                    yield from _parcels(waiting, count)
                    waiting, held = [], 0
        yield from _parcels(waiting, count)

    return run


def _parcels(waiting: list[tuple[np.ndarray, ...]], count: int) -> Iterator[pa.RecordBatch]:
    if not waiting:
        return
    shingles, digests, sizes = (np.concatenate(x) for x in zip(*waiting, strict=True))
    receiver = (((shingles >> U64(40)) * U64(count)) >> U64(24)).astype(np.int32)
    order = np.argsort(receiver, kind="stable")
    receiver, row = receiver[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    starts = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (receiver[1:] != receiver[:-1])]) if len(row) else np.zeros(0, np.int64)
    codes = pa.array(shingles[order].astype(np.uint32))
    lists = pa.ListArray.from_arrays(pa.array(np.r_[starts, len(row)].astype(np.int32)), codes)
    table = pa.table({"digest": digests[row[starts]], "size": sizes[row[starts]].astype(np.int32), "codes": lists})
    yield from parcels.pack(table, receiver[starts])


def _find_shared(count: int):
    """Count the sets that hold each shingle; send the shingles of several sets back to where each set is assembled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        table = parcels.unpack(iter(batches))
        if table is None:
            return
        # Copies of a set sent the same shingles here, so one of them stands for all.
        digest, rows = np.unique(table["digest"].to_numpy(), return_index=True)
        lists = table["codes"].combine_chunks()
        offsets = lists.offsets.to_numpy().astype(np.int64)
        lengths = offsets[rows + 1] - offsets[rows]
        codes, row = lists.values.to_numpy()[ranges(offsets[rows], lengths)], np.repeat(np.arange(len(rows)), lengths)
        _, which, holders = np.unique(codes, return_inverse=True, return_counts=True)
        shared = holders[which] > 1
        codes, row, holders = codes[shared], row[shared], holders[which[shared]]
        receiver = ((mix(digest.view(np.uint64)) >> U64(40)) * U64(count) >> U64(24)).astype(np.int32)[row]
        order = np.lexsort((row, receiver))
        own = int(batches[0].column("receiver")[0].as_py())
        yield from parcels.pack(
            pa.table({
                "digest": digest[row[order]],
                "size": table["size"].to_numpy()[rows][row[order]],
                "code": (own << _CODE) + codes[order].astype(np.int64),
                "holders": holders[order].astype(np.int32),
            }),
            receiver[order],
        )

    return run


def _assemble(percent: int):
    """Per set, its shared shingles from rare to common, and how many of them lie in its prefix."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = parcels.unpack(batches)
        if table is None:
            return
        digest, size, code, holders = (table[c].to_numpy() for c in ("digest", "size", "code", "holders"))
        order = np.lexsort((code, holders, digest))
        digest, size, code = digest[order], size[order], code[order]
        starts = np.flatnonzero(np.r_[True, digest[1:] != digest[:-1]])
        shared, size = np.diff(np.r_[starts, len(digest)]), size[starts].astype(np.int64)
        # Shingles that no other set holds are the rarest and come first in the prefix, where they match nothing.
        prefix = size - _least_overlap(size, percent) + 1 - (size - shared)
        rows = np.flatnonzero(prefix > 0)
        values = code[ranges(starts[rows], shared[rows])]
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(shared[rows])].astype(np.int32)), pa.array(values))
        table = pa.table({"digest": digest[starts[rows]], "size": size[rows], "prefix": prefix[rows], "codes": lists})
        yield from table.to_batches(max_chunksize=2000)

    return run


def candidates(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Distinct shingle sets that can have a similar one: digest, size, prefix, codes (shared shingles, rare ones first)."""
    count = parcels.receivers(docs)
    sent = docs.select("text").mapInArrow(_send_shingles(size, count), parcels.SCHEMA)
    shared = parcels.deliver(sent, count).mapInArrow(_find_shared(count), parcels.SCHEMA)
    return parcels.deliver(shared, count).mapInArrow(_assemble(percent), "digest long, size long, prefix long, codes array<long>")


def _prefixes(sets: DataFrame, *names: str) -> DataFrame:
    """One row per shingle in a prefix: ``code``, ``size``, its ``place`` in the whole order, and the named columns."""
    each = sets.select("size", (F.col("size") - F.size("codes")).alias("skipped"), F.posexplode(F.slice("codes", F.lit(1), F.col("prefix").cast("int"))).alias("i", "code"), *names)
    return each.select("code", "size", (F.col("skipped") + F.col("i")).alias("place"), *names)


def _can_be_similar(a: str, b: str, percent: int) -> Column:
    """Whether two sets may overlap enough, given their sizes and where a common shingle stands in each order."""
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return (100 + percent) * left >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set digests whose Jaccard similarity reaches the threshold."""
    own = [sets.select(F.col("digest").alias(n), F.col("size").alias(f"size_{n}"), F.col("codes").alias(f"codes_{n}")) for n in "ab"]
    common = F.size(F.array_intersect("codes_a", "codes_b"))
    both = pairs.join(own[0], "a").join(own[1], "b")
    return both.filter(100 * common >= percent * (F.col("size_a") + F.col("size_b") - common)).select("a", "b")


def _grouped_links(sets: DataFrame, percent: int) -> DataFrame:
    """Verified links found through groups of sets with the same prefix and size.

    Groups that share a prefix shingle are paired with the least of them
    only, so a thousand similar sets give a thousand pairs, not half a
    million.  Then each member is verified against the first set of its own
    group and of the group paired with it.
    """
    name = F.xxhash64("size", F.slice("codes", F.lit(1), F.col("prefix").cast("int")))
    named = sets.select("digest", name.alias("name"))
    members = named.join(named.groupBy("name").agg(F.min("digest").alias("head")), "name").select("digest", "head")
    heads = _prefixes(sets.join(members.filter("digest = head").select("digest"), "digest"), "digest")
    own = F.struct("size", "place", "digest")
    least = heads.groupBy("code").agg(F.min(own).alias("y"))
    shared = heads.select("code", own.alias("x")).join(least, "code").filter(F.col("x.digest") != F.col("y.digest"))
    group_pairs = shared.filter(_can_be_similar("x", "y", percent)).select(F.col("x.digest").alias("head"), F.col("y.digest").alias("b")).distinct()
    expanded = members.join(group_pairs, "head").select(F.col("digest").alias("a"), "b")
    return _verified(expanded.union(members.filter("digest != head").toDF("a", "b")), sets, percent)


def _placed_prefixes(sets: DataFrame, found: DataFrame) -> DataFrame:
    """Prefix shingles with their set as the struct ``x``, and its ``component`` as far as it is known."""
    placed = sets.join(found.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    return _prefixes(placed, "digest", "component").select("code", "component", F.struct("size", "place", "digest").alias("x"))


def _remaining_pairs(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs that share a prefix shingle and may be similar, but are not yet connected.

    Per shingle, only sets outside its largest component are paired with the
    others, which covers every pair of two components.  Where that would make
    many pairs, the sets are paired by what is special about them.
    """
    sizes = rows.groupBy("code", "component").agg(F.count("*").alias("n"))
    split = sizes.groupBy("code").agg(F.max(F.struct("n", "component")).alias("top"), F.sum("n").alias("n"), F.count("*").alias("parts")).filter("parts > 1")
    open_rows = materialize(rows.join(split, "code").select("code", "component", "x", F.col("top.component").alias("top"), (F.col("n") <= FEW).alias("few")), "open-prefixes")
    compared = materialize(_compared(open_rows.filter("not few").select("top", "component", "x.digest").distinct(), sets, percent), "compared-sets")
    central = materialize(_verified(_central_pairs(compared), sets, percent), "central-pairs")
    near = central.select(F.col("a").alias("digest"), F.col("b").alias("centre"))
    centres = compared.select(F.col("digest").alias("centre"), "top").distinct()
    joined = near.join(centres, "centre").select("digest", "top", F.lit(True).alias("near")).distinct()
    compared = compared.join(joined, ["digest", "top"], "left").withColumn("component", F.when(F.col("near"), F.col("top")).otherwise(F.col("component")))
    pairs = _apart(open_rows.filter("few").drop("few"), ["code"], percent)
    return pairs.union(central).union(_special_pairs(compared, percent)).union(_plain_pairs(compared, percent)).distinct()


def _apart(rows: DataFrame, key: list[str], percent: int) -> DataFrame:
    """Pairs of sets ``x`` with the same key that may be similar, where one or both are outside the component ``top``."""
    others = rows.select(*key, F.col("component").alias("other"), F.col("x").alias("y"))
    once = (F.col("other") == F.col("top")) | (F.col("x.digest") < F.col("y.digest"))
    pairs = rows.filter("component != top").join(others, key).filter((F.col("component") != F.col("other")) & once & _can_be_similar("x", "y", percent))
    return pairs.select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b"))


def _compared(members: DataFrame, sets: DataFrame, percent: int, draws: int = 8) -> DataFrame:
    """Each set with the number of shingles it has in ``common`` with a few others of the same ``top``, and the ``rest``, rare ones first.

    Near copies of one text have nearly all of it in common, so the drawn
    sets together hold what is usual there, and the rest is what is special.
    """
    drawn = [F.min(F.struct(F.xxhash64(F.lit(i), "digest").alias("draw"), "digest")).digest for i in range(draws)]
    few = members.groupBy("top").agg(F.array_distinct(F.array(*drawn)).alias("drawn")).select("top", F.explode("drawn").alias("digest"))
    usual = few.join(sets, "digest").groupBy("top").agg(F.array_distinct(F.flatten(F.collect_list("codes"))).alias("usual"))
    rest = members.join(sets, "digest").join(usual, "top").withColumn("rest", F.array_except("codes", "usual"))
    return rest.select("top", "component", "digest", "size", (F.size("codes") - F.size("rest")).alias("common"), "rest")


def _central_pairs(compared: DataFrame) -> DataFrame:
    """Each set outside ``top`` with the set of ``top`` that has most of what is usual there."""
    centres = compared.filter("component = top").groupBy("top").agg(F.max_by("digest", F.struct("common", "digest")).alias("b"))
    return compared.filter("component != top").join(centres, "top").select(F.col("digest").alias("a"), "b").distinct()


def _special_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs that share something special.

    Two similar sets overlap in no more usual shingles than either of them
    has, so the rest of the overlap they need consists of special ones, and
    the rarest of these lies in a prefix of both.
    """
    length = F.size("rest") - F.greatest(F.lit(1), F.ceil(F.col("size") * percent / 100) - F.col("common")) + 1
    each = compared.filter(length > 0).select("*", F.posexplode(F.slice("rest", F.lit(1), length.cast("int"))).alias("i", "code"))
    place = F.col("size") - F.col("common") - F.size("rest") + F.col("i")
    return _apart(each.select("top", "code", "component", F.struct("size", place.alias("place"), "digest").alias("x")), ["top", "code"], percent)


def _plain_pairs(compared: DataFrame, percent: int) -> DataFrame:
    """Pairs that could be similar by usual shingles alone: each set outside ``top`` with those of the few sizes for which it has enough of them."""
    largest = F.floor(F.col("common") * (100 + percent) / percent) - F.col("size")
    least = F.ceil(F.col("size") * percent / 100)
    own = F.struct("size", "common", "digest")
    left = compared.filter((F.col("component") != F.col("top")) & (largest >= least)).select("top", "component", own.alias("x"), F.explode(F.sequence(least, largest)).alias("length"))
    right = compared.select("top", F.col("component").alias("other"), own.alias("y"), F.col("size").alias("length"))
    enough = (100 + percent) * F.least("x.common", "y.common") >= percent * (F.col("x.size") + F.col("y.size"))
    return left.join(right, ["top", "length"]).filter((F.col("component") != F.col("other")) & enough).select(F.col("x.digest").alias("a"), F.col("y.digest").alias("b"))


def _all_components(sets: DataFrame, percent: int) -> DataFrame:
    """Component of every set that has a similar one: through groups first, then through the pairs that remain."""
    links = materialize(_grouped_links(sets, percent), "similar-pairs")
    pairs = _remaining_pairs(_placed_prefixes(sets, connected(links)), sets, percent)
    return connected(links.union(materialize(_verified(pairs, sets, percent), "similar-pairs")))


def similar_groups(docs: DataFrame, size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Two documents are linked when the Jaccard similarity of their sets of
    ``size``-word shingles (A-Z lower-cased) is ``percent`` / 100 or more;
    component_id is the smallest id reachable by links.  Texts with fewer
    words are one shingle; null and wordless texts have none and stay alone.
    Rows that repeat an id or a text are each returned.  Other columns of
    ``docs`` are not read.

    Equal sets are treated as one.  Sets of which more than a quarter occurs
    nowhere else cannot have a partner and leave early; the others are joined
    by their prefixes, linked through groups first, and then every pair that
    is still unconnected is checked, however many there are.
    """
    own = materialize(judge_texts(docs, lambda: _summarise(size), "n_shingles long, digest long", ["doc_id"]).select("row.doc_id", "result.*"), "set-digests")
    sets = materialize(candidates(docs, size, percent), "sets")
    found = materialize(_all_components(sets, percent), "components")
    firsts = own.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    placed = firsts.join(found.withColumnRenamed("node", "digest"), "digest", "left").withColumn("component", F.coalesce("component", "digest"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    by_set = placed.join(least, "component").select("digest", "component_id")
    alone = own.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return own.join(by_set, "digest").filter("n_shingles > 0").select("doc_id", "n_shingles", "component_id").union(alone)
