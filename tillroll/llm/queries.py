"""The corpus jobs over the tables of a data folder, each a function ``(spark, folder)``."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import tables
from tillroll.llm import centroids, codes, decontamination, exact, jaccard, mixing, quality, repeats, sharding, suffixes, tokens, urls
from tillroll.storage import materialize


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The reading order of all documents that gives smaller sources more weight: one row each time one is read."""
    docs = tables.read(spark, root, "documents").select("doc_id", "source")
    return mixing.mix(docs, mixing.even_weights(docs, block_rows=mixing.BLOCK_ROWS)).select("row.doc_id", "row.source", "slot", "pass", "block")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return tokens.count_tokens(tables.read(spark, root, "documents"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with equal text, and the one of each that stays."""
    return exact.mark_duplicates(tables.read(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score per document, learned from the labels outside the held-out third."""
    docs, labels = tables.read(spark, root, "documents"), tables.read(spark, root, "labels")
    weights = quality.train(docs, labels.filter(~quality.held_out()))
    score = F.col("result.score")
    scored = quality.score_quality(docs, weights, ["doc_id"])
    return scored.select("row.doc_id", quality.held_out("row.doc_id").alias("held_out"), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def random_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of documents in random order, with row counts that differ by one at most."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return sharding.shard(tables.read(spark, root, "documents")).select(
        "row.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is accepted, by rule or by character models."""
    return urls.judge_urls(tables.read(spark, root, "pages"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document stands in benchmark items, and whether it counts as contaminated."""
    docs, benchmark = tables.read(spark, root, "documents"), tables.read(spark, root, "benchmark")
    return decontamination.judge_contamination(docs, benchmark, ["doc_id"]).select(
        "row.doc_id",
        "result.n_words",
        "result.n_hit",
        F.size("result.items").cast("long").alias("n_items"),
        "result.items_sha256",
        decontamination.is_contaminated().alias("contaminated"),
    )


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies: documents connected by shingle sets that are three quarters alike."""
    return jaccard.similar_groups(tables.read(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the passages of 20 words that stand earlier in the corpus."""
    return repeats.remove_repeated_passages(tables.read(spark, root, "documents")).drop("kept")


def known_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the strings of 50 bytes that documents before it have."""
    return suffixes.remove_known_strings(tables.read(spark, root, "documents")).drop("kept")


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, its distance to the centroid, and how tight the clusters are."""
    placed = centroids.cluster_vectors(tables.read(spark, root, "embeddings"))
    return placed.select("row.vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_codes(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as four bytes in hex digits, with the squared error of that code and the errors' sum per label."""
    found = codes.compress_vectors(tables.read(spark, root, "embeddings").select("vec_id", "embedding", "label"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    coded = materialize(found.codes.select("row.vec_id", "row.label", code.alias("code"), "error"), "vector-codes")
    # Written, so that Spark knows its size and sends it to every task only while it is small.
    errors = materialize(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, found.codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(errors, F.col("label").eqNullSafe(F.col("of")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
