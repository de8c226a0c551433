"""Prepare a training corpus: drop poor texts, near copies and benchmark text, then mix the sources and shard.

Each stage takes (session, documents, data folder) and returns the documents
for the next one; the last returns each document with its shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll import tables
from tillroll.llm import decontamination, jaccard, mixing, quality, sharding
from tillroll.storage import materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model, learned from the folder's labels, does not reject."""
    labels = tables.read(spark, root, "labels").filter(~quality.held_out())
    weights = quality.train(tables.read(spark, root, "documents"), labels)
    return quality.score_quality(docs, weights).filter("result.score >= 0.5").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; rows without an id stay."""
    dropped = jaccard.similar_groups(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with less than a twentieth of their words inside benchmark items."""
    judged = decontamination.judge_contamination(docs, tables.read(spark, root, "benchmark"))
    return judged.filter(~decontamination.is_contaminated()).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents as often as the mix reads them; smaller sources are read up to twice to reach their weight.

    Only how often each one is read matters here: the next stage decides the order.
    """
    return mixing.mix(docs, mixing.even_weights(docs, block_rows=mixing.BLOCK_ROWS)).select("row.*")


def put_into_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document with its shard (0 to 7) and its slot there, in random order."""
    return sharding.shard(docs).select("row.*", "shard", "slot")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("mixing sources to target weights", mix_sources),
    ("sharding", put_into_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the folder's documents, each written as Parquet to the shared folder before the next reads it."""
    docs = tables.read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
