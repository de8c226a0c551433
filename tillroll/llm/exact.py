"""Groups of texts that are equal but for white space, found by merging digests up a tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def normal_text(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def digest_runs(docs: DataFrame, width: int) -> DataFrame:
    """One row per digest and run: its smallest id and its number of rows.

    Documents are dealt by a hash of their id over ``width`` runs, so a
    digest that a third of all rows share starts out in many runs, and each
    task sums up its own rows before anything is shuffled.
    """
    text = normal_text(F.col("text"))
    return _merge(
        docs.select(
            F.unhex(F.sha2(text, 256)).alias("digest"),
            F.octet_length(text).alias("size"),
            F.pmod(F.xxhash64("doc_id"), F.lit(width)).alias("run"),
            F.col("doc_id").alias("keep_id"),
            F.lit(1).cast("long").alias("members"),
        )
    )


def _merge(runs: DataFrame) -> DataFrame:
    """Merge equal digests of a run.  The byte length must agree as well, which verifies the digest at every level."""
    return runs.groupBy("digest", "size", "run").agg(F.min("keep_id").alias("keep_id"), F.sum("members").alias("members"))


def merged_groups(docs: DataFrame, fan_in: int = 16, levels: int = 2) -> DataFrame:
    """One row per distinct normalised text: ``digest``, ``size``, smallest id ``keep_id``, number of rows ``members``.

    At each level ``fan_in`` neighbouring runs are merged into one, until a
    single run is left.  No task ever receives more than ``fan_in`` rows of
    one digest, whatever the size of its group.
    """
    runs = digest_runs(docs, fan_in**levels)
    for _ in range(levels):
        runs = _merge(runs.withColumn("run", F.floor(F.col("run") / fan_in)))
    return runs.drop("run")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts that are equal after replacing runs of white space by one space
    form a group; the row with the smallest ``doc_id`` stays.  Null and empty
    texts are one group.  Rows that repeat the id that stays are all marked
    as kept; a null id is only kept in a group without any other.  Other
    columns of ``docs`` are not read.
    """
    text = normal_text(F.col("text"))
    own = docs.select("doc_id", F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("size"))
    return own.join(merged_groups(docs), ["digest", "size"]).select(
        "doc_id",
        "keep_id",
        F.col("members").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
