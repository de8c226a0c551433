from __future__ import annotations

import zlib

import numpy as np

from tests.llm.cases import frame, made_up
from tillroll.llm.quality import BITS, held_out, score_quality, train


def test_held_out_documents_are_told_apart(spark, sf001):
    """Trained on two thirds of the labels, the model is right on the rest."""
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    weights = train(docs, labels.filter(~held_out()))
    scores = {r.doc_id: r.score for r in score_quality(docs, weights).select("row.doc_id", "result.score").collect()}
    judged = [(scores[r.doc_id] >= 0.5, r.quality == 1) for r in labels.filter(held_out()).collect() if r.doc_id in scores]
    assert len(judged) > 50
    assert np.mean([a == b for a, b in judged]) > 0.95


def test_held_out_rule(spark):
    found = {r.id: r.out for r in spark.range(50).select("id", held_out("id").alias("out")).collect()}
    assert found == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in range(50)}


def test_scores_do_not_depend_on_neighbours(spark):
    """Each text scores the same alone and in any batch; texts without words get one common score."""
    docs = made_up()
    weights = np.random.default_rng(1).normal(size=(1 << BITS) + 1).astype(np.float32)
    together = {r.i: r.s for r in score_quality(frame(spark, docs, 1), weights).selectExpr("row.doc_id i", "result.score s").collect()}
    apart = {r.i: r.s for r in score_quality(frame(spark, docs, 40), weights).selectExpr("row.doc_id i", "result.score s").collect()}
    assert together.keys() == {i for i, _ in docs}
    assert all(abs(together[i] - apart[i]) < 1e-6 for i in together)
    assert len({round(together[i], 9) for i, t in docs if not (t or "").strip(" \t\n")}) == 1


def test_no_labels_and_no_documents(spark):
    docs = frame(spark, made_up())
    none = spark.createDataFrame([], "doc_id long, quality int")
    scores = score_quality(docs, train(docs, none)).select("result.score").distinct().collect()
    assert [r.score for r in scores] == [0.5]
    assert score_quality(docs.limit(0), train(docs.limit(0), none)).count() == 0
