from __future__ import annotations

from collections import Counter

import pytest

from tillroll.llm.mixing import even_weights, mix


def documents(spark, sizes):
    rows = [(n, source, "s") for n, source in enumerate(s for s, size in sizes.items() for _ in range(size))]
    return spark.createDataFrame(rows, "doc_id long, source string, slot string").repartition(6)


@pytest.mark.parametrize(
    ("sizes", "weights"),
    [({"a": 600, "b": 200, None: 90, "": 10}, {"a": 1.0, "b": 1.0, None: 2.0, "": 0.01}), ({"a": 50, "b": 51}, {"a": 1.0, "b": 3.0}), ({"a": 7}, {"a": 0.2})],
)
def test_every_prefix_is_less_than_a_block_off(spark, sizes, weights):
    docs = documents(spark, sizes)
    target = spark.createDataFrame(list(weights.items()), "source string, weight double")
    rows = mix(docs, target, block_rows=5).select("row.source", "row.doc_id", "slot", "pass", "block").collect()
    owner = {}
    for r in rows:
        assert owner.setdefault(r.slot, r.source) == r.source
    assert sorted(owner) == list(range(len(owner)))
    seen = Counter()
    for slot in range(len(owner)):
        seen[owner[slot]] += 1
        for s, weight in weights.items():
            assert abs(seen[s] - (slot + 1) * weight / sum(weights.values())) < 1
    assert {r.doc_id for r in rows} == set(range(sum(sizes.values())))
    assert len({(r.doc_id, r["pass"]) for r in rows}) == len(rows)
    assert max(Counter((r.slot) for r in rows).values()) <= 5


def test_long_mix_keeps_exact_weights_and_passes(spark):
    sizes = {"a": 9000, "b": 4000, "c": 3, "d": 1}
    docs = documents(spark, sizes)
    weights = {r.source: r.weight for r in even_weights(docs, block_rows=2).collect()}
    rows = mix(docs, even_weights(docs, block_rows=2), block_rows=2).select("row.source", "row.doc_id", "slot", "pass").collect()
    owner = {r.slot: r.source for r in rows}
    assert sorted(owner) == list(range(len(owner))) and len(owner) > 5000
    seen = Counter()
    for slot in range(len(owner)):
        seen[owner[slot]] += 1
        assert all(abs(seen[s] - (slot + 1) * w / sum(weights.values())) < 1 for s, w in weights.items())
    assert {r.doc_id for r in rows} == set(range(sum(sizes.values())))
    assert max(r["pass"] for r in rows) == 1
    assert {r["pass"] for r in rows if r.source == "a"} == {0}


def test_even_weights_favour_small_sources(spark):
    found = {r.source: r.weight for r in even_weights(documents(spark, {"a": 1000, "b": 500, "c": 1})).collect()}
    assert found["a"] == pytest.approx(1000)
    assert found["b"] == pytest.approx(500 * 2**0.3)
    assert found["c"] == pytest.approx(2)


def test_missing_weight_fails_by_name(spark):
    target = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    with pytest.raises(Exception, match="no positive weight for source b"):
        mix(documents(spark, {"a": 3, "b": 3}), target).collect()


def test_no_rows_and_repeated_ids(spark):
    docs = documents(spark, {"a": 20})
    assert mix(docs.limit(0), even_weights(docs)).count() == 0
    twice = docs.union(docs)
    assert mix(twice, even_weights(twice), block_rows=3).count() == 40
