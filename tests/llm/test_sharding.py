from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.cases import frame, made_up
from tillroll.llm.sharding import shard, write_shards


def placed(docs, **options):
    return [(r.row.doc_id, r.row.text, r.shard, r.slot) for r in shard(docs, **options).collect()]


@pytest.mark.parametrize("bucket_bytes", [500, 1 << 25])
def test_shards_hold_every_row_once_in_gapless_slots(spark, bucket_bytes):
    docs = made_up()
    found = placed(frame(spark, docs), bucket_bytes=bucket_bytes)
    assert Counter((i, t) for i, t, _, _ in found) == Counter(docs)
    slots = defaultdict(list)
    for _, _, number, slot in found:
        slots[number].append(slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_partitioning_does_not_change_the_order(spark):
    docs = made_up(3)
    assert set(placed(frame(spark, docs, 3), bucket_bytes=3000)) == set(placed(frame(spark, docs, 7), bucket_bytes=3000))
    assert set(placed(frame(spark, docs), seed=1)) != set(placed(frame(spark, docs), seed=2))


def test_few_repeated_and_no_rows(spark):
    assert sorted(s for _, _, s, _ in placed(frame(spark, [(1, "a")] * 3 + [(None, None)]))) == [0, 2, 4, 6]
    assert placed(frame(spark, [(1, "a")]).limit(0)) == []


def test_written_shards_read_back(spark, tmp_path):
    docs = made_up(4)
    write_shards(frame(spark, docs).select("doc_id", "text"), str(tmp_path / "shards"), shards=3)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert Counter((r.doc_id, r.text) for r in back.collect()) == Counter(docs)
    assert {r.shard for r in back.collect()} == {0, 1, 2}
