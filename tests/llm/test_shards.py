"""Sharding: near-equal sizes, whole groups, gapless slots."""

import random

import pytest

from inningscast.llm.shards import Room, deal_documents, pack, pack_evenly

SCHEMA = "doc_id long, text string, shard string, _item int"  # the last two clash with names used inside


def dealt(spark, texts, **how):
    docs = spark.createDataFrame([(None if i % 5 == 4 else i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    rows = deal_documents(docs.repartition(7), keep=("doc_id", "text"), **how).collect()
    assert len(rows) == len(texts) and sorted(r.text or "" for r in rows) == sorted(t or "" for t in texts)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.size == len((r.text or "").encode()) + 8 for r in rows)
    return rows


def test_items_enter_the_tightest_shard_with_room():
    rng = random.Random(1)
    for width in (2, 3, 256):
        room, plain = Room(width), []
        for shard in range(400):
            left, size = rng.randrange(50), rng.randrange(60)
            room.add(left, shard)
            plain.append((left, shard))
            fits = [e for e in plain if e[0] >= size]
            assert room.take(size) == (min(fits) if fits else None)
            if fits:
                plain.remove(min(fits))
    assert pack([6, 5, 4, 3, 2], 10) == [0, 1, 0, 1, 1]
    assert pack([6, 5, 4], 10, most=1) is None and pack([12, 3], 10) == [0, 1]


def test_even_packing_is_close_to_the_best():
    rng = random.Random(2)
    sizes = sorted((rng.randrange(1, 1000) for _ in range(3000)), reverse=True)
    shards = pack_evenly(sizes, 24)
    load = [sum(s for s, at in zip(sizes, shards) if at == i) for i in range(24)]
    assert max(load) - min(load) < 0.005 * sum(sizes) / 24
    assert sorted(pack_evenly([9, 1, 1], 5)) == [0, 1, 1] and pack_evenly([], 3) == []


def test_equal_texts_stay_together_and_shards_are_equal(spark, prose):
    texts = [prose(i % 900, 5 + i % 41) for i in range(1200)] + [None, "", "", "é" * 40]
    rows = dealt(spark, texts, shards=6)
    load = [sum(r.size for r in rows if r.shard == i) for i in range(6)]
    assert max(load) - min(load) < 0.01 * max(load)
    assert len({(r.text or "", r.shard) for r in rows}) == len({r.text or "" for r in rows})


def test_a_group_larger_than_a_shard_is_cut_into_few_pieces(spark, prose):
    copy = prose(1, 50)
    rows = dealt(spark, [copy] * 400 + [prose(i, 50) for i in range(2, 802)], shards=12)
    load = [sum(r.size for r in rows if r.shard == i) for i in range(12)]
    assert max(load) - min(load) < 0.05 * max(load)
    assert len({r.shard for r in rows if r.text == copy}) <= 6


def test_fixed_capacity(spark, prose):
    texts = [prose(i, 20) for i in range(300)] + [prose(999, 900)]
    rows = dealt(spark, texts, capacity=3000)
    load = {}
    for r in rows:
        load[r.shard] = load.get(r.shard, 0) + r.size
    total = sum(load.values()) - max(load.values())
    assert sorted(load.values())[-2] <= 3000 < max(load.values()) and len(load) - 1 <= -(-total // 3000) + 1
    with pytest.raises(ValueError):
        dealt(spark, texts)


def test_empty_and_tiny_tables(spark):
    assert dealt(spark, [], shards=3) == []
    assert len({r.shard for r in dealt(spark, ["a", "bb"], shards=5)}) == 2
