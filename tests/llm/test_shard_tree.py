"""Shares, movement and numbering of the shard tree."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from arena_analytics.llm.shard_tree import assign_shards, choose, document_shards, grow, plan


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(60_000).select(
        choose(F.col("id"), plan(24)).alias("a"), choose(F.col("id"), grow(plan(24), 24)).alias("b"),
        choose(F.col("id"), grow(grow(plan(24), 24), 25)).alias("c")).collect()
    assert all(r.b in (r.a, 24) and r.c in (r.b, 25) for r in rows)
    for n, column in ((24, "a"), (25, "b"), (26, "c")):
        shares = Counter(r[column] for r in rows)
        assert len(shares) == n
        assert all(abs(k * n / 60_000 - 1) < 0.1 for k in shares.values())


def test_movement_stays_in_subtrees_whose_weight_changed(spark):
    heavier = plan(24, weights={5: 3.0})  # shard 5 stands in rack 1 of region 0
    rows = spark.range(20_000).select(choose(F.col("id"), plan(24)).alias("a"),
                                      choose(F.col("id"), heavier).alias("b")).collect()
    for r in rows:
        if r.a != r.b and r.a // 4 == r.b // 4:
            assert r.b == 5
        if r.a != r.b:
            assert r.b // 12 == 0
    assert abs(Counter(r.b for r in rows)[5] / 20_000 - 3 / 26) < 0.01


def test_odd_rows(spark):
    rows = [(i % 7, "é" * (i % 3)) for i in range(200)] + [(None, None)] * 30 + [(3, None)] * 40
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows],
                                 "doc_id long, text string, shard int, row int")
    found = assign_shards(docs, plan(24), grow(plan(24), 24), block_rows=16).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in found) == Counter(
        (i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    slots = Counter(r.shard for r in found)
    assert sorted((r.shard, r.slot) for r in found) == sorted(
        (s, k) for s, n in slots.items() for k in range(n))
    assert len({(r.doc_id, r.shard, r.grown_shard) for r in found}) == 8


def test_documents(spark, test_data_dir):
    found = document_shards(spark, f"{test_data_dir}/sf0.001")
    assert found.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    assert found.count() == 200


def test_empty(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert assign_shards(docs, plan(2), grow(plan(2), 2)).collect() == []
