"""Sharding by histogram sort: sizes, copies, hot texts and odd rows."""

from __future__ import annotations

import zlib
from collections import defaultdict

from songstar.llm.sharding import shard_documents


def by_shard(rows):
    shards = defaultdict(list)
    for r in rows:
        shards[r["shard"]].append(r)
    for own in shards.values():
        assert sorted(r["slot"] for r in own) == list(range(len(own)))
    return shards


def test_shards_are_equal_in_bytes_and_keep_copies_together(spark):
    texts = {i: "é" * (i * 7919 % 300) if i % 3 else f"copy {i % 60}" for i in range(20_000)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id bigint, text string, slot string")
    rows = shard_documents(docs, 8).collect()
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in rows} == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in texts.items()}
    shards = by_shard(rows)
    total = [sum(r["size"] for r in own) for own in shards.values()]
    assert len(total) == 8 and max(total) < 1.03 * sum(total) / 8 and min(total) > 0.97 * sum(total) / 8
    # Only a group that a boundary has to cut lies in two shards.
    homes = defaultdict(set)
    for r in rows:
        homes[r["text"]].add(r["shard"])
    assert sum(len(h) > 1 for h in homes.values()) <= 7 and max(map(len, homes.values())) <= 2


def test_a_text_that_fills_half_of_the_table_is_spread(spark):
    docs = spark.range(9000).selectExpr("id AS doc_id", "IF(id % 2 = 0, 'the same text', concat('text no ', id)) AS text")
    total = [sum(r["size"] for r in own) for own in by_shard(shard_documents(docs, 16).collect()).values()]
    assert len(total) == 16 and max(total) < 1.03 * min(total)


def test_odd_rows(spark):
    schema = "doc_id bigint, text string"
    assert shard_documents(spark.createDataFrame([], schema)).collect() == []
    odd = [(1, None), (1, None), (None, ""), (None, "a"), (2, "word " * 200_000), (3, "b")]
    rows = shard_documents(spark.createDataFrame(odd, schema), 4).collect()
    by_shard(rows)
    assert sorted(r["size"] for r in rows) == [1, 1, 1, 2, 2, 1_000_001]
