"""Rendezvous sharding against a plain loop, its shares, and what moves."""

import math
from collections import Counter

import xxhash

from pyspark.sql import functions as F

from tickerlake.llm.sharding import shard_of, with_slots, write_shards


def plain_shard(key, weights):
    def score(shard, weight):
        seed = 42 if key is None else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        drawn = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed)
        return -weight / math.log(((drawn >> 11) + 0.5) / 2**53)

    return max(weights, key=lambda s: (score(s, weights[s]), -s))


def test_highest_score_wins(spark):
    weights = {0: 1.0, 3: 2.5, 7: 0.5}
    keys = [None, 0, -1, 2**63 - 1, *range(1000, 1500)]
    rows = spark.createDataFrame([(k,) for k in keys], "key long").select("key", shard_of(F.col("key"), weights).alias("s")).collect()
    assert {r.key: r.s for r in rows} == {k: plain_shard(k, weights) for k in keys}


def test_shares_follow_weights_and_growth_moves_little(spark):
    four = {0: 1.0, 1: 1.0, 2: 2.0, 3: 4.0}
    rows = spark.range(40_000).select(
        shard_of(F.col("id"), four).alias("old"), shard_of(F.col("id"), four | {4: 2.0}).alias("grown")
    )
    moves = Counter(tuple(r) for r in rows.collect())
    for shard, weight in four.items():
        assert abs(sum(n for (old, _), n in moves.items() if old == shard) / 40_000 - weight / 8) < 0.01
    assert all(old == grown or grown == 4 for old, grown in moves)
    assert abs(sum(n for (_, grown), n in moves.items() if grown == 4) / 40_000 - 0.2) < 0.01


def test_slots_have_no_gaps(spark):
    # Most rows repeat one key; "slot", "part" and "place" clash on purpose.
    rows = [(7, "a", 1)] * 300 + [(i, "b", 2) for i in range(200)] + [(None, None, None)] * 3
    docs = spark.createDataFrame(rows, "doc_id long, place string, slot int").repartition(7).withColumn("part", F.lit(1))
    placed = docs.withColumn("shard", shard_of(F.col("doc_id"), {0: 1.0, 1: 1.0, 2: 1.0}))
    found = with_slots(placed)
    assert sorted(found.columns) == ["doc_id", "part", "place", "shard", "slot"]
    found = found.collect()
    assert Counter((r.doc_id, r.place) for r in found) == Counter(r[:2] for r in rows)
    for shard in range(3):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert with_slots(placed.limit(0)).count() == 0


def test_written_shards_hold_every_row(spark, scratch):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(100)] + [(None, None)], "doc_id long, text string")
    weights = {0: 1.0, 1: 1.0}
    write_shards(docs, f"{scratch}/shards", weights)
    back = spark.read.parquet(f"{scratch}/shards").collect()
    assert sorted((r.doc_id, r.text) for r in back if r.text) == sorted((i, f"text {i}") for i in range(100))
    assert len(back) == 101 and all(r.shard == plain_shard(r.doc_id, weights) for r in back)
