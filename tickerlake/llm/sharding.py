"""Sharding by rendezvous hashing over weighted shards.

Every shard draws a score for a record from the record's key, and the highest
score wins. A record moves only if a new shard outbids its present one, or if
its shard is taken away, so a change in the number of shards moves no more
records than it must.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.stored import stored
from tickerlake.operators.joins import broadcast_if_within


def shard_of(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard of each ``key``, with shares in proportion to ``weights``.

    It depends on the key, the shards and their weights alone. Null keys all
    share one shard. Equal scores go to the smaller shard.
    """
    if not weights or min(weights.values()) <= 0:
        raise ValueError("every shard needs a weight above 0")
    shards = F.array(*(F.struct(F.lit(s).alias("shard"), F.lit(float(w)).alias("weight")) for s, w in sorted(weights.items())))

    def score(shard: Column) -> Column:
        # Evenly between 0 and 1, never at an end; weight / -log turns the
        # highest of such draws into one that is won in proportion to weight.
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + 0.5) / float(1 << 53)
        return F.struct(-shard["weight"] / F.log(draw), -shard["shard"])

    return -F.array_max(F.transform(shards, score))["col2"]


def with_slots(placed: DataFrame, shard: str = "shard") -> DataFrame:
    """``placed`` with ``slot``: the row's number in its shard, from 0 without gaps.

    Rows are numbered within their shard's part of each input partition, and
    these runs are laid end to end, so neither a large shard nor a key with
    very many rows is ever in one task. Rows keep the order in which they are
    read. Repeated rows get a slot each, a null shard is numbered like the
    others, and an existing column ``slot`` is replaced.
    """
    kept = [c for c in placed.columns if c != "slot"]
    rows = placed.select(F.struct(*kept).alias("kept"), F.col(shard).alias("shard"))
    rows = rows.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place"))
    rows = stored(rows, "sharding")
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = counts.select(
        F.col("shard").alias("run_shard"),
        F.col("part").alias("run_part"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("run_start"),
    )
    in_run = Window.partitionBy("shard", "part").orderBy("place")
    numbered = rows.withColumn("in_run", F.row_number().over(in_run) - 1)
    same_run = numbered.shard.eqNullSafe(F.col("run_shard")) & (numbered.part == F.col("run_part"))
    found = numbered.join(broadcast_if_within(runs), same_run)
    return found.select("kept.*", (F.col("run_start") + F.col("in_run")).alias("slot"))


def write_shards(docs: DataFrame, path: str, weights: Mapping[int, float], key: str = "doc_id") -> None:
    """Write the rows of ``docs`` below ``path``, in a folder ``shard=N`` for
    each shard. Tasks write the rows they hold, so nothing is shuffled."""
    docs.withColumn("shard", shard_of(F.col(key), weights)).write.partitionBy("shard").parquet(path)
