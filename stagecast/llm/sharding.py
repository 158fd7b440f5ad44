"""Weighted rendezvous hashing of record keys to shards, with gapless slots in each shard.

Every shard draws a score for a key from a hash of both, and the highest score
owns the key.  A new shard can only win keys for itself, so growing from n to
n + 1 equal shards moves about one record in n + 1 and none between old shards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagecast.llm.shared import stored


def _bid(key: Column, shard: int, weight: float) -> Column:
    """A shard's bid for a key: -weight / ln(u), with u a hash of key and shard inside (0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12)
    unit = (bits + F.lit(0.5)) / F.lit(float(2**52))
    return F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("bid"), F.lit(shard).alias("shard"))


def rendezvous(key: Column, weights: Mapping[int, float]) -> Column:
    """The shard that owns ``key``; a shard's share of the keys is its share of the weights.

    Equal keys share a shard; null keys are one key.  Shards of weight 0 own nothing.
    """
    bids = [_bid(key, shard, weight) for shard, weight in weights.items() if weight > 0]
    if not bids:
        raise ValueError("no shard has a positive weight")
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(records: DataFrame, key: str, weights: Mapping[int, float], grown: Mapping[int, float] | None = None) -> DataFrame:
    """``records`` with ``shard``, ``slot`` and, when ``grown`` weights are given, ``grown_shard``.

    ``slot`` numbers a shard's records from 0 without gaps.  Records are
    numbered within the input partition they were read from and each partition
    starts where the one before it ended, so no task sorts a whole shard and a
    key that owns a third of the rows is numbered in parallel.  Input columns
    with these three names are replaced.  An empty input gives an empty result.
    """
    target = rendezvous(F.col(key), weights)
    columns = [c for c in records.columns if c.lower() not in ("shard", "slot", "grown_shard")]
    moved = [rendezvous(F.col(key), grown).alias("grown_shard")] if grown else []
    placed = stored(
        records.select(
            F.struct(*columns).alias("record"), target.alias("shard"), *moved, F.spark_partition_id().alias("run")
        ),
        "shards",
    )
    runs = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    in_run = Window.partitionBy("shard", "run").orderBy(f"record.{key}")
    numbered = placed.withColumn("place", F.row_number().over(in_run)).join(starts, ["shard", "run"])
    slot = (F.col("start") + F.col("place") - 1).cast("long").alias("slot")
    return numbered.select("record.*", "shard", slot, *(["grown_shard"] if grown else []))
