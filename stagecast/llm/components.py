"""Connected components of a large link table, by repeated contraction."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagecast.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; nodes share a root exactly when a path joins them.

    Each step gives a node the least node within two links of it, in an order
    drawn anew for the step, and then links those nodes instead.  The links
    shrink by a constant factor a step, whatever the shape of the component.
    Only minima are gathered for a node, so one with very many links costs its
    task no more memory than any other.  ``a`` and ``b`` are longs, never null.
    """
    draw = random.Random(42)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    links = stored(both.where("a != b").distinct(), "links")
    roots = None
    while not links.isEmpty():
        mask = F.lit(draw.getrandbits(63))  # the order of this step: by value XOR mask
        near = links.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("least"))
        near = near.select("a", F.least("least", F.col("a").bitwiseXOR(mask)).alias("least"))
        far = links.join(near.withColumnRenamed("a", "b"), "b").groupBy("a").agg(F.min("least").alias("least"))
        step = stored(far.select(F.col("a").alias("node"), F.col("least").bitwiseXOR(mask).alias("root")), "step")
        ends = step.select(F.col("node").alias("a"), F.col("root").alias("new_a"))
        other = step.select(F.col("node").alias("b"), F.col("root").alias("new_b"))
        moved = links.join(ends, "a").join(other, "b").where("new_a != new_b")
        links = stored(moved.select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
        if roots is None:
            roots = step
        else:
            later = step.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = roots.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if roots is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
