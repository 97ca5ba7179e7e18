"""Connected components of a large edge list, found with joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.session import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (a long, b long) with the smallest node it can reach.

    Returns (node, component), one row per node that has an edge. Self-loops and repeated
    edges are allowed; an empty edge list gives an empty result.

    Alternates two steps until nothing changes: every node hands its larger neighbours to
    its smallest neighbour, then its smaller ones. Each component shrinks to a star around
    its smallest node in a number of steps that grows with the logarithm of its size.
    Minima are pre-aggregated before each shuffle and joined back, so a node with very many
    neighbours is no task's burden. Each step is saved, which also keeps the
    plan short.
    """
    pairs = edges.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    pairs = saved(pairs.distinct())
    seen = _signature(pairs)
    while True:
        pairs = saved(_small_star(_large_star(pairs)))
        now = _signature(pairs)
        if now == seen:
            break
        seen = now
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _signature(pairs: DataFrame) -> tuple:
    mixed = F.xxhash64("a", "b")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 20))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return (
        both.join(lowest, "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _small_star(pairs: DataFrame) -> DataFrame:
    lowest = pairs.groupBy("a").agg(F.min("b").alias("low"))
    moved = pairs.join(lowest, "a").where(F.col("b") > F.col("low")).select(
        F.col("b").alias("a"), F.col("low").alias("b")
    )
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()
