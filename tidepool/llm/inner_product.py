"""Exact search for the largest integer inner products with ball trees.

The vectors are dealt out to shards and each shard builds a ball tree. A query descends
the trees by the largest inner product that a ball can hold and skips every ball that
cannot reach its k-th best score so far. It searches the shard that holds its own row first
and takes the k-th score found there along to all other shards.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.vectors import (
    best_per_query, clean_vectors, ids_and_matrix, shard_count, shard_of,
)
from tidepool.session import saved

LEAF = 512
LONG = np.iinfo(np.int64)
#: Below this, sums of products of whole numbers are exact in double precision.
EXACT = 2.0**53
FOUND = "query_id long, vec_id long, score long"


@dataclass
class BallTree:
    """Points in tree order, and nodes in arrays: node i covers points[start[i]:end[i]]; its
    children are left[i] and left[i] + 1, or none if left[i] is 0. peak is the largest
    absolute component."""

    ids: np.ndarray
    points: np.ndarray
    peak: float
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    radius: np.ndarray


def build_tree(ids: np.ndarray, points: np.ndarray, leaf: int = LEAF) -> BallTree:
    """Split along the widest coordinate at the median until `leaf` points are left."""
    order = np.arange(len(points))
    spans, left, centre, radius = [(0, len(points))], [], [], []
    for lo, hi in spans:  # grows while it is read
        own = points[order[lo:hi]]
        middle = own.mean(axis=0)
        centre.append(middle)
        radius.append(np.sqrt(((own - middle) ** 2).sum(axis=1).max()))
        axis = np.argmax(np.ptp(own, axis=0))
        if hi - lo <= leaf or own[:, axis].min() == own[:, axis].max():
            left.append(0)
            continue
        half = (hi - lo) // 2
        order[lo:hi] = order[lo:hi][np.argpartition(own[:, axis], half)]
        left.append(len(spans))
        spans += [(lo, lo + half), (lo + half, hi)]
    start, end = np.array(spans).T
    nodes = (start, end, np.array(left), np.array(centre), np.array(radius))
    return BallTree(ids[order], points[order], np.abs(points).max(), *nodes)


def _products(points: np.ndarray, query: np.ndarray, exact: bool) -> np.ndarray:
    if exact:
        return (points @ query).astype(np.int64)
    whole = [int(x) for x in query]
    sums = (sum(int(a) * b for a, b in zip(p, whole)) for p in points)
    return np.array([min(max(s, LONG.min), LONG.max) for s in sums], np.int64)


def search_tree(
    tree: BallTree, query_id: int, query: np.ndarray, k: int, floor: int = LONG.min
) -> list[tuple[int, int]]:
    """The up to `k` best (score, -id) of all points but `query_id` that score `floor` or more."""
    length = np.sqrt(query @ query)
    largest = tree.peak * np.abs(query).max() * len(query)
    bounds = tree.centre @ query + length * tree.radius
    bounds += 1e-9 * (np.abs(bounds) + length * (tree.radius + 1) + largest)
    best: list[tuple[int, int]] = []
    open_nodes = [(-bounds[0], 0)]
    while open_nodes:
        bound, node = heapq.heappop(open_nodes)
        kth = max(floor, best[0][0]) if len(best) == k else floor
        if -bound < kth:
            break
        if child := tree.left[node]:
            for x in (child, child + 1):
                if bounds[x] >= kth:
                    heapq.heappush(open_nodes, (-bounds[x], x))
            continue
        own = slice(tree.start[node], tree.end[node])
        ids, scores = tree.ids[own], _products(tree.points[own], query, largest < EXACT)
        good = np.nonzero((scores >= kth) & (ids != query_id))[0]
        if len(good) > k:
            good = good[np.lexsort((ids[good], -scores[good]))[:k]]
        for i in good:
            heapq.heappush(best, (int(scores[i]), -int(ids[i])))
            if len(best) > k:
                heapq.heappop(best)
    return best


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    scale: int = 256,
    k: int = 5,
) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product for each row of `queries`.

    Every component x counts as floor(scale * x), so scores are whole numbers and exact; a
    score beyond 64 bits is set to the nearest 64-bit number. `queries` are rows of the same
    form; a row is no candidate for the query of its own id. Returns (query_id, rank,
    vec_id, score), ranks from 1, ties to the smaller vec_id; fewer rows where there are
    fewer candidates. See `clean_vectors` for odd rows, which take no part. An empty table
    gives an empty result.
    """
    rows = saved(clean_vectors(vectors, id_column, vector_column))
    asked = saved(clean_vectors(queries, id_column, vector_column))
    total, questions = rows.count(), asked.count()
    shards = shard_count(rows, total, 256, 65536)
    # Queries come in blocks too, so that neither side of a task grows with the table.
    blocks = max(1, -(-questions // 8192))

    def search(key: tuple, own: pa.Table, sought: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(own) and len(sought):
            ids, points = ids_and_matrix(own)
            points = np.floor(points.astype(np.float64) * scale)
            tree = build_tree(ids, points)
            query_ids, wanted = ids_and_matrix(sought)
            wanted = np.floor(wanted.astype(np.float64) * scale)
            floors = sought["floor"].to_numpy()
            for q, query, floor in zip(query_ids, wanted, floors):
                best = search_tree(tree, int(q), query, k, int(floor))
                found += [(int(q), -vec, score) for score, vec in best]
        columns = zip(*found) if found else ([], [], [])
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    def searched(copies: DataFrame) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
        held = rows.select(shard_of(F.col("id"), shards).alias("shard"), every.alias("block"), "id", "vector")
        return (
            held.groupBy("shard", "block")
            .cogroup(copies.groupBy("shard", "block"))
            .applyInArrow(search, FOUND)
        )

    sent = asked.select(
        shard_of(F.col("id"), shards).alias("home"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
        "id", "vector",
    )
    lowest = F.lit(int(LONG.min))
    near = searched(sent.select(F.col("home").alias("shard"), "block", "id", "vector", lowest.alias("floor")))
    near = saved(near)
    floors = near.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("kth")
    )
    others = (
        sent.join(floors, sent["id"] == floors["query_id"], "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .where("shard <> home")
        .select("shard", "block", "id", "vector", F.coalesce("kth", lowest).alias("floor"))
    )
    return best_per_query(near.unionByName(searched(others)), k)
