"""Approximate nearest neighbours: inverted lists scanned a block of dimensions at a time.

Vectors are put into lists around centres; a query looks only into the lists nearest to it.
Within a list all vectors are turned by one random rotation, so that the distance over the
first few dimensions estimates the whole. After each block of dimensions a test drops the
candidates that are too far away, given how much the estimate can err, and only those left
are measured over the next block. A query searches its nearest list first and takes the
distance to beat along to the others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.vectors import (
    best_per_query, clean_vectors, ids_and_matrix, shard_count,
)
from tidepool.session import saved

#: Rows that the centres and the number of probed lists are fitted on, at most.
SAMPLE = 16384
#: How many standard errors a distance estimate may be off before a candidate is dropped.
CAUTION = 2.1
COLUMNS = 16
FOUND = "query_id long, vec_id long, score double"


@dataclass
class Lists:
    """`centres` of the lists, in the space where the nearest vector has the largest inner
    product; `reach` is the largest length of a vector; `probes` lists are searched."""

    centres: np.ndarray
    reach: float
    probes: int

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Add a coordinate that gives all vectors the same length."""
        rest = self.reach**2 - (vectors**2).sum(axis=1)
        return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])

    def ranked(self, lifted: np.ndarray) -> np.ndarray:
        """All lists for each vector, the nearest centre first."""
        return np.argsort((self.centres**2).sum(axis=1) - 2 * lifted @ self.centres.T, axis=1)

    def nearest(self, lifted: np.ndarray, rows: int = 1024) -> np.ndarray:
        """The list of each vector, found for `rows` vectors at a time to save memory."""
        lengths = (self.centres**2).sum(axis=1)
        parts = [lifted[i:i + rows] for i in range(0, len(lifted), rows)]
        return np.concatenate([np.argmin(lengths - 2 * p @ self.centres.T, axis=1) for p in parts] or [np.zeros(0, int)])


def _query(vectors: np.ndarray) -> np.ndarray:
    return np.column_stack([vectors, np.zeros(len(vectors))])


def fit_lists(sample: np.ndarray, reach: float, lists: int, k: int, recall: float) -> Lists:
    """Place `lists` centres by k-means on the sample, then choose how many lists to probe:
    so many that they hold `recall` of the `k` nearest sample rows of a sample query."""
    found = Lists(sample[:0], reach, 1)
    points = found.lift(sample)
    found.centres = points[np.linspace(0, len(points) - 1, min(lists, len(points))).astype(int)]
    for _ in range(8):
        own = found.nearest(points)
        sums = np.zeros_like(found.centres)
        np.add.at(sums, own, points)
        sizes = np.bincount(own, minlength=len(sums))
        found.centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found.centres)
    own, asked = found.nearest(points), sample[:256]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    nearest = np.argsort(-scores, axis=1)[:, : min(k, len(sample) - 1)]
    places = np.argsort(found.ranked(_query(asked)), axis=1)
    needed = np.take_along_axis(places, own[nearest], axis=1)
    if needed.size:
        found.probes = int(np.quantile(needed, recall, method="higher")) + 1
    return found


def scan(
    points: np.ndarray, query: np.ndarray, k: int, limit: float = np.inf, columns: int = COLUMNS
) -> np.ndarray:
    """Indices of the rows of `points` that may be among the `k` nearest to `query`.

    Both are rotated alike, and `limit` is the squared distance to beat. Without one, the
    first rows are measured in full and give it. The others are dropped as soon as their
    distance so far is too large for it.
    """
    first = min(len(points), 4 * k) if limit == np.inf else 0
    whole = ((points[:first] - query) ** 2).sum(axis=1)
    if first > k:
        limit = np.partition(whole, k - 1)[k - 1]
    alive, size = np.arange(first, len(points)), len(query)
    so_far = np.zeros(len(alive))
    for start in range(0, size, columns):
        done = min(start + columns, size)
        block = points[alive, start:done] - query[start:done]
        so_far += np.einsum("ij,ij->i", block, block)
        slack = (1 + CAUTION / np.sqrt(done)) ** 2 * done / size if done < size else 1 + 1e-9
        near = so_far <= limit * slack + 1e-12
        alive, so_far = alive[near], so_far[near]
    return np.concatenate([np.nonzero(whole <= limit * (1 + 1e-9) + 1e-12)[0], alive])


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    k: int = 20,
    recall: float = 0.95,
    seed: int = 7,
) -> DataFrame:
    """The `k` rows of `vectors` with the largest inner product found for each of `queries`.

    `queries` are rows of the same form; a row is no candidate for the query of its own id.
    Returns (query_id, rank, vec_id, score), nearest first, ties to the smaller vec_id;
    score is the inner product of the vectors as given, in double precision. Each query gets `k`
    rows if there are as many. All rows are searched through; only the centres and the number of lists to probe come from a sample
    of at most SAMPLE rows. Zero vectors and the rows that `clean_vectors` names take no
    part. An empty table gives an empty result.
    """
    zero = F.forall("vector", lambda x: x == 0)
    rows = saved(clean_vectors(vectors, id_column, vector_column).where(~zero))
    asked = clean_vectors(queries, id_column, vector_column).where(~zero)
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    total, longest = rows.agg(F.count("*"), F.max(squares)).first()
    if not total:
        return best_per_query(asked.select(F.col("id").alias("query_id"), F.col("id").alias("vec_id"),
                                           F.lit(0.0).alias("score")).where("false"), k)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    _, points = ids_and_matrix(sample)
    lists = fit_lists(
        points.astype(np.float64), float(np.sqrt(longest)), min(4096, max(1, total // 512)), k, recall
    )
    size = points.shape[1] + 1
    rotation = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))[0]

    @F.pandas_udf("int")
    def home(own: pd.Series) -> pd.Series:
        return pd.Series(lists.nearest(lists.lift(np.stack(own).astype(np.float64))))

    def search(key: tuple, own: pa.Table, sought: pa.Table) -> pa.Table:
        found = []
        if len(own) and len(sought):
            ids, given = ids_and_matrix(own)
            given = given.astype(np.float64)
            turned = lists.lift(given) @ rotation
            query_ids, wanted = ids_and_matrix(sought)
            wanted = wanted.astype(np.float64)
            floors = sought["floor"].to_numpy()
            limits = (wanted**2).sum(axis=1) + lists.reach**2 - 2 * floors
            for q, query, to, floor, limit in zip(
                query_ids, wanted, _query(wanted) @ rotation, floors, limits
            ):
                # One more than k, as the query's own row may be among them.
                near = scan(turned, to, k + 1, limit)
                near = near[ids[near] != q]
                scores = (given[near] * query).sum(axis=1)
                near, scores = near[scores >= floor], scores[scores >= floor]
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), q), ids[near][best], scores[best]))
        q, vec, score = map(np.concatenate, zip(*found)) if found else ([], [], [])
        return pa.table({"query_id": pa.array(q, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                         "score": pa.array(score, pa.float64())})

    held = saved(rows.withColumn("list", home("vector")))
    # At most 4096 lists.
    sizes = np.zeros(len(lists.centres), np.int64)
    for row in held.groupBy("list").agg(F.count_distinct("id").alias("rows")).collect():
        sizes[row["list"]] = row["rows"]

    @F.pandas_udf("array<int>")
    def probed(own: pd.Series) -> pd.Series:
        near = lists.ranked(_query(np.stack(own).astype(np.float64))).astype(np.int32)
        # Small lists may hold too few rows: go on until there are k beside the query's own.
        enough = (np.cumsum(sizes[near], axis=1) <= k).sum(axis=1) + 1
        return pd.Series([row[:max(lists.probes, n)] for row, n in zip(near, enough)])

    lowest = F.lit(float("-inf"))
    sent = saved(asked.select("id", "vector", F.posexplode(probed("vector")).alias("turn", "list")))
    # A list with many rows or many queries is cut into cells.
    part = -(-total // shard_count(rows, total, 256, 8192))
    key = ["list", "part", "block"]

    def searched(copies: DataFrame) -> DataFrame:
        parts = held.groupBy("list").agg(F.ceil(F.count("*") / part).alias("parts"))
        blocks = copies.groupBy("list").agg(F.ceil(F.count("*") / part).alias("blocks"))
        cells = F.broadcast(parts.join(blocks, "list"))  # at most 4096 lists

        def dealt(df: DataFrame, own: str, copied: str, *columns: str) -> DataFrame:
            mine = F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int")
            every = F.explode(F.sequence(F.lit(0), F.col(f"{copied}s").cast("int") - 1))
            return df.join(cells, "list").select("list", mine.alias(own), every.alias(copied), *columns)

        own = dealt(held, "part", "block", "id", "vector").groupBy(*key)
        sought = dealt(copies, "block", "part", "id", "vector", "floor").groupBy(*key)
        return own.cogroup(sought).applyInArrow(search, FOUND)

    near = saved(best_per_query(searched(sent.where("turn = 0").withColumn("floor", lowest)), k))
    floors = near.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    others = (
        sent.where("turn > 0")
        .join(floors, sent["id"] == floors["query_id"], "left")
        .select("id", "vector", "list", F.coalesce("kth", lowest).alias("floor"))
    )
    return best_per_query(near.drop("rank").unionByName(searched(others)), k)
