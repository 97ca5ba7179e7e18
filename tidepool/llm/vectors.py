"""Vector columns: cleaning, dealing them out to shards, and passing them to tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """One row (id, vector) for each id with a usable vector.

    Rows with a null id, a null or empty vector, or a null or non-finite component are left
    out. If an id comes with several vectors, the one that is last in array order counts.
    Vectors of another length than most are left out, of equally common lengths the longest
    stays.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        df.select(df[id_column].cast("long").alias("id"), df[vector_column].alias("vector"))
        .where(F.col("id").isNotNull() & (F.size("vector") > 0) & F.coalesce(finite, F.lit(False)))
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return rows.where(F.size("vector") == (usual["length"] if usual else 0))


def shard_count(df: DataFrame, rows: int, least: int, most: int) -> int:
    """Shards for `rows` rows: one per shuffle partition, but of `least` to `most` rows each."""
    wanted = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(1, -(-rows // most), min(wanted, rows // least))


def shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(shards)).cast("int")


def best_per_query(found: DataFrame, k: int) -> DataFrame:
    """Rank each query's rows (query_id, vec_id, score) by score, ties to the smaller vec_id."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The columns id and vector of a non-empty table, as an array and a matrix."""
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks()
    flat = flat.flatten() if isinstance(flat, pa.ListArray) else flat.values
    return ids, flat.to_numpy(zero_copy_only=False).reshape(len(ids), -1)
