"""Merging each micro-batch into a table, one committed version per batch.

`start_versioned_merge` runs `merge(current, batch)` in `foreachBatch` and writes the result
as the next version `<table>/versions/v=<number>`; only after that write has finished is the
version appended to `<table>/commits`, with the load and batch it came from. Readers take the
highest committed version (`read_latest`), so a version is visible whole or not at all: one
transaction per batch. A batch replayed after its commit is skipped; one that failed before
it writes the same version again. Versions count on over all loads, so one with a new
checkpoint adds to the table. Only one stream may write a table at a time.

Every version is a full copy of the table (copy-on-write), which keeps the merge a plain
DataFrame computation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.streaming.runner import load_name


def _version_path(table: str, version: int) -> str:
    return f"{table}/versions/v={version}"


def _commits(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{table}/commits")
    except AnalysisException:
        return None


def latest_commit(spark: SparkSession, table: str) -> int | None:
    """The highest committed version of `table`, or None."""
    commits = _commits(spark, table)
    return None if commits is None else commits.agg(F.max("version")).first()[0]


def read_latest(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of `table`, or None before the first commit."""
    version = latest_commit(spark, table)
    return None if version is None else spark.read.parquet(_version_path(table, version))


def start_versioned_merge(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    merge: Callable[[DataFrame | None, DataFrame], DataFrame],
    available_now: bool = True,
) -> StreamingQuery:
    """Start merging each micro-batch of `stream` into `table`."""

    load = load_name(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        commits = _commits(spark, table)
        if commits is not None and commits.where(
            (F.col("load") == load) & (F.col("batch_id") == batch_id)
        ).head(1):
            return
        previous = latest_commit(spark, table)
        current = None if previous is None else spark.read.parquet(_version_path(table, previous))
        version = 0 if previous is None else previous + 1
        merge(current, batch).write.mode("overwrite").parquet(_version_path(table, version))
        spark.createDataFrame(
            [(load, batch_id, version)], "load string, batch_id long, version long"
        ).write.mode("append").parquet(f"{table}/commits")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()
