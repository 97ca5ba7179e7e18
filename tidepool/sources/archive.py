"""Topics kept in files, and read again as a stream from any offset or time.

`archive_topic` appends message records to a folder with one part for each partition of the topic.
`replay_topic` reads such a folder as a stream, as a consumer would read the topic: from the
earliest record, from given offsets, or from a point in time. A trigger reads what has been
archived since the last one, new partitions too. The stream's checkpoint holds the files that were
read, so a stopped replay goes on where it was. Records of a partition must be archived in order of
their offsets.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STORED = "topic string, offset long, micros long, timestamp_type int, key binary, value binary, partition int"
#: Where Spark tells the tasks of a stream the number of their batch.
BATCH = "streaming.sql.batchId"


def archive_topic(records: DataFrame, path: str) -> None:
    """Append message records to the archive at `path`.

    Times are stored as microseconds, for which Parquet keeps the range of each row group.
    """
    stored = records.select(
        "topic", "offset", F.unix_micros("timestamp").alias("micros"), "timestamp_type", "key", "value", "partition"
    )
    stored.sortWithinPartitions("partition", "offset").write.mode("append").partitionBy("partition").parquet(path)


def replay_topic(
    spark: SparkSession, path: str, start: str | dt.datetime | dict[int, int] = "earliest",
    task_offsets: int | None = None,
) -> DataFrame:
    """The archive at `path` as a stream of message records.

    `start` is 'earliest', the next offset of each partition, or a time: then each partition starts
    at its first record that isn't older, and gives only later records if it has none. Tasks follow
    the splits of the files; with `task_offsets`, ranges of so many offsets are dealt to them.
    """
    if isinstance(start, dt.datetime):
        wanted = _from_start(_offsets_at(spark, path, start)) | F.pandas_udf(_resumed, "boolean")("partition")
    elif isinstance(start, dict):
        wanted = _from_start(start)
    elif start == "earliest":
        wanted = F.lit(True)
    else:
        raise ValueError(f"unknown start position {start!r}")
    records = spark.readStream.schema(STORED).parquet(path).where(wanted).select(
        "topic", "partition", "offset", F.timestamp_micros("micros").alias("timestamp"), "timestamp_type", "key", "value"
    )
    if task_offsets:
        records = records.repartition("partition", F.floor(F.col("offset") / task_offsets))
    return records


def _from_start(offsets: dict[int, int]) -> Column:
    """Whether a record is at or behind the start of its partition, if that has one."""
    if not offsets:
        return F.lit(True)
    starts = F.create_map(*(F.lit(x) for pair in offsets.items() for x in pair))
    return F.col("offset") >= F.coalesce(starts[F.col("partition")], F.lit(0))


def _offsets_at(spark: SparkSession, path: str, start: dt.datetime) -> dict[int, int]:
    """Each partition's first offset whose record isn't older than `start`, or the one after its last."""
    micros = round(start.timestamp() * 1_000_000)
    found = spark.read.schema(STORED).parquet(path).groupBy("partition").agg(F.coalesce(
        F.min(F.when(F.col("micros") >= micros, F.col("offset"))), F.max("offset") + 1
    ).alias("first"))
    return {r["partition"]: r["first"] for r in found.collect()}


def _resumed(partition: pd.Series) -> pd.Series:
    """Whether the stream is past its first batch: what it finds then was archived after its start."""
    return pd.Series(int(TaskContext.get().getLocalProperty(BATCH)) > 0, index=partition.index)
