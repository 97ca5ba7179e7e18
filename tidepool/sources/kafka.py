"""Message-log (Kafka) topics as DataFrames, through Spark's Kafka source and sink.

The Kafka connector is a separate Spark package (`spark-sql-kafka-0-10`); these helpers
only build the reader and writer. Records read have the columns topic, partition, offset,
timestamp, timestampType, key, value; the decoding jobs in `tidepool.plans.messages` take
exactly that shape, so the same code serves a live topic and a table of saved records.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession


def source_options(
    bootstrap_servers: str,
    topic: str | None = None,
    pattern: str | None = None,
    start: str | dt.datetime | dict = "earliest",
    **extra: str,
) -> dict[str, str]:
    """Options for Spark's Kafka source.

    `topic` (one or a comma list) or `pattern` (a regex; new matching topics and
    partitions are found on each trigger) chooses what to read. `start` is 'earliest',
    'latest', a datetime (the first offset at or after it in every partition), or a
    {topic: {partition: offset}} mapping, e.g. committed group offsets. A restarted stream
    resumes from its checkpoint instead.
    """
    if (topic is None) == (pattern is None):
        raise ValueError("give exactly one of topic or pattern")
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    opts["subscribe" if topic else "subscribePattern"] = topic or pattern
    if isinstance(start, dt.datetime):
        opts["startingTimestamp"] = str(int(start.timestamp() * 1000))
    elif isinstance(start, dict):
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in start.items()}
        )
    elif start in ("earliest", "latest"):
        opts["startingOffsets"] = start
    else:
        raise ValueError(f"unknown start position {start!r}")
    opts.update(extra)
    return opts


def read_topic(spark: SparkSession, streaming: bool = True, **options) -> DataFrame:
    """Records of a topic as a stream (default) or a bounded batch read."""
    opts = source_options(**options)
    reader = spark.readStream if streaming else spark.read
    df = reader.format("kafka").options(**opts).load()
    return df.withColumnRenamed("timestampType", "timestamp_type")


def write_topic(messages: DataFrame, bootstrap_servers: str, **extra: str) -> None:
    """Write a batch of messages (topic, key, value[, headers, partition]) to Kafka."""
    cols = [c for c in ("topic", "key", "value", "headers", "partition") if c in messages.columns]
    messages.select(*cols).write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).options(**extra).save()
