"""Starting streams over landing folders and running them to the end of available input."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import table_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB: large per-key state spills to local disk and is
    checkpointed incrementally, instead of living on the JVM heap. A batch saves only what it
    changed."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB:
        spark.conf.set(key, ROCKSDB)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@contextmanager
def state_partitions(spark: SparkSession, rows: int, each: int = 500_000) -> Iterator[None]:
    """Start streams with a state partition for each `each` of the `rows` expected at a time.

    The number is fixed when a stream first starts; every partition costs time in every batch.
    At least two and at most the session's shuffle partitions are used.
    """
    key = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(key)
    spark.conf.set(key, max(2, min(int(usual), rows // each)))
    try:
        yield
    finally:
        spark.conf.set(key, usual)


def stream_folder(
    spark: SparkSession, path: str, schema, max_files: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A file stream over a landing folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path)


def stream_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A stream of the lines of text files that land in a folder: seq, file_name, line.

    `seq` is null: text files carry no arrival order across files.
    """
    lines = spark.readStream.text(path)
    return lines.select(
        F.lit(None).cast("long").alias("seq"), F.col("_metadata.file_path").alias("file_name"),
        F.col("value").alias("line"),
    )


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int | None = None):
    """Stream one table of `folder`, a Parquet file or a folder of them."""
    use_utc(spark)
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    # A file stream takes a single file only as the match of a pattern.
    return stream_folder(spark, f"{path[:-1]}[{path[-1]}]", schema, max_files)


def load_name(checkpoint: str) -> str:
    """A folder name for what the stream with this checkpoint writes.

    Batch ids start at 0 for each checkpoint; with this name beside them, a load with a new
    checkpoint cannot overwrite an earlier one, while a replayed batch replaces itself.
    """
    return f"load={hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"


def start_to_parquet(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
    output_mode: str = "append", name: str | None = None,
) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet").option("path", path)
        .option("checkpointLocation", checkpoint).outputMode(output_mode)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds"
    )
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, however long its input is."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_table(spark: SparkSession, df: DataFrame, job: str, schema_of: DataFrame | None = None):
    """Run a stream over all available input into a fresh Parquet table; read it back."""
    root = scratch_path(spark, job)
    run_until_done(start_to_parquet(df, f"{root}/table", f"{root}/checkpoint"))
    return spark.read.schema(df.schema).parquet(f"{root}/table")
