"""Streams that carry a small table from one micro-batch to the next.

Each micro-batch is combined with what the batches before it left behind by ordinary batch
operators, so a key with a third of all rows is spread over many tasks, which per-key stream
state cannot do. A job keeps everything under one folder:

* `results/batch_id=<n>`: what batch n emitted;
* `carried/batch_id=<n>`: what batch n handed on -- the job's saved state;
* `quarantine/batch_id=<n>`: rows set aside, if the stream has a column `accepted`;
* `done`: the batches that finished;
* `checkpoint`: the stream's own position.

A batch that is repeated after a failure starts from the same carried table and replaces its
own output, so no result is lost or written twice. To resume a job, start it again with the
same folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.session import scratch_path
from tidepool.streaming.runner import run_until_done


@dataclass(frozen=True)
class CarriedJob:
    """What a job does with a batch.

    `combine(batch, carried)` joins the new rows with the carried table (None at first);
    `results` and `carry` take its outcome and give the rows to emit and those to hand on.
    `close`, if given, turns the last carried table into the results still due when the
    input has ended.
    """

    combine: Callable[[DataFrame, DataFrame | None], DataFrame]
    results: Callable[[DataFrame], DataFrame]
    carry: Callable[[DataFrame], DataFrame]
    close: Callable[[DataFrame], DataFrame] | None = None


def _carried_path(root: str, batch_id: int) -> str:
    return f"{root}/carried/batch_id={batch_id}"


def start_carried(
    stream: DataFrame, root: str, job: CarriedJob, available_now: bool = True
) -> StreamingQuery:
    """Start `job` over `stream`, or resume it, in the folder `root`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if "accepted" in batch.columns:
            batch.where("not accepted").write.mode("overwrite").parquet(
                f"{root}/quarantine/batch_id={batch_id}"
            )
            batch = batch.where("accepted")
        before = spark.read.parquet(_carried_path(root, batch_id - 1)) if batch_id else None
        combined = job.combine(batch, before).persist()
        try:
            job.results(combined).write.mode("overwrite").parquet(
                f"{root}/results/batch_id={batch_id}"
            )
            job.carry(combined).write.mode("overwrite").parquet(_carried_path(root, batch_id))
        finally:
            combined.unpersist()
        spark.range(batch_id, batch_id + 1).write.mode("append").parquet(f"{root}/done")

    writer = stream.writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def read_carried(spark: SparkSession, root: str) -> DataFrame:
    """The job's saved state: the table carried by its last finished batch."""
    last = spark.read.parquet(f"{root}/done").agg(F.max("id")).first()[0]
    return spark.read.parquet(_carried_path(root, last))


def read_results(spark: SparkSession, root: str, job: CarriedJob) -> DataFrame:
    """Everything the job emitted, and what its end of input still releases."""
    emitted = spark.read.parquet(f"{root}/results").drop("batch_id")
    if job.close is None:
        return emitted
    return emitted.unionByName(job.close(read_carried(spark, root)))


def run_carried(stream: DataFrame, name: str, job: CarriedJob) -> DataFrame:
    """Run `job` over all available input in a fresh folder and return its results."""
    root = scratch_path(stream.sparkSession, name)
    run_until_done(start_carried(stream, root, job))
    return read_results(stream.sparkSession, root, job)
