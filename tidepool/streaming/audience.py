"""Streams over everything that has come so far: visitors of each page, delivery of each topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.scan import running_aggregate
from tidepool.plans import access_log, messages
from tidepool.session import scratch_path
from tidepool.streaming.carried import CarriedJob, read_carried, run_carried, start_carried
from tidepool.streaming.runner import run_until_done, stream_table

VISITOR = ["url", "ip", "user_id"]
LATE = 10_000_000
COUNTS = ("records", "offsets", "empty_messages", "late_records")


def page_reach() -> CarriedJob:
    """Distinct visitors of a page so far, after every view: seq, url, visitors.

    Carried is each visitor's first view of a page. First views count one, in order of seq, in
    chunks, so that a busy page is spread over many tasks.
    """

    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        views = batch.select("seq", *VISITOR)
        known = views if carried is None else views.unionByName(carried)
        first = known.groupBy(*VISITOR).agg(F.min("seq").alias("seq"))
        # A first view comes just before the view itself.
        events = first.withColumn("is_view", F.lit(0)).unionByName(views.withColumn("is_view", F.lit(1)))
        return running_aggregate(events, ["url"], ["seq", "is_view"], 1 - F.col("is_view"), "visitors")

    return CarriedJob(
        combine, results=lambda rows: rows.where("is_view = 1").select("seq", "url", "visitors"),
        carry=lambda rows: rows.where("is_view = 0").select("seq", *VISITOR),
    )


def page_reach_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The reach of each page as it grows."""
    lines = stream_table(spark, folder, access_log.TABLE).select("seq", "file_name", "line")
    return run_carried(access_log.parse_lines(lines), "page-reach", page_reach())


def deliveries() -> CarriedJob:
    """What each partition of a topic has delivered; carried is one row for each of them.

    A partition's records must come in order of their offsets from batch to batch; new partitions
    may appear at any time.
    """

    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        rows = batch.select(
            "topic", "partition", "offset", F.unix_micros("timestamp").alias("at"), F.lit(True).alias("is_new"),
            F.col("value").isNull().alias("is_empty"),
        )
        if carried is not None:
            rows = rows.unionByName(carried.select(
                "topic", "partition", F.col("last_offset").alias("offset"), F.col("newest").alias("at"),
                F.lit(False).alias("is_new"), F.lit(False).alias("is_empty"),
            ))
        lag = F.col("newest") - F.col("at")
        found = running_aggregate(
            rows, ["topic", "partition"], ["offset"], F.col("at"), "newest", how="max"
        ).where("is_new").groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("records"), F.count_distinct("offset").alias("offsets"),
            F.count(F.when(F.col("is_empty"), 1)).alias("empty_messages"),
            F.count(F.when(lag > LATE, 1)).alias("late_records"), F.max(lag).alias("max_lag"),
            F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.max("newest").alias("newest"),
        )
        if carried is None:
            return found
        return found.unionByName(carried).groupBy("topic", "partition").agg(
            *(F.sum(c).alias(c) for c in COUNTS), F.min("first_offset").alias("first_offset"),
            *(F.max(c).alias(c) for c in ("max_lag", "last_offset", "newest")),
        )

    return CarriedJob(combine, results=lambda found: found.where("false"), carry=lambda found: found)


def delivery_report(carried: DataFrame) -> DataFrame:
    """Lost offsets, empty messages and lateness of each partition, from what `deliveries` saved."""
    return carried.select(
        "topic", "partition", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets")).alias("missing_offsets"),
        "empty_messages", "late_records", F.floor(F.col("max_lag") / 1000).alias("max_lag_ms"),
    )


def topic_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What both topics delivered, to choose a consumer's watermark by."""
    columns = ["topic", "partition", "offset", "timestamp", "value"]
    clicks, orders = (stream_table(spark, folder, t).select(*columns) for t in (messages.CLICKS, messages.ORDERS))
    root = scratch_path(spark, "topic-deliveries")
    run_until_done(start_carried(clicks.unionByName(orders), root, deliveries()))
    return delivery_report(read_carried(spark, root))


PAGE_REACH_SQL = access_log.PARSED_LOG_SQL + """
, marked AS (
  SELECT seq, url, row_number() OVER (PARTITION BY url, ip, user_id ORDER BY seq) = 1 AS is_first FROM events
)
SELECT seq, url, count(*) FILTER (is_first) OVER (PARTITION BY url ORDER BY seq) AS visitors FROM marked
"""
TOPIC_DELIVERY_AUDIT_SQL = """
WITH r AS (
  SELECT topic, partition, "offset", "timestamp" AS t, value FROM click_messages
  UNION ALL SELECT topic, partition, "offset", "timestamp", value FROM order_messages
), lagged AS (
  SELECT *, greatest(0, coalesce(epoch_us(max(t) OVER (PARTITION BY topic, partition ORDER BY "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(t), 0)) AS lag FROM r
)
SELECT topic, partition, count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (value IS NULL) AS empty_messages, count(*) FILTER (lag > 10000000) AS late_records,
       max(lag) // 1000 AS max_lag_ms
FROM lagged GROUP BY topic, partition
"""
