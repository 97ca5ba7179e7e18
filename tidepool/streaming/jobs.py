"""Streaming jobs, each runnable to the end of the available input as (spark, folder).

* `access_log_landing_stream`: parse access-log lines as files land and append the parsed
  rows and the rejects, exactly once per micro-batch (`foreachBatch` writes each batch to
  its own partition with overwrite, so a batch replayed after a failure replaces itself).
* `resume_running_sum`, `block_average_stream`, `key_statistics_stream`, `key_burst_totals`
  and the pair monitor: statistics per key that carry one short summary per key from batch to
  batch; stopping and resuming changes nothing.
* `pair_state_snapshot`: looks up the pair monitor's saved state.
* `click_order_match_stream`: the 10-second window join of both topics, with watermarks
  so join state is dropped once no later row can match.
* `hot_pages_stream`, `hot_pages_by_file` and `watermarked_page_views`: page views per
  event-time window, each window emitted once, when it closes; the last ones at the end.
* `station_running_duration_stream`, `rolling_word_counts`: running totals from stream state.
* `windowed_word_counts`: lower-cased word counts per 3-second window of arrival time.
* `order_replay_stream`: the order topic, archived in files and replayed from a point in time.
* `tail_messages`: every record of a topic as text lines in a text folder, resumable.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.messages import utf8_text
from tidepool.plans import access_log, calls, keyed, messages, words
from tidepool.session import scratch_path, use_utc
from tidepool.sources.archive import archive_topic, replay_topic
from tidepool.sources.tables import read_table, write_text
from tidepool.streaming import key_jobs, keyed_state
from tidepool.streaming.carried import (
    CarriedJob, read_carried, read_results, run_carried, start_carried,
)
from tidepool.streaming.page_windows import newest_before_file, newest_before_line, page_windows
from tidepool.streaming.runner import (
    load_name, run_to_table, run_until_done, stream_table, use_rocksdb_state,
)


def land_access_logs(
    lines: DataFrame, table: str, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the landing ingest of a stream of (seq, file_name, line) rows."""
    load = load_name(checkpoint)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = access_log.parse_lines(batch).persist()
        try:
            parsed.where("accepted").select(*access_log.PARSED_COLUMNS).write.mode(
                "overwrite"
            ).parquet(f"{table}/{load}/batch_id={batch_id}")
            parsed.where(~F.col("accepted")).select("seq", "file_name", "line").write.mode(
                "overwrite"
            ).parquet(f"{quarantine}/{load}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="10 seconds"
    )
    return writer.start()


def read_landed(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select(*access_log.PARSED_COLUMNS)


def access_log_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed-log table after ingesting every landed access-log line once."""
    root = scratch_path(spark, "access-log-landing")
    lines = stream_table(spark, folder, access_log.TABLE).select("seq", "file_name", "line")
    run_until_done(land_access_logs(
        lines, f"{root}/table", f"{root}/quarantine", f"{root}/checkpoint"
    ))
    return read_landed(spark, f"{root}/table")


def keyed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return stream_table(spark, folder, keyed.VALUES).select("seq", "key", "value", "ts")


def resume_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Running sum per key as a stream that can stop and resume."""
    return run_carried(keyed_rows(spark, folder), "running-sum", key_jobs.running_totals())


def key_statistics_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running total, running text, first-three and block averages of each key, per row."""
    return run_carried(keyed_rows(spark, folder), "key-statistics", key_jobs.key_statistics())


def key_burst_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The total of each burst of a key, ended by two idle seconds."""
    return run_carried(keyed_rows(spark, folder), "key-bursts", key_jobs.bursts())


def station_running_duration_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running successful-call duration per station, as a stream over the call log."""
    use_rocksdb_state(spark)
    lines = stream_table(spark, folder, calls.TABLE).select("seq", "file_name", "line")
    success = calls.successful(calls.accepted_calls(lines)).select(
        "seq", "sid", F.col("duration").alias("value")
    )
    totals = keyed_state.running_totals(success, key="sid", passthrough=("value",))
    out = totals.select("seq", "sid", F.col("value").alias("duration"), "total")
    return run_to_table(spark, out, "station-running")


def block_average_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Averages of complete blocks of three per key."""
    return run_carried(keyed_rows(spark, folder), "block-average", key_jobs.block_averages())


def run_pair_monitor(spark: SparkSession, folder: str) -> str:
    """Run the pair monitor over all pair lines; returns its folder (see `carried`)."""
    root = scratch_path(spark, "pair-monitor")
    pairs = keyed.parse_pairs(stream_table(spark, folder, keyed.PAIR_LINES))
    run_until_done(start_carried(pairs, root, key_jobs.pair_peaks()))
    return root


def pair_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The pair monitor's state per key, looked up in what the job saved."""
    return key_jobs.pair_state(read_carried(spark, run_pair_monitor(spark, folder)))


def peak_lines(peaks: DataFrame) -> DataFrame:
    """Pair-average peaks as text: last_seq and `(key,peak)`."""
    return peaks.select("last_seq", F.format_string("(%d,%d)", "key", "peak").alias("line"))


def pair_monitor_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The pair monitor's peaks, also written as text lines to `text` in the job's folder."""
    root = run_pair_monitor(spark, folder)
    lines = peak_lines(read_results(spark, root, key_jobs.pair_peaks()))
    write_text(lines, "line", f"{root}/text")
    return lines


def click_order_match_stream(
    spark: SparkSession, folder: str, delay: str = "1 hour", processing_time: bool = False
):
    """The 10-second window join of the click and order topics as one stream-stream join.

    Rows are windowed by their record timestamp; with `processing_time` they are windowed
    by the micro-batch's clock instead (`current_timestamp()` when the row is read), which
    pairs what arrives together but cannot be reproduced by a rerun.
    """
    use_utc(spark)

    def side(table: str, fields: dict[str, str]) -> DataFrame:
        records = stream_table(spark, folder, table)
        if processing_time:
            records = records.withColumn("timestamp", F.current_timestamp())
        decoded = messages.decode(records, fields).where("accepted")
        return decoded.withWatermark("timestamp", delay).withColumn(
            "window", F.window("timestamp", "10 seconds")
        )

    c = side(messages.CLICKS, messages.CLICK_FIELDS).select(
        "window", "merchandise_id", F.col("partition").alias("click_partition"),
        F.col("offset").alias("click_offset"),
    )
    o = side(messages.ORDERS, messages.ORDER_FIELDS).select(
        "window", "merchandise_id", F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"), "price", "coupon_money", "rebate_amount",
    )
    pairs = c.join(o, ["merchandise_id", "window"], "inner")
    line = F.array_join(
        F.array("merchandise_id", "price", "coupon_money", "rebate_amount"), "\t", ""
    )
    out = pairs.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "merchandise_id", "click_partition", "click_offset", "order_partition", "order_offset",
        "price", "coupon_money", "rebate_amount", line.alias("line"),
    )
    return run_to_table(spark, out, "click-order-join")


def order_replay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the order topic, and replay it from 2026-03-05 00:00 UTC as a stream."""
    use_utc(spark)
    path = scratch_path(spark, "order-archive")
    archive_topic(read_table(spark, folder, messages.ORDERS), path)
    replay = replay_topic(spark, path, messages.ORDERS_SINCE)
    rows = replay.select(*messages.RECORD, utf8_text(F.col("value")).alias("text"))
    return run_to_table(spark, rows, "order-replay")


def log_rows(spark: SparkSession, folder: str) -> DataFrame:
    lines = stream_table(spark, folder, access_log.TABLE).select("seq", "file_name", "line")
    return access_log.parse_lines(lines)


def hot_pages_job(arrival=newest_before_line) -> CarriedJob:
    """The five most viewed urls of every 5-minute window sliding by 5 seconds."""
    return page_windows(
        arrival, "5 minutes", "5 seconds", rank=partial(access_log.rank_panes, n=5)
    )


def hot_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Hot pages over the log in arrival order, late rows left out of closed windows."""
    return run_carried(log_rows(spark, folder), "hot-pages", hot_pages_job())


def hot_pages_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Hot pages over daily log files as they land; windows close between files."""
    return run_carried(log_rows(spark, folder), "hot-pages-files", hot_pages_job(newest_before_file))


def watermarked_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute page counts, rows left out that arrive after their window closed."""
    job = page_windows(newest_before_line, "1 minute", "1 minute")
    return run_carried(log_rows(spark, folder), "page-views", job)


def _start(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="5 seconds"
    )
    return writer.start()


def windowed_word_counts(
    lines: DataFrame, path: str, checkpoint: str, available_now: bool = True,
    size: str = "3 seconds", delay: str = "0 seconds",
) -> StreamingQuery:
    """Start lower-cased word counts per tumbling window of arrival time (`ingest_ts`).

    Arrival time only grows, so the watermark needs no delay; each window is written once,
    in append mode, when a later arrival closes it.
    """
    occurrences = words.tokens(lines, "lower", keep=("ingest_ts",))
    counts = (
        occurrences.withWatermark("ingest_ts", delay)
        .groupBy(F.window("ingest_ts", size), "word")
        .agg(F.count(F.lit(1)).alias("count"))
        .select(F.col("window.start").alias("window_start"),
                F.col("window.end").alias("window_end"), "word", "count")
    )
    writer = counts.writeStream.format("parquet").outputMode("append").option(
        "path", path).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)


def rolling_word_counts(lines: DataFrame) -> DataFrame:
    """Stream of (seq, pos, word, count) from a stream of (seq, line) rows."""
    return keyed_state.running_counts(words.tokens(lines, "space"), "word")


def tail_messages(
    records: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Write every record as one text line `partition<TAB>offset<TAB>timestamp<TAB>text`.

    Nothing is parsed or filtered. The source position is in the checkpoint, so a
    restarted tail continues after the last committed record.
    """
    line = F.concat_ws(
        "\t", F.col("partition").cast("string"), F.col("offset").cast("string"),
        F.date_format("timestamp", "yyyy-MM-dd HH:mm:ss.SSS"),
        F.coalesce(utf8_text(F.col("value")), F.lit("")),
    )
    writer = records.select(line.alias("value")).writeStream.format("text").option(
        "path", path).option("checkpointLocation", checkpoint)
    return _start(writer, available_now)
