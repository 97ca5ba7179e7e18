"""Reports on call records, and their publication by station.

* `call_length_quantiles`: median and 95th percentile of call length per station, hour and day,
  from stored summaries of each hour that merge into longer periods.
* `file_report`: what each file of the call log gave, with the line numbers of its rejects.
* `messages_by_station`: call lines as messages, each station in one partition.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.blocks import number_rows
from tidepool.plans import calls
from tidepool.session import saved, scratch_path, use_utc
from tidepool.sources.tables import read_table

#: Size of a summary; ranks are within about 0.3 per cent.
ACCURACY = 1000
PARTITIONS = 6


def hourly_lengths(call_rows: DataFrame) -> DataFrame:
    """A summary of the lengths of successful calls per station and hour, which can be merged."""
    first, end = calls.CALENDAR_MILLIS
    good = (F.col("call_type") == calls.SUCCESS) & (F.col("call_time") >= first) & (F.col("call_time") < end)
    hour = F.date_trunc("hour", F.timestamp_millis("call_time"))
    return call_rows.where(good).groupBy("sid", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.kll_sketch_agg_bigint(F.col("duration").cast("long"), ACCURACY).alias("lengths"),
    )


def call_length_quantiles(hourly: DataFrame) -> DataFrame:
    """Median and 95th percentile per station, hour and day from `hourly_lengths`.

    The calls themselves aren't read again for the days.
    """
    hours = hourly.select("sid", F.lit("hour").alias("period"), F.col("hour").alias("period_start"), "calls", "lengths")
    days = hourly.groupBy("sid", F.date_trunc("day", "hour").alias("period_start")).agg(
        F.sum("calls").alias("calls"), F.kll_merge_agg_bigint("lengths", ACCURACY).alias("lengths")
    ).withColumn("period", F.lit("day"))
    return hours.unionByName(days).select(
        "sid", "period", "period_start", "calls",
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.5)).cast("int").alias("median"),
        F.kll_sketch_get_quantile_bigint("lengths", F.lit(0.95)).cast("int").alias("p95"),
    )


def station_call_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Typical and long calls per station, hour and day."""
    path = scratch_path(spark, "call-lengths")
    hourly_lengths(calls.ingest_call_records(spark, folder)).write.parquet(path)
    return call_length_quantiles(spark.read.parquet(path))


def file_report(lines: DataFrame) -> DataFrame:
    """Lines, accepted calls and the numbers of rejected lines of each file.

    Takes file_name, number and line, as `numbered_text_lines` gives them.
    """
    parsed = calls.parse_lines(lines.withColumnRenamed("number", "seq"))
    rejected = F.collect_list(F.when(~F.col("accepted"), F.col("seq")))
    call_time = F.when(F.col("accepted"), F.col("call_time"))
    return parsed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("accepted"), 1)).alias("accepted"),
        F.array_sort(rejected).alias("rejected_lines"),
        F.min(call_time).alias("first_call_time"), F.max(call_time).alias("last_call_time"),
    )


def station_partitions(loads: dict[str, int], partitions: int = PARTITIONS) -> dict[str, int]:
    """A partition for each key, the largest first, always the one with the least load so far."""
    free = [(0, p) for p in range(partitions)]
    found = {}
    for key, load in sorted(loads.items(), key=lambda x: (-x[1], x[0])):
        least, p = heapq.heappop(free)
        found[key] = p
        heapq.heappush(free, (least + load, p))
    return found


def messages_by_station(lines: DataFrame, partitions: int = PARTITIONS, share: int = 10_000) -> DataFrame:
    """Every line as a message keyed by its station: seq, partition, offset, key, value.

    A station is the text before the first comma. All its lines go to one partition, in order of
    seq; partitions are filled evenly by the measured number of lines. Stations with less than
    one line in `share` are dealt out together, in `share` groups, so that the number of loads to
    compare doesn't grow with the stations.
    """
    keyed = lines.select("seq", "line", F.substring_index("line", ",", 1).alias("station"))
    counts = saved(keyed.groupBy("station").agg(F.count(F.lit(1)).alias("lines")))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    group = F.when(F.col("lines") * share >= total, F.concat(F.lit("="), "station")).otherwise(
        F.pmod(F.xxhash64("station"), F.lit(share)).cast("string")
    )
    grouped = counts.select("station", group.alias("group"), "lines")
    # At most twice `share` rows.
    loads = {r["group"]: r["lines"] for r in grouped.groupBy("group").agg(F.sum("lines").alias("lines")).collect()}
    places = lines.sparkSession.createDataFrame(
        list(station_partitions(loads, partitions).items()), "group string, partition int"
    )
    stations = grouped.join(F.broadcast(places), "group").select("station", "partition")
    placed = keyed.join(stations, "station")
    return number_rows(placed, ["partition"], ["seq"], "_row").select(
        "seq", "partition", (F.col("_row") - 1).alias("offset"), F.encode("station", "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"),
    )


def call_log_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Write all call-log lines as messages by station, and read them back from the topic's table."""
    use_utc(spark)
    path = scratch_path(spark, "calls-by-station")
    found = messages_by_station(read_table(spark, folder, calls.TABLE, ["seq", "line"]))
    found.write.partitionBy("partition").parquet(path)
    return spark.read.parquet(path).select("seq", F.col("partition").cast("int"), "offset", "key", "value")


CALL_FILE_REPORT_SQL = calls.PARSED_CALLS_SQL + """
, numbered AS (
  SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY seq) AS number, call_time,
         call_time IS NOT NULL AND duration IS NOT NULL AS ok FROM parsed
)
SELECT file_name, count(*) AS lines, count(*) FILTER (ok) AS accepted,
       coalesce(list(number ORDER BY number) FILTER (NOT ok), []) AS rejected_lines,
       min(call_time) FILTER (ok) AS first_call_time, max(call_time) FILTER (ok) AS last_call_time
FROM numbered GROUP BY file_name
"""
