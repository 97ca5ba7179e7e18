"""Telephone switch call records: ingest, quarantine, loads and per-station summaries.

A record line is `sid,call_in,call_out,call_type,call_time,duration`, split at every comma
with no quoting or trimming of the text fields. It is accepted when it has at least six
fields, call_time is a 64-bit and duration a 32-bit integer (optional blanks and minus
sign, ASCII digits). Header lines, dates, decimals and empty numbers are rejects. A
successful call has call_type exactly `success`.

`load_call_records` is the load job: it parses the log once and writes the detail table, the
per-call success table and the quarantine, with ids derived from the line so a rerun of the
same input replaces rows instead of adding them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import field, split_all, strict_int, strict_long
from tidepool.operators.scan import DEFAULT_CHUNK_WIDTH, running_aggregate
from tidepool.operators.windows import MICROS, tumbling
from tidepool.session import scratch_path, use_utc
from tidepool.sources.tables import read_table

TABLE = "call_log_lines"
CALL_COLUMNS = ["seq", "sid", "call_in", "call_out", "call_type", "call_time", "duration"]
IDENTITY = ["sid", "call_in", "call_out", "call_time"]
SUCCESS = "success"


def parse_lines(lines: DataFrame) -> DataFrame:
    fields = split_all(F.col("line"), ",")
    call_time = strict_long(field(fields, 4))
    duration = strict_int(field(fields, 5))
    accepted = (F.size(fields) >= 6) & call_time.isNotNull() & duration.isNotNull()
    return lines.select(
        "seq", "file_name", "line",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        field(fields, 0).alias("sid"),
        field(fields, 1).alias("call_in"),
        field(fields, 2).alias("call_out"),
        field(fields, 3).alias("call_type"),
        call_time.alias("call_time"),
        duration.alias("duration"),
    )


def accepted_calls(lines: DataFrame) -> DataFrame:
    return parse_lines(lines).where("accepted").select(*CALL_COLUMNS)


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, TABLE, ["seq", "file_name", "line"])


def ingest_call_records(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted call lines as typed rows."""
    return accepted_calls(_lines(spark, folder))


def call_record_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are not call records: seq, file_name, line."""
    return parse_lines(_lines(spark, folder)).where(~F.col("accepted")).select(
        "seq", "file_name", "line"
    )


def successful(calls: DataFrame) -> DataFrame:
    """Successful calls (call_type exactly `success`) as seq, sid, duration (bigint)."""
    return calls.where(F.col("call_type") == SUCCESS).select(
        "seq", "sid", F.col("duration").cast("long").alias("duration"), "call_time"
    )


def success_call_durations(spark: SparkSession, folder: str) -> DataFrame:
    """One row per successful call: seq, sid, duration. Not summed per station."""
    return successful(ingest_call_records(spark, folder)).drop("call_time")


def station_call_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls and their total duration per station."""
    return successful(ingest_call_records(spark, folder)).groupBy("sid").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration")
    )


def station_running_duration(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Running total of successful call duration per station, once per call in seq order."""
    calls = successful(ingest_call_records(spark, folder)).drop("call_time")
    return running_aggregate(
        calls, ["sid"], ["seq"], F.col("duration"), "total", chunk_width=chunk_width
    ).select("seq", "sid", "duration", "total")


def hourly_success(details: DataFrame) -> DataFrame:
    """Successful calls and total duration per station and UTC hour of call start.

    Calls whose time lies outside the years 1 to 9999 are left out.
    """
    first, end = CALENDAR_MILLIS
    timed = details.where((F.col("call_time") >= first) & (F.col("call_time") < end))
    starts = successful(timed).withColumn("start", F.timestamp_millis("call_time"))
    return (
        tumbling(starts, "start", "1 hour")
        .groupBy("window_start", "window_end", "sid")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("duration").alias("total_duration"))
    )


def station_hourly_success(spark: SparkSession, folder: str) -> DataFrame:
    """Successful calls and their total duration per station and hour."""
    return hourly_success(ingest_call_records(spark, folder))


def latest_by_identity(calls: DataFrame) -> DataFrame:
    """One row per call identity with the values of its row of largest seq."""
    latest = calls.groupBy(*IDENTITY).agg(
        F.max(F.struct("seq", "call_type", "duration")).alias("_last")
    )
    return latest.select(
        *IDENTITY, "_last.seq", "_last.call_type", "_last.duration"
    )


def merge_call_details(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch into the detail table by identity; merging a batch twice is a no-op."""
    cols = [*IDENTITY, "seq", "call_type", "duration"]
    rows = batch.select(*cols) if table is None else table.select(*cols).unionByName(
        batch.select(*cols)
    )
    return latest_by_identity(rows)


def call_detail_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The idempotent detail table: one row per call identity, values of the latest seq."""
    return merge_call_details(None, ingest_call_records(spark, folder))


#: Epoch milliseconds of the years 1 to 9999 (UTC), the end exclusive.
CALENDAR_MILLIS = (-62_135_596_800_000, 253_402_300_800_000)


def peak_calls(details: DataFrame, chunk: str = "hour") -> DataFrame:
    """Per station and UTC day of call start: calls, most calls in progress, and when.

    A call adds one at its start and takes one away at its end. The changes are combined per
    station and millisecond, then summed along time in chunks, so that a busy station is
    spread over many tasks. Only moments at which a call starts can be a peak.
    """
    first, end = CALENDAR_MILLIS
    calls = details.where(
        (F.col("call_type") == SUCCESS) & (F.col("duration") > 0)
        & (F.col("call_time") >= first) & (F.col("call_time") < end)
    )
    changes = calls.select("sid", F.explode(F.array(
        F.struct(F.col("call_time").alias("at"), F.lit(1).alias("change"), F.lit(1).alias("starts")),
        F.struct((F.col("call_time") + F.col("duration").cast("long") * 1000).alias("at"),
                 F.lit(-1).alias("change"), F.lit(0).alias("starts")),
    )).alias("_c")).groupBy("sid", F.col("_c.at").alias("at")).agg(
        F.sum("_c.change").alias("change"), F.sum("_c.starts").alias("starts")
    )
    busy = running_aggregate(
        changes, ["sid"], ["at"], F.col("change"), "in_progress", chunk_width=MICROS[chunk] // 1000
    ).where(F.col("starts") > 0)
    return busy.groupBy("sid", F.to_date(F.timestamp_millis("at")).alias("day")).agg(
        F.sum("starts").alias("calls"),
        F.max(F.struct("in_progress", (-F.col("at")).alias("before"))).alias("_peak"),
    ).select(
        "sid", "day", "calls", F.col("_peak.in_progress").alias("peak_calls"),
        F.timestamp_millis(-F.col("_peak.before")).alias("peak_at"),
    )


def station_peak_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest moment of each station and day, each call counted once."""
    return peak_calls(call_detail_upsert(spark, folder))


def row_id(*cols: Column) -> Column:
    """Stable text id of a row from columns that identify it (SHA-256, hex)."""
    return F.sha2(F.concat_ws("\u0001", *[c.cast("string") for c in cols]), 256)


def detail_rows(calls: DataFrame, load_time: Column | None = None) -> DataFrame:
    """Detail rows: id, seq, the six fields and sj (load time, fixed per query).

    The id follows from file_name, seq and the call. Lines from `numbered_text_lines`, with their
    number as seq, therefore keep their ids when more files land or others grow.
    """
    sj = load_time if load_time is not None else F.current_timestamp()
    return calls.select(
        row_id(*(F.col(c) for c in ("file_name", "seq", *IDENTITY))).alias("id"),
        *CALL_COLUMNS,
        sj.alias("sj"),
    )


def call_record_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the call log into its tables and read the detail table back: id, seq, the six fields, sj."""
    root = scratch_path(spark, "call-load")
    load_call_records(spark, _lines(spark, folder), *(f"{root}/{t}" for t in ("detail", "success", "quarantine")))
    return spark.read.parquet(f"{root}/detail")


def load_call_records(
    spark: SparkSession, lines: DataFrame, detail_path: str, success_path: str,
    quarantine_path: str, load_time: Column | None = None,
) -> None:
    """Parse call lines once and write the detail, success and quarantine tables.

    The parsed lines are persisted so the three writes read the log once. Each write
    replaces its table, so rerunning a load with the same input leaves the same rows.
    """
    use_utc(spark)
    parsed = parse_lines(lines).persist()
    try:
        calls = parsed.where("accepted")
        detail_rows(calls, load_time=load_time).write.mode("overwrite").parquet(detail_path)
        successful(calls).drop("call_time").write.mode("overwrite").parquet(success_path)
        parsed.where(~F.col("accepted")).select("seq", "file_name", "line").write.mode(
            "overwrite"
        ).parquet(quarantine_path)
    finally:
        parsed.unpersist()


def call_line_messages(lines: DataFrame, topic: str = "call_lines") -> DataFrame:
    """Every raw line as a message: seq, topic, key (null), value (UTF-8 bytes), headers.

    The record timestamp travels in an `event_time` header set to the time of publishing,
    since Spark's Kafka writer takes no timestamp column.
    """
    now = F.current_timestamp()
    return lines.select(
        "seq",
        F.lit(topic).alias("topic"),
        F.lit(None).cast("binary").alias("key"),
        F.encode(F.col("line"), "UTF-8").alias("value"),
        F.array(
            F.struct(F.lit("event_time").alias("key"),
                     F.encode(F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"), "UTF-8")
                     .alias("value"))
        ).alias("headers"),
    )


def ship_call_log_to_kafka(spark: SparkSession, folder: str) -> DataFrame:
    """The messages publishing every call-log line, bad and repeated lines included."""
    return call_line_messages(_lines(spark, folder)).drop("headers")


DETAIL_TYPES = (
    "id VARCHAR(64), sid VARCHAR(256), call_in VARCHAR(256), call_out VARCHAR(256), "
    "call_type VARCHAR(256)"
)


def load_call_records_jdbc(
    spark: SparkSession, lines: DataFrame, url: str, detail_table: str = "stationlog",
    success_table: str = "success_duration", load_time: Column | None = None,
    **properties: str,
) -> tuple[int, int]:
    """The call load into a database: detail rows and per-call success rows.

    The lines are parsed once (persisted) for both tables. Both appends skip ids already
    in the target, so rerunning a load or replaying a stream batch adds no rows. Returns
    the number of rows appended to each table.
    """
    from tidepool.sources.jdbc import append_new

    use_utc(spark)
    parsed = parse_lines(lines).where("accepted").persist()
    try:
        detail = detail_rows(parsed, load_time=load_time)
        success = detail.where(F.col("call_type") == SUCCESS).select(
            "id", "sid", F.col("duration").cast("long").alias("duration")
        )
        return (
            append_new(detail, url, detail_table, "id", DETAIL_TYPES, **properties),
            append_new(success, url, success_table, "id", "id VARCHAR(64), sid VARCHAR(256)",
                       **properties),
        )
    finally:
        parsed.unpersist()


PARSED_CALLS_SQL = r"""
WITH split_lines AS (
  SELECT seq, file_name, line, string_split(line, ',') AS p FROM call_log_lines
), parsed AS (
  SELECT seq, file_name, line, p,
    CASE WHEN len(p) >= 6 AND regexp_full_match(p[5], '[ \t]*-?[0-9]+[ \t]*')
         THEN TRY_CAST(trim(p[5], ' ' || chr(9)) AS BIGINT) END AS call_time,
    CASE WHEN len(p) >= 6 AND regexp_full_match(p[6], '[ \t]*-?[0-9]+[ \t]*')
         THEN TRY_CAST(trim(p[6], ' ' || chr(9)) AS INTEGER) END AS duration
  FROM split_lines
), calls AS (
  SELECT seq, p[1] AS sid, p[2] AS call_in, p[3] AS call_out, p[4] AS call_type,
         call_time, duration
  FROM parsed WHERE call_time IS NOT NULL AND duration IS NOT NULL
), success AS (
  SELECT seq, sid, CAST(duration AS BIGINT) AS duration, call_time FROM calls
  WHERE call_type = 'success'
)
"""

INGEST_CALL_RECORDS_SQL = PARSED_CALLS_SQL + "SELECT * FROM calls"
CALL_RECORD_REJECTS_SQL = PARSED_CALLS_SQL + """
SELECT seq, file_name, line FROM parsed WHERE call_time IS NULL OR duration IS NULL
"""
SUCCESS_CALL_DURATIONS_SQL = PARSED_CALLS_SQL + "SELECT seq, sid, duration FROM success"
STATION_CALL_TOTALS_SQL = PARSED_CALLS_SQL + """
SELECT sid, count(*) AS calls, sum(duration) AS total_duration FROM success GROUP BY sid
"""
STATION_RUNNING_DURATION_SQL = PARSED_CALLS_SQL + """
SELECT seq, sid, duration, sum(duration) OVER (PARTITION BY sid ORDER BY seq) AS total
FROM success
"""
STATION_HOURLY_SUCCESS_SQL = PARSED_CALLS_SQL + """
SELECT make_timestamp((call_time // 3600000) * 3600000000) AS window_start,
       make_timestamp((call_time // 3600000 + 1) * 3600000000) AS window_end,
       sid, count(*) AS calls, sum(duration) AS total_duration
FROM success GROUP BY ALL
"""
CALL_DETAIL_UPSERT_SQL = PARSED_CALLS_SQL + """
SELECT sid, call_in, call_out, call_time, max(seq) AS seq,
       arg_max(call_type, seq) AS call_type, arg_max(duration, seq) AS duration
FROM calls GROUP BY sid, call_in, call_out, call_time
"""
SHIP_CALL_LOG_TO_KAFKA_SQL = """
SELECT seq, 'call_lines' AS topic, CAST(NULL AS BLOB) AS key, encode(line) AS value
FROM call_log_lines
"""
STATION_PEAK_CALLS_SQL = PARSED_CALLS_SQL + """
, details AS (
  SELECT sid, call_time, arg_max(call_type, seq) AS call_type, arg_max(duration, seq) AS duration
  FROM calls GROUP BY sid, call_in, call_out, call_time
), talks AS (
  SELECT sid, call_time AS t, call_time + duration::BIGINT * 1000 AS ends FROM details
  WHERE call_type = 'success' AND duration > 0
    AND call_time >= -62135596800000 AND call_time < 253402300800000
), moments AS (
  SELECT sid, t, count(*) AS starts FROM talks GROUP BY sid, t
), busy AS (
  SELECT m.sid, m.t, any_value(m.starts) AS starts, count(*) AS in_progress
  FROM moments m JOIN talks c ON c.sid = m.sid AND c.t <= m.t AND c.ends > m.t GROUP BY m.sid, m.t
)
SELECT sid, CAST(make_timestamp(t * 1000) AS DATE) AS day, sum(starts) AS calls,
       max(in_progress) AS peak_calls,
       make_timestamp(-max((in_progress, -t))[2] * 1000) AS peak_at
FROM busy GROUP BY ALL
"""
