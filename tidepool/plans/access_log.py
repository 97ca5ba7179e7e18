"""Web access logs: ingest, quarantine, page-view windows and page rankings.

A well-formed line is `ip user - dd/MM/yyyy:HH:mm:ss zone METHOD url [status bytes]`, split
at every single space (empty fields count). A line is accepted when it has at least seven
fields and field 3 is a real date-time in exactly that format; everything else goes to the
quarantine. Times are read as UTC wall-clock text (the zone field is ignored) unless the
zoned ingest is asked for, which subtracts each line's offset.

The flagship job is `hot_pages`: views per url in 5-minute windows sliding by 5 seconds,
then the five most viewed urls of every window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parse import field, log_time_utc, log_time_zoned, split_all, strict_long
from tidepool.operators.ranking import ranking_report, top_n
from tidepool.operators.scan import GLOBAL_CHUNK_WIDTH, global_running_max, previous_value
from tidepool.operators.sketches import distinct_counts, heavy_hitters
from tidepool.operators.windows import (
    leading_windows, micros, pane_counts, sliding_counts, tumbling, tumbling_counts,
)
from tidepool.session import use_utc
from tidepool.sources.tables import read_table, read_text_lines, write_result, write_text

TABLE = "access_log_lines"
PARSED_COLUMNS = ["seq", "ip", "user_id", "event_time", "method", "url"]


def parse_lines(lines: DataFrame, honour_zone: bool = False) -> DataFrame:
    """Add `accepted` and the parsed columns to (seq, file_name, line) rows."""
    fields = split_all(F.col("line"), " ")
    if honour_zone:
        event_time = log_time_zoned(field(fields, 3), field(fields, 4))
    else:
        event_time = log_time_utc(field(fields, 3))
    accepted = (F.size(fields) >= 7) & event_time.isNotNull()
    return lines.select(
        "seq", "file_name", "line",
        F.coalesce(accepted, F.lit(False)).alias("accepted"),
        field(fields, 0).alias("ip"),
        field(fields, 1).alias("user_id"),
        event_time.alias("event_time"),
        field(fields, 5).alias("method"),
        field(fields, 6).alias("url"),
    )


def accepted_events(lines: DataFrame, honour_zone: bool = False) -> DataFrame:
    return parse_lines(lines, honour_zone).where("accepted").select(*PARSED_COLUMNS)


def rejected_lines(lines: DataFrame, honour_zone: bool = False) -> DataFrame:
    return parse_lines(lines, honour_zone).where(~F.col("accepted")).select(
        "seq", "file_name", "line"
    )


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, TABLE, ["seq", "file_name", "line"])


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_events(_lines(spark, folder))


def ingest_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted lines as typed page views: seq, ip, user_id, event_time, method, url."""
    return _events(spark, folder)


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that cannot be parsed: seq, file_name, line. Disjoint from the ingest by seq."""
    return rejected_lines(_lines(spark, folder))


def ingest_access_log_zoned(spark: SparkSession, folder: str) -> DataFrame:
    """As `ingest_access_log`, event_time = wall time minus each line's zone offset."""
    return accepted_events(_lines(spark, folder), honour_zone=True)


def run_hot_pages(
    spark: SparkSession, log_folder: str, result: str, quarantine: str,
    report: str | None = None,
) -> None:
    """The hot-pages job over a folder of log files: quarantine the lines that do not
    parse, write the ranking (and optionally the text report) to result folders.

    The parsed lines are persisted so the quarantine and the ranking read the logs once;
    a bad line never fails the job.
    """
    use_utc(spark)
    parsed = parse_lines(read_text_lines(spark, log_folder)).persist()
    try:
        write_result(parsed.where(~F.col("accepted")).select("seq", "file_name", "line"),
                     quarantine)
        events = parsed.where("accepted").select(*PARSED_COLUMNS)
        ranking = page_rankings(events, "5 minutes", "5 seconds").persist()
        try:
            write_result(ranking, result)
            if report:
                write_text(ranking_report(ranking), "report", report)
        finally:
            ranking.unpersist()
    finally:
        parsed.unpersist()


def rank_windows(counts: DataFrame, n: int, ascending: bool = False) -> DataFrame:
    """Top n urls per window by views (or bottom n), ties by url in code-point order."""
    views = F.col("views").asc() if ascending else F.col("views").desc()
    ranked = top_n(counts, ["window_end"], [views, F.col("url").asc()], n)
    return ranked.select("window_start", "window_end", "rank", "url", "views")


def rank_panes(panes: DataFrame, size: str, slide: str, n: int, ascending: bool = False) -> DataFrame:
    """Top n urls (or bottom n) of every window from the urls' counts per pane."""
    return rank_windows(leading_windows(panes, "url", size, slide, n, ascending), n, ascending)


def page_rankings(
    events: DataFrame, size: str, slide: str, n: int = 5, ascending: bool = False,
    high_water: str | None = None,
) -> DataFrame:
    panes = pane_counts(events, "event_time", ["url"], size, slide, high_water=high_water)
    return rank_panes(panes, size, slide, n, ascending)


def hot_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The five most viewed urls of every 5-minute window sliding by 5 seconds."""
    return page_rankings(_events(spark, folder), "5 minutes", "5 seconds")


def hot_pages_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """The five least viewed urls of every 5-minute window sliding by 5 seconds."""
    return page_rankings(_events(spark, folder), "5 minutes", "5 seconds", ascending=True)


def hot_pages_report(spark: SparkSession, folder: str) -> DataFrame:
    """The hot-pages ranking as one text block per window end."""
    return ranking_report(hot_pages(spark, folder))


def sliding_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per url in every 5-minute window sliding by 5 seconds."""
    return sliding_counts(_events(spark, folder), "event_time", ["url"], "5 minutes", "5 seconds")


def tumbling_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views per url per one-minute tumbling window."""
    return tumbling_counts(_events(spark, folder), "event_time", ["url"], "1 minute")


def url_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Views, first and last view time per url over the whole log."""
    return _events(spark, folder).groupBy("url").agg(
        F.count(F.lit(1)).alias("views"),
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
    )


def daily_trending_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Top five urls per 24-hour window sliding by one hour."""
    return page_rankings(_events(spark, folder), "24 hours", "1 hour")


def approx_hot_pages(spark: SparkSession, folder: str, counters: int = 2000) -> DataFrame:
    """Estimated top ten urls per hour; every estimate within rows/(counters+1) of the truth."""
    hourly = tumbling(_events(spark, folder), "event_time", "1 hour")
    ranked = heavy_hitters(hourly, ["window_start", "window_end"], "url", 10, counters)
    return ranked.select("window_start", "window_end", "rank", "url", "views")


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct client addresses per url and hour.

    Counted exactly by de-duplicating (hour, url, ip) and counting per (hour, url). This is
    within any relative error, and cheaper than HyperLogLog++ here: its dense sketch is
    about 13 KB per group per task, while most (hour, url) groups have a few visitors
    (18.6 s against 3.4 s at the 240k-line scale). The de-duplication is keyed by the ip
    too, so a page with many visitors spreads over many tasks.
    """
    hourly = tumbling(_events(spark, folder), "event_time", "1 hour")
    return distinct_counts(hourly, ["window_start", "window_end", "url"], "ip", "visitors")


def sessions(events: DataFrame, idle: str = "30 minutes") -> DataFrame:
    """Page views grouped into visits per (ip, user_id); `idle` without a view ends a visit.

    Views of a visitor in one epoch-aligned interval of length `idle` are always less than
    `idle` apart, so they belong to one visit and are combined before the shuffle. Only these
    intervals, bounded by the log's time span, are put in order per visitor: a client that
    sends a third of all lines costs no more than any other client active all day.
    """
    view = F.struct("event_time", "seq", "url")
    parts = events.groupBy(
        "ip", "user_id", F.floor(F.unix_micros("event_time") / micros(idle)).alias("_part")
    ).agg(
        F.min(view).alias("_first"), F.max(view).alias("_last"), F.count(F.lit(1)).alias("_views")
    )
    along = Window.partitionBy("ip", "user_id").orderBy("_part")
    gap = F.unix_micros("_first.event_time") - F.unix_micros(F.lag("_last.event_time").over(along))
    starts = parts.withColumn("_start", F.when(gap < micros(idle), 0).otherwise(1))
    visits = starts.withColumn("_visit", F.sum("_start").over(along))
    return visits.groupBy("ip", "user_id", "_visit").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_views").alias("views"),
    ).select(
        "ip", "user_id", F.col("_first.event_time").alias("session_start"),
        F.col("_last.event_time").alias("session_end"), "views",
        F.col("_first.url").alias("entry_url"), F.col("_last.url").alias("exit_url"),
    )


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Visits to the site, ended by 30 idle minutes, with their entry and exit pages."""
    return sessions(_events(spark, folder))


def page_moves(events: DataFrame, idle: str = "30 minutes", chunk: str = "1 day") -> DataFrame:
    """Moves of visitors from each page to the next: from_url, to_url, moves.

    A visit starts with a move from null and ends with one to null; `idle` without a view ends
    it. The previous view is found in chunks of time, so that a busy client is spread over tasks.
    """
    views = events.select(
        "ip", "user_id", F.unix_micros("event_time").alias("at"), "seq", "url",
        F.struct(F.unix_micros("event_time").alias("at"), "url").alias("view"),
    )
    before = previous_value(views, ["ip", "user_id"], ["at", "seq"], "view", "before", micros(chunk))
    same_visit = F.coalesce(F.col("at") - F.col("before.at") < micros(idle), F.lit(False))
    nowhere = F.lit(None).cast("string")
    move = lambda a, b: F.struct(a.alias("from_url"), b.alias("to_url"))
    moves = before.select(F.explode(
        F.when(same_visit, F.array(move(F.col("before.url"), F.col("url"))))
        .when(F.col("before").isNull(), F.array(move(nowhere, F.col("url"))))
        .otherwise(F.array(move(nowhere, F.col("url")), move(F.col("before.url"), nowhere)))
    ).alias("move")).select("move.*")
    last = views.groupBy("ip", "user_id").agg(F.max_by("url", F.struct("at", "seq")).alias("from_url"))
    exits = last.select("from_url", nowhere.alias("to_url"))
    return moves.unionByName(exits).groupBy("from_url", "to_url").agg(F.count(F.lit(1)).alias("moves"))


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """How visitors move through the site, with the pages they enter and leave by."""
    return page_moves(_events(spark, folder))


STATUS_TEXT = r"^[1-5][0-9]{2}$"


def hourly_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and bytes per UTC hour and response status, for lines that carry a status.

    Status is field 7 when it is a three-digit code (1xx to 5xx); bytes is field 8 when it
    is an integer. Lines without a status are not counted.
    """
    lines = _lines(spark, folder)
    fields = split_all(F.col("line"), " ")
    parsed = parse_lines(lines).select(
        "accepted", "event_time", field(fields, 7).alias("status_text"),
        strict_long(field(fields, 8)).alias("bytes"),
    ).where(F.col("accepted") & F.col("status_text").rlike(STATUS_TEXT))
    hourly = tumbling(parsed.withColumn("status", F.col("status_text").cast("int")),
                      "event_time", "1 hour")
    return hourly.groupBy("window_start", "window_end", "status").agg(
        F.count(F.lit(1)).alias("requests"),
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("long").alias("bytes"),
    )


def with_high_water(events: DataFrame, chunk_width: int = GLOBAL_CHUNK_WIDTH) -> DataFrame:
    """Add `high_water`: the largest event_time of earlier rows in seq (arrival) order."""
    return global_running_max(events, "seq", "event_time", "high_water", chunk_width)


def hot_pages_replay(events: DataFrame, chunk_width: int = GLOBAL_CHUNK_WIDTH) -> DataFrame:
    """Hot pages as a 10-second-watermark stream computes them, replayed in seq order.

    A row is dropped from each window that had already closed when it arrived (window end
    at or before the high-water mark minus 10 s) and counts in its other windows. All
    windows close at the end of input.
    """
    return page_rankings(
        with_high_water(events, chunk_width), "5 minutes", "5 seconds", high_water="high_water"
    )


def hot_pages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Event-time hot pages with a 10-second watermark over the log in arrival order."""
    return hot_pages_replay(_events(spark, folder))


def watermarked_counts(events: DataFrame, chunk_width: int = GLOBAL_CHUNK_WIDTH) -> DataFrame:
    """One-minute url counts, dropping rows whose window closed before they arrived."""
    return sliding_counts(
        with_high_water(events, chunk_width), "event_time", ["url"], "1 minute", "1 minute",
        high_water="high_water",
    )


def watermarked_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """One-minute page counts as an append-mode stream with a 10-second watermark."""
    return watermarked_counts(_events(spark, folder))


# Reference SQL (DuckDB). The parsed log, shared by the statements below.
PARSED_LOG_SQL = """
WITH split_lines AS (
  SELECT seq, file_name, line, string_split(line, ' ') AS p FROM access_log_lines
), parsed AS (
  SELECT seq, file_name, line, p,
         CASE WHEN len(p) >= 7
               AND regexp_full_match(p[4], '[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') END AS wall
  FROM split_lines
), events AS (
  SELECT seq, p[1] AS ip, p[2] AS user_id, wall AS event_time, p[6] AS method, p[7] AS url
  FROM parsed WHERE wall IS NOT NULL
)
"""

INGEST_ACCESS_LOG_SQL = PARSED_LOG_SQL + "SELECT * FROM events"

ACCESS_LOG_REJECTS_SQL = PARSED_LOG_SQL + (
    "SELECT seq, file_name, line FROM parsed WHERE wall IS NULL"
)

INGEST_ACCESS_LOG_ZONED_SQL = PARSED_LOG_SQL.replace(
    "FROM parsed WHERE wall IS NOT NULL", """FROM (
    SELECT *, CASE WHEN regexp_full_match(p[5], '[+-][0-9]{2}[0-5][0-9]')
                   THEN (CASE WHEN p[5][1] = '-' THEN -1 ELSE 1 END)
                        * (CAST(p[5][2:3] AS INTEGER) * 3600 + CAST(p[5][4:5] AS INTEGER) * 60)
              END AS off
    FROM parsed WHERE wall IS NOT NULL) z WHERE off IS NOT NULL"""
).replace("wall AS event_time", "wall - to_seconds(off) AS event_time") + "SELECT * FROM events"


def _sliding_sql(step_us: int, per_window: int) -> str:
    return f"""
, counts AS (
  SELECT w, url, count(*) AS views
  FROM (SELECT url, (epoch_us(event_time) // {step_us}) - i AS w
        FROM events, range(0, {per_window}) r(i)) x
  GROUP BY w, url
), windows AS (
  SELECT make_timestamp(w * {step_us}) AS window_start,
         make_timestamp(w * {step_us} + {step_us * per_window}) AS window_end, url, views
  FROM counts
)
"""


def _ranking_sql(order: str) -> str:
    return f"""
SELECT window_start, window_end, rank, url, views FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY {order}, url) AS rank
  FROM windows) t
WHERE rank <= 5
"""


HOT_PAGES_SQL = PARSED_LOG_SQL + _sliding_sql(5_000_000, 60) + _ranking_sql("views DESC")
HOT_PAGES_ASCENDING_SQL = PARSED_LOG_SQL + _sliding_sql(5_000_000, 60) + _ranking_sql("views ASC")
DAILY_TRENDING_PAGES_SQL = (
    PARSED_LOG_SQL + _sliding_sql(3_600_000_000, 24) + _ranking_sql("views DESC")
)
SLIDING_PAGE_VIEWS_SQL = PARSED_LOG_SQL + _sliding_sql(5_000_000, 60) + "SELECT * FROM windows"
TUMBLING_PAGE_VIEWS_SQL = PARSED_LOG_SQL + _sliding_sql(60_000_000, 1) + "SELECT * FROM windows"

URL_VIEW_TOTALS_SQL = PARSED_LOG_SQL + """
SELECT url, count(*) AS views, min(event_time) AS first_seen, max(event_time) AS last_seen
FROM events GROUP BY url
"""

HOT_PAGES_REPORT_SQL = HOT_PAGES_SQL.replace(
    "SELECT window_start, window_end, rank, url, views FROM (",
    "SELECT window_end, '==================================' || chr(10) || '窗口结束时间：'"
    " || strftime(window_end, '%Y-%m-%d %H:%M:%S') || '.0' || chr(10)"
    " || string_agg('NO' || rank || ': 页面url=' || url || ' 访问量=' || views || chr(10), ''"
    " ORDER BY rank) AS report FROM (",
) + " GROUP BY window_end"

_LATE_SQL = """
, marked AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS high_water
  FROM events
)
"""


def _late_windows_sql(step_us: int, per_window: int) -> str:
    width = step_us * per_window
    return f"""
, counts AS (
  SELECT w, url, count(*) AS views
  FROM (SELECT url, high_water, (epoch_us(event_time) // {step_us}) - i AS w
        FROM marked, range(0, {per_window}) r(i)) x
  WHERE high_water IS NULL OR w * {step_us} + {width} > epoch_us(high_water) - 10000000
  GROUP BY w, url
), windows AS (
  SELECT make_timestamp(w * {step_us}) AS window_start,
         make_timestamp(w * {step_us} + {width}) AS window_end, url, views
  FROM counts
)
"""


HOT_PAGES_STREAM_SQL = (
    PARSED_LOG_SQL + _LATE_SQL + _late_windows_sql(5_000_000, 60) + _ranking_sql("views DESC")
)
WATERMARKED_PAGE_VIEWS_SQL = (
    PARSED_LOG_SQL + _LATE_SQL + _late_windows_sql(60_000_000, 1) + "SELECT * FROM windows"
)

HOURLY_STATUS_COUNTS_SQL = PARSED_LOG_SQL + r"""
SELECT make_timestamp((epoch_us(wall) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(wall) // 3600000000 + 1) * 3600000000) AS window_end,
       CAST(p[8] AS INTEGER) AS status, count(*) AS requests,
       coalesce(sum(CASE WHEN regexp_full_match(p[9], '[ \t]*-?[0-9]+[ \t]*')
                         THEN TRY_CAST(trim(p[9], ' ' || chr(9)) AS BIGINT) END), 0) AS bytes
FROM parsed
WHERE wall IS NOT NULL AND len(p) >= 8 AND regexp_full_match(p[8], '[1-5][0-9]{2}')
GROUP BY ALL
"""

VISITOR_SESSIONS_SQL = PARSED_LOG_SQL + """
, marked AS (
  SELECT *, CASE WHEN epoch_us(event_time) - epoch_us(lag(event_time) OVER w) < 1800000000
                 THEN 0 ELSE 1 END AS starts
  FROM events WINDOW w AS (PARTITION BY ip, user_id ORDER BY event_time, seq)
), visits AS (
  SELECT *, sum(starts) OVER (PARTITION BY ip, user_id ORDER BY event_time, seq) AS visit FROM marked
)
SELECT ip, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS views, first(url ORDER BY event_time, seq) AS entry_url,
       last(url ORDER BY event_time, seq) AS exit_url
FROM visits GROUP BY ip, user_id, visit
"""

PAGE_FLOW_SQL = VISITOR_SESSIONS_SQL.split("SELECT ip, user_id, min")[0] + """
, steps AS (
  SELECT lag(url) OVER w AS from_url, url AS to_url FROM visits
  WINDOW w AS (PARTITION BY ip, user_id, visit ORDER BY event_time, seq)
  UNION ALL
  SELECT last(url ORDER BY event_time, seq), NULL FROM visits GROUP BY ip, user_id, visit
)
SELECT from_url, to_url, count(*) AS moves FROM steps GROUP BY ALL
"""

HOT_PAGES_BY_FILE_SQL = PARSED_LOG_SQL.replace(
    "SELECT seq, p[1]", "SELECT seq, regexp_extract(file_name, '([^/]{0,15})[^/]*$', 1) AS file, p[1]"
) + """
, files AS (SELECT file, max(event_time) AS newest FROM events GROUP BY file),
marks AS (
  SELECT file, max(newest) OVER (ORDER BY file ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS high_water FROM files
), marked AS (SELECT * FROM events JOIN marks USING (file))
""" + _late_windows_sql(5_000_000, 60) + _ranking_sql("views DESC")
