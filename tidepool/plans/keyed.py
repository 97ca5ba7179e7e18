"""Per-key statistics over keyed integer streams, in each key's arrival (seq) order.

Inputs are `keyed_values` (seq, key, value, ts) or the `key,value` socket lines of
`pair_lines`. Every statistic is a function of a key's rows in seq order, computed with
ordered scans and count blocks that stay parallel for hot keys (`tidepool.operators.scan`,
`tidepool.operators.blocks`):

* running sum, running text, running sum with a 2-second state expiry;
* blocks of n rows: averages of 3 (repeating), of the first 3 only, integer averages of 2,
  sums and maxima of 2, and the larger of each two consecutive pair averages;
* the last complete pair and the open, unfinished pair of each key -- what a monitor
  keeps as queryable state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parse import field, split_all, strict_long
from tidepool.operators.blocks import count_blocks, first_block, key_tail
from tidepool.operators.fold import BLOCK_ROWS, running_fold
from tidepool.operators.scan import (
    DEFAULT_CHUNK_WIDTH, previous_value, running_aggregate, running_text,
)
from tidepool.session import use_utc
from tidepool.sources.tables import read_table, write_result

VALUES = "keyed_values"
PAIR_LINES = "pair_lines"
STORE_CAPACITY = 1_000_000
CONTAINS = "Contains："  # prefix of the running text; the colon is full-width U+FF1A


def keyed_values(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, VALUES, ["seq", "key", "value", "ts"])


def parse_pairs(lines: DataFrame) -> DataFrame:
    fields = split_all(F.col("line"), ",")
    key, value = strict_long(field(fields, 0)), strict_long(field(fields, 1))
    accepted = (F.size(fields) >= 2) & key.isNotNull() & value.isNotNull()
    return lines.select(
        "seq", "ingest_ts", "line", F.coalesce(accepted, F.lit(False)).alias("accepted"),
        key.alias("key"), value.alias("value"),
    )


def _pair_lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, PAIR_LINES, ["seq", "ingest_ts", "line"])


def ingest_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted `key,value` lines as integer pairs: seq, ingest_ts, key, value."""
    return parse_pairs(_pair_lines(spark, folder)).where("accepted").select(
        "seq", "ingest_ts", "key", "value"
    )


def pair_line_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Pair lines that are not two 64-bit integers: seq, ingest_ts, line."""
    return parse_pairs(_pair_lines(spark, folder)).where(~F.col("accepted")).select(
        "seq", "ingest_ts", "line"
    )


def split_pairs(lines: DataFrame, accepted_path: str, quarantine_path: str) -> None:
    """Write accepted pairs and, separately, rejected lines with their seq and text."""
    parsed = parse_pairs(lines).persist()
    try:
        write_result(parsed.where("accepted").select("seq", "ingest_ts", "key", "value"),
                     accepted_path)
        write_result(parsed.where(~F.col("accepted")).select("seq", "ingest_ts", "line"),
                     quarantine_path)
    finally:
        parsed.unpersist()


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of values per key (64-bit; overflow is an error under ANSI mode)."""
    return keyed_values(spark, folder).groupBy("key").agg(F.sum("value").alias("total"))


def running_sums(rows: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    return running_aggregate(
        rows, ["key"], ["seq"], F.col("value"), "total", chunk_width=chunk_width
    ).select("seq", "key", "total")


def running_reduce(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Running sum per key after every row: seq, key, total."""
    return running_sums(keyed_values(spark, folder), chunk_width)


def running_concat(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """`Contains：v1 and v2 and ...` of all the key's values so far, after every row."""
    rows = running_text(
        keyed_values(spark, folder), ["key"], ["seq"], F.col("value"), "_text", " and ",
        chunk_width,
    )
    return rows.select("seq", "key", F.concat(F.lit(CONTAINS), "_text").alias("text"))


def block_averages(rows: DataFrame, n: int = 3, chunk_width: int = DEFAULT_CHUNK_WIDTH):
    blocks = count_blocks(rows, ["key"], "seq", "value", n, chunk_width)
    return blocks.select(
        "key", "block", "last_seq", (F.col("total") / F.lit(float(n))).alias("average")
    )


def block_average(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Average of each complete block of three consecutive values per key."""
    return block_averages(keyed_values(spark, folder), 3, chunk_width)


def first_n_average(spark: SparkSession, folder: str) -> DataFrame:
    """Average of the first three values of each key with at least three rows."""
    head = first_block(keyed_values(spark, folder), ["key"], "seq", "value", 3)
    return head.select("key", "last_seq", (F.col("total") / F.lit(3.0)).alias("average"))


def pair_averages(rows: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """Integer average (toward zero) of each complete pair: key, block, last_seq, average."""
    blocks = count_blocks(rows, ["key"], "seq", "value", 2, chunk_width)
    # Two 64-bit values can add up to more than 64 bits.
    wide = F.expr("cast((cast(values[0] as decimal(20,0)) + values[1]) div 2 as bigint)")
    return blocks.select("key", "block", "last_seq", wide.alias("average"))


def pair_average(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Integer average of every two consecutive values per key."""
    return pair_averages(keyed_values(spark, folder), chunk_width)


def count_window_sum(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Sum of each complete count window of two rows per key."""
    blocks = count_blocks(keyed_values(spark, folder), ["key"], "seq", "value", 2, chunk_width)
    return blocks.select("key", "block", "last_seq", F.col("total").cast("long").alias("total"))


def count_window_max(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Largest value of each complete count window of two rows per key."""
    blocks = count_blocks(keyed_values(spark, folder), ["key"], "seq", "value", 2, chunk_width)
    return blocks.select("key", "block", "last_seq", F.col("peak").alias("max_value"))


def pair_state(rows: DataFrame) -> DataFrame:
    """Per key after all rows: the last complete pair and the open pair.

    Columns: key, latest_seq, latest_average (null without a complete pair),
    pending_count (1 when the row count is odd), pending_sum (the open row's value).
    Only each key's row count and its newest three rows are needed, so no row is numbered.
    """
    return tail_state(key_tail(rows, ["key"], "seq", "value", 3))


def tail_state(tails: DataFrame) -> DataFrame:
    """`pair_state` from each key's row count `rows` and its newest rows `tail`."""
    odd = (F.col("rows") % 2) == 1
    newer = F.when(odd, F.col("tail")[1]).otherwise(F.col("tail")[0])
    has_pair = F.col("rows") >= 2
    return tails.select(
        "key",
        F.when(has_pair, newer["seq"]).alias("latest_seq"),
        F.when(has_pair, F.expr(
            "cast((case when rows % 2 = 1 then cast(tail[1].value as decimal(20,0)) + tail[2].value "
            "else cast(tail[0].value as decimal(20,0)) + tail[1].value end) div 2 as bigint)"
        )).alias("latest_average"),
        F.when(odd, F.lit(1)).otherwise(F.lit(0)).cast("long").alias("pending_count"),
        F.when(odd, F.col("tail")[0]["value"]).alias("pending_sum"),
    )


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """The latest pair average of each key with a complete pair: key, last_seq, average."""
    state = pair_state(keyed_values(spark, folder))
    return state.where(F.col("latest_average").isNotNull()).select(
        "key", F.col("latest_seq").alias("last_seq"), F.col("latest_average").alias("average")
    )


def pending_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The open pair of each key with an odd row count: key, count (1), sum."""
    state = pair_state(keyed_values(spark, folder))
    return state.where(F.col("pending_count") == 1).select(
        "key", F.col("pending_count").alias("count"), F.col("pending_sum").alias("sum")
    )


def pair_peaks(rows: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """The larger of each two consecutive pair averages per key."""
    pairs = pair_averages(rows, chunk_width)
    groups = pairs.groupBy("key", (F.col("block") / 2).cast("long").alias("block")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("last_seq").alias("last_seq"),
        F.max("average").alias("peak"),
    )
    return groups.where(F.col("_n") == 2).drop("_n")


def pair_average_peak(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Socket monitor: pair averages of the accepted lines, then peaks of two averages."""
    return pair_peaks(ingest_pairs(spark, folder), chunk_width)


def pair_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The monitor's state per key: latest pair average and the open pair's count and sum."""
    return pair_state(ingest_pairs(spark, folder)).select(
        "key", "latest_average", "pending_count", "pending_sum"
    )


def expiring_sums(
    rows: DataFrame, ttl_seconds: int = 2, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Running sum per key that restarts when a row comes ttl or more after the previous.

    Three ordered scans: the previous row's time, a running count of restarts (which
    numbers the key's runs), and the running sum within each run.
    """
    prev = previous_value(rows, ["key"], ["seq"], "ts", "_prev_ts", chunk_width)
    gap = F.unix_micros("ts") - F.unix_micros("_prev_ts")
    restart = F.when(F.col("_prev_ts").isNull() | (gap >= ttl_seconds * 1_000_000), 1).otherwise(0)
    runs = running_aggregate(
        prev.withColumn("_restart", restart), ["key"], ["seq"], F.col("_restart"), "_run",
        chunk_width=chunk_width,
    )
    sums = running_aggregate(
        runs, ["key", "_run"], ["seq"], F.col("value"), "total", chunk_width=chunk_width
    )
    return sums.select("seq", "key", "total")


def running_sum_ttl(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Running sum per key whose state expires 2 seconds after the key's last row."""
    return expiring_sums(keyed_values(spark, folder), 2, chunk_width)


def balances(rows: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    """The balance of each key after every row; what would fall below zero is forgotten.

    The balance is the running sum less its lowest point so far, zero included. Both are running
    aggregates that are cut into chunks, so a busy key is spread over many tasks. The sum may
    leave 64 bits on the way; only a balance beyond them is an error.
    """
    wide = "decimal(38,0)"
    summed = running_aggregate(
        rows, ["key"], ["seq"], F.col("value").cast(wide), "_sum", chunk_width=chunk_width, out_type=wide
    )
    sunk = running_aggregate(
        summed, ["key"], ["seq"], -F.col("_sum"), "_depth", how="max", chunk_width=chunk_width, out_type=wide
    )
    balance = F.col("_sum") + F.greatest("_depth", F.lit(0).cast(wide))
    return sunk.select("seq", "key", "value", balance.cast("long").alias("balance"))


def running_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per key, such as stock or prepaid credit, after every booking; never below zero."""
    return balances(ingest_pairs(spark, folder).select("seq", "key", "value"))

def held_levels(rows: DataFrame, capacity: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The level of each key after every row, held between 0 and `capacity`.

    Each row adds its value to the level; what would leave the bounds is lost. A row stands for
    the function min(max(level + change, low), high), and two such functions in a row make
    another one, so the rows of a busy key can be merged in any grouping.
    """
    wide = "decimal(38,0)"
    low, high = F.lit(0).cast(wide), F.lit(capacity).cast(wide)

    def step(change: Column, low: Column, high: Column) -> Column:
        return F.struct(change.cast(wide).alias("change"), low.cast(wide).alias("low"), high.cast(wide).alias("high"))

    def merge(first: Column, then: Column) -> Column:
        held = lambda level: F.least(F.greatest(level + then["change"], then["low"]), then["high"])
        return step(first["change"] + then["change"], held(first["low"]), held(first["high"]))

    folded = running_fold(rows, ["key"], ["seq"], step(F.col("value"), low, high), merge, "_step", block_rows)
    level = F.least(F.greatest("_step.change", "_step.low"), "_step.high")
    return folded.select("seq", "key", "value", level.cast("long").alias("level"))


def running_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Stock per key after every booking, in a store that holds STORE_CAPACITY at most."""
    return held_levels(ingest_pairs(spark, folder).select("seq", "key", "value"), STORE_CAPACITY)


PAIRS_SQL = r"""
WITH split_lines AS (
  SELECT seq, ingest_ts, line, string_split(line, ',') AS p FROM pair_lines
), parsed AS (
  SELECT seq, ingest_ts, line,
    CASE WHEN len(p) >= 2 AND regexp_full_match(p[1], '[ \t]*-?[0-9]+[ \t]*')
         THEN TRY_CAST(trim(p[1], ' ' || chr(9)) AS BIGINT) END AS key,
    CASE WHEN len(p) >= 2 AND regexp_full_match(p[2], '[ \t]*-?[0-9]+[ \t]*')
         THEN TRY_CAST(trim(p[2], ' ' || chr(9)) AS BIGINT) END AS value
  FROM split_lines
), pairs AS (
  SELECT seq, ingest_ts, key, value FROM parsed WHERE key IS NOT NULL AND value IS NOT NULL
)
"""
INGEST_PAIRS_SQL = PAIRS_SQL + "SELECT * FROM pairs"
PAIR_LINE_REJECTS_SQL = PAIRS_SQL + (
    "SELECT seq, ingest_ts, line FROM parsed WHERE key IS NULL OR value IS NULL"
)
RUNNING_BALANCE_SQL = PAIRS_SQL + """
, sums AS (SELECT *, sum(value) OVER (PARTITION BY key ORDER BY seq) AS total FROM pairs)
SELECT seq, key, value, total - least(0, min(total) OVER (PARTITION BY key ORDER BY seq)) AS balance
FROM sums"""
RUNNING_STOCK_SQL = PAIRS_SQL + f"""
, booked AS (
  SELECT seq, key, value, list(value::HUGEINT) OVER (PARTITION BY key ORDER BY seq) AS so_far FROM pairs
)
SELECT seq, key, value,
       list_reduce(list_prepend(0::HUGEINT, so_far),
                   lambda level, change: greatest(0, least({STORE_CAPACITY}, level + change)))::BIGINT AS level
FROM booked"""
GROUPED_SUM_SQL = "SELECT key, sum(value)::BIGINT AS total FROM keyed_values GROUP BY key"
RUNNING_REDUCE_SQL = """
SELECT seq, key, sum(value) OVER (PARTITION BY key ORDER BY seq) AS total FROM keyed_values"""
RUNNING_CONCAT_SQL = """
SELECT seq, key, 'Contains：' || string_agg(CAST(value AS VARCHAR), ' and ')
       OVER (PARTITION BY key ORDER BY seq) AS text
FROM keyed_values"""
NUMBERED_SQL = """
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY seq) - 1 AS idx FROM {source}
)
"""
BLOCK_AVERAGE_SQL = NUMBERED_SQL.format(source="keyed_values") + """
SELECT key, idx // 3 AS block, max(seq) AS last_seq, sum(value) / 3.0 AS average
FROM numbered GROUP BY key, idx // 3 HAVING count(*) = 3"""
FIRST_N_AVERAGE_SQL = NUMBERED_SQL.format(source="keyed_values") + """
SELECT key, max(seq) AS last_seq, sum(value) / 3.0 AS average
FROM numbered WHERE idx < 3 GROUP BY key HAVING count(*) = 3"""
PAIR_BLOCKS_SQL = """
, pair_blocks AS (
  SELECT key, idx // 2 AS block, max(seq) AS last_seq, sum(value) AS total,
         max(value) AS max_value,
         CAST(trunc(sum(value) / 2) AS BIGINT) AS average
  FROM numbered GROUP BY key, idx // 2 HAVING count(*) = 2
)
"""
PAIR_AVERAGE_SQL = NUMBERED_SQL.format(source="keyed_values") + PAIR_BLOCKS_SQL + (
    "SELECT key, block, last_seq, average FROM pair_blocks"
)
COUNT_WINDOW_SUM_SQL = NUMBERED_SQL.format(source="keyed_values") + PAIR_BLOCKS_SQL + (
    "SELECT key, block, last_seq, total FROM pair_blocks"
)
COUNT_WINDOW_MAX_SQL = NUMBERED_SQL.format(source="keyed_values") + PAIR_BLOCKS_SQL + (
    "SELECT key, block, last_seq, max_value FROM pair_blocks"
)
LATEST_PER_KEY_SQL = NUMBERED_SQL.format(source="keyed_values") + PAIR_BLOCKS_SQL + """
SELECT key, arg_max(last_seq, block) AS last_seq, arg_max(average, block) AS average
FROM pair_blocks GROUP BY key"""
PENDING_BLOCKS_SQL = """
SELECT key, 1::BIGINT AS count, arg_max(value, seq) AS sum FROM keyed_values
GROUP BY key HAVING count(*) % 2 = 1"""
PAIR_AVERAGE_PEAK_SQL = (
    PAIRS_SQL + NUMBERED_SQL.replace("WITH", ",").format(source="pairs") + PAIR_BLOCKS_SQL + """
SELECT key, block // 2 AS block, max(last_seq) AS last_seq, max(average) AS peak
FROM pair_blocks GROUP BY key, block // 2 HAVING count(*) = 2"""
)
PAIR_STATE_SNAPSHOT_SQL = (
    PAIRS_SQL + NUMBERED_SQL.replace("WITH", ",").format(source="pairs") + PAIR_BLOCKS_SQL + """
SELECT k.key, p.latest_average, CAST(k.n % 2 AS BIGINT) AS pending_count,
       CASE WHEN k.n % 2 = 1 THEN k.last_value END AS pending_sum
FROM (SELECT key, count(*) AS n, arg_max(value, seq) AS last_value FROM pairs GROUP BY key) k
LEFT JOIN (SELECT key, arg_max(average, block) AS latest_average FROM pair_blocks GROUP BY key) p
  ON k.key = p.key"""
)
RUNNING_SUM_TTL_SQL = """
WITH marked AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER w) >= 2000000 THEN 1 ELSE 0 END AS restart
  FROM keyed_values WINDOW w AS (PARTITION BY key ORDER BY seq)
), runs AS (
  SELECT *, sum(restart) OVER (PARTITION BY key ORDER BY seq) AS run FROM marked
)
SELECT seq, key, sum(value) OVER (PARTITION BY key, run ORDER BY seq) AS total FROM runs"""

KEY_BURST_TOTALS_SQL = RUNNING_SUM_TTL_SQL[:RUNNING_SUM_TTL_SQL.index("SELECT seq, key, sum")] + """
SELECT key, min(seq) AS first_seq, max(seq) AS last_seq, arg_min(ts, seq) AS burst_start,
       arg_max(ts, seq) AS burst_end, count(*) AS rows, sum(value) AS total
FROM runs GROUP BY key, run"""
KEY_STATISTICS_SQL = """
SELECT seq, key, sum(value) OVER w AS total,
       'Contains：' || string_agg(CAST(value AS VARCHAR), ' and ') OVER w AS text,
       CASE WHEN count(*) OVER w = 3 THEN sum(value) OVER w / 3.0 END AS first_average,
       CASE WHEN count(*) OVER w % 3 = 0 THEN sum(value) OVER
         (PARTITION BY key ORDER BY seq ROWS 2 PRECEDING) / 3.0 END AS block_average
FROM keyed_values WINDOW w AS (PARTITION BY key ORDER BY seq)"""
PAIR_MONITOR_TEXT_SQL = f"""
SELECT last_seq, '(' || key || ',' || peak || ')' AS line FROM ({PAIR_AVERAGE_PEAK_SQL}) peaks"""
