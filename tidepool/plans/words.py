"""Word jobs over lines of prose: tokenizing, word counts, running and windowed counts.

Tokenizers are in `tidepool.functions.text`. Counts are grouped aggregates with partial
aggregation before the shuffle, so frequent words such as `the` cost one counter per task.
The running count of each token occurrence uses the skew-safe ordered scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.text import TOKENIZERS
from tidepool.operators.ranking import top_n
from tidepool.operators.scan import DEFAULT_CHUNK_WIDTH, running_aggregate
from tidepool.operators.windows import tumbling_counts
from tidepool.session import use_utc
from tidepool.sources.tables import read_table, read_text_lines, write_result

TABLE = "text_lines"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, TABLE, ["seq", "ingest_ts", "line"])


def tokens(lines: DataFrame, how: str, keep: tuple[str, ...] = ("seq",)) -> DataFrame:
    """One row per token: keep..., pos (0-based, int), word."""
    exploded = lines.select(*keep, F.posexplode(TOKENIZERS[how](F.col("line"))).alias("pos", "word"))
    return exploded.select(*keep, F.col("pos").cast("int").alias("pos"), "word")


def tokenize_space(spark: SparkSession, folder: str) -> DataFrame:
    """Space-separated tokens with empty tokens kept: seq, pos, word."""
    return tokens(_lines(spark, folder), "space")


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens (ASCII letters, digits, underscore), case kept: seq, pos, word."""
    return tokens(_lines(spark, folder), "words")


def tokenize_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of the lower-cased line: seq, pos, word."""
    return tokens(_lines(spark, folder), "lower")


def counts(lines: DataFrame, how: str) -> DataFrame:
    return tokens(lines, how).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each case-sensitive word token."""
    return counts(_lines(spark, folder), "words")


def run_word_count(spark: SparkSession, text_folder: str, result: str, how: str = "words"):
    """Count the tokens of a folder of text files and write the counts to `result`."""
    lines = read_text_lines(spark, text_folder)
    write_result(counts(lines, how), result)


def word_count_lower(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each lower-cased word token."""
    return counts(_lines(spark, folder), "lower")


def word_count_space(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each space-separated token, the empty token included."""
    return counts(_lines(spark, folder), "space")


def rolling_counts(lines: DataFrame, chunk_width: int = DEFAULT_CHUNK_WIDTH) -> DataFrame:
    occurrences = tokens(lines, "space")
    return running_aggregate(
        occurrences, ["word"], ["seq", "pos"], F.lit(1), "count", how="count",
        chunk_width=chunk_width,
    ).select("seq", "pos", "word", "count")


def rolling_word_count(
    spark: SparkSession, folder: str, chunk_width: int = DEFAULT_CHUNK_WIDTH
) -> DataFrame:
    """Running count of each space token, one row per occurrence in (seq, pos) order."""
    return rolling_counts(_lines(spark, folder), chunk_width)


def windowed_counts(lines: DataFrame, size: str) -> DataFrame:
    words = tokens(lines, "lower", keep=("ingest_ts",))
    return tumbling_counts(words, "ingest_ts", ["word"], size, count_col="count")


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased word counts per 3-second tumbling window of arrival time."""
    return windowed_counts(_lines(spark, folder), "3 seconds")


def hourly_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most frequent lower-cased words per hour of arrival, ties by word."""
    hourly = windowed_counts(_lines(spark, folder), "1 hour")
    ranked = top_n(hourly, ["window_start"], [F.col("count").desc(), F.col("word").asc()], 10)
    return ranked.select("window_start", "window_end", "rank", "word", "count")


_SPACE_TOKENS_SQL = """
WITH tok AS (
  SELECT seq, ingest_ts,
    CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ' '), ' ') END AS words
  FROM text_lines
), occ AS (
  SELECT seq, ingest_ts, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
  FROM tok, range(1, len(words) + 1) r(pos)
)
"""
_WORD_TOKENS_SQL = """
WITH tok AS (
  SELECT seq, ingest_ts,
    list_filter(regexp_split_to_array({line}, '[^A-Za-z0-9_]+'), lambda t: t <> '') AS words
  FROM text_lines
), occ AS (
  SELECT seq, ingest_ts, CAST(pos - 1 AS INTEGER) AS pos, words[pos] AS word
  FROM tok, range(1, len(words) + 1) r(pos)
)
"""
_CASE_SQL = _WORD_TOKENS_SQL.format(line="line")
_LOWER_SQL = _WORD_TOKENS_SQL.format(line="lower(line)")
TOKENIZE_SPACE_SQL = _SPACE_TOKENS_SQL + "SELECT seq, pos, word FROM occ"
TOKENIZE_WORDS_SQL = _CASE_SQL + "SELECT seq, pos, word FROM occ"
TOKENIZE_LOWER_SQL = _LOWER_SQL + "SELECT seq, pos, word FROM occ"
WORD_COUNT_SQL = _CASE_SQL + "SELECT word, count(*) AS count FROM occ GROUP BY word"
WORD_COUNT_LOWER_SQL = _LOWER_SQL + "SELECT word, count(*) AS count FROM occ GROUP BY word"
WORD_COUNT_SPACE_SQL = _SPACE_TOKENS_SQL + "SELECT word, count(*) AS count FROM occ GROUP BY word"
ROLLING_WORD_COUNT_SQL = _SPACE_TOKENS_SQL + """
SELECT seq, pos, word, count(*) OVER (PARTITION BY word ORDER BY seq, pos) AS count FROM occ"""
WINDOWED_WORD_COUNT_SQL = _LOWER_SQL + """
SELECT make_timestamp((epoch_us(ingest_ts) // 3000000) * 3000000) AS window_start,
       make_timestamp((epoch_us(ingest_ts) // 3000000 + 1) * 3000000) AS window_end,
       word, count(*) AS count
FROM occ GROUP BY ALL"""
HOURLY_TOP_WORDS_SQL = _LOWER_SQL + """
, hourly AS (
  SELECT make_timestamp((epoch_us(ingest_ts) // 3600000000) * 3600000000) AS window_start,
         make_timestamp((epoch_us(ingest_ts) // 3600000000 + 1) * 3600000000) AS window_end,
         word, count(*) AS count
  FROM occ GROUP BY ALL
)
SELECT window_start, window_end, rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS rank
  FROM hourly) t WHERE rank <= 10"""
