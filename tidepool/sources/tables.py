"""Reading the input tables.

Every job reads its input through `read_table`, selecting only the columns it needs so the
Parquet scan prunes the rest (`ReadSchema` in the plan shows just those columns).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read table `name` (one Parquet file or folder) from `folder`."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def _split_lines(spark: SparkSession, path: str, line_end: str | None) -> DataFrame:
    """The lines of text files with their file's split and an id that is consecutive within it."""
    reader = spark.read.option("lineSep", line_end) if line_end else spark.read
    return reader.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("_landed"),
        F.col("_metadata.file_block_start").alias("_start"), F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )


def _add_positions(lines: DataFrame, window: WindowSpec, out: str) -> DataFrame:
    """Number lines from 1 by adding the lines of all splits before theirs in `window`.

    Only one row for each split is put in order.
    """
    splits = lines.groupBy("_landed", "file_name", "_start").agg(
        F.min("_id").alias("_first"), F.count("*").alias("_lines")
    )
    earlier = F.sum("_lines").over(window.rowsBetween(Window.unboundedPreceding, -1))
    places = splits.withColumn("_before", F.coalesce(earlier, F.lit(0))).drop("_lines", "_landed")
    number = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return lines.join(places, ["file_name", "_start"]).withColumn(out, number)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of text files as (seq, file_name, line), one row per line.

    `seq` counts the lines of all files from 1, the file that landed first before the others, so
    a line keeps its number when more files land. Large files are read in parallel.
    """
    lines = _add_positions(
        _split_lines(spark, path, None), Window.orderBy("_landed", "file_name", "_start"), "seq"
    )
    return lines.select("seq", "file_name", "line")


def numbered_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of text files: file_name, number (from 1 in each file), line.

    A line has the same file and number on every read, also after more files have landed or
    lines were added to others.
    """
    lines = _add_positions(
        _split_lines(spark, path, "\n"), Window.partitionBy("file_name").orderBy("_start"), "number"
    )
    return lines.select("file_name", "number", "line")


def write_result(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet, replacing an earlier run's output."""
    df.write.mode("overwrite").parquet(path)


def write_text(df: DataFrame, column: str, path: str) -> None:
    """Write one text column as text files, one line per row (multi-line values stay
    whole, so a report block spans its lines)."""
    df.select(df[column].alias("value")).write.mode("overwrite").text(path)
