"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

A plain `sum(v) OVER (PARTITION BY key ORDER BY seq)` sends every row of a key to one task;
a key with a third of the input would then be processed by a single core. These scans cut
each key's rows into chunks of the order column (`chunk_width` consecutive seq values) and
work in two phases:

1. per (key, chunk) a partial aggregate (one row per chunk, combined before the shuffle);
   a window over those chunk rows per key gives each chunk the aggregate of all earlier
   chunks -- its offset;
2. each chunk's offset is added as one extra row sorting before the chunk's rows, and the
   ordinary running window runs per (key, chunk) over the offset row and the rows.

The offset rows are unioned in rather than joined, so phase 2 needs a single exchange of
the rows (by key and chunk) and null keys need no special handling. A hot key's work is
spread over `rows / chunk_width` tasks; its phase-1 window holds one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_WIDTH = 1 << 20

# The whole-table scan has one prefix step over all chunks, so its chunks are smaller:
# 2^16 rows per task, and even 10^12 rows give only ~1.5e7 chunk rows in the prefix step.
GLOBAL_CHUNK_WIDTH = 1 << 16


def _chunked(df: DataFrame, chunk_on: str, width: int) -> DataFrame:
    return df.withColumn("_chunk", F.floor(F.col(chunk_on) / F.lit(width)).cast("long"))


def _with_offsets(chunked: DataFrame, offsets: DataFrame) -> DataFrame:
    """Rows tagged `_off = 0`, plus one `_off = 1` row per chunk that has an offset."""
    rows = chunked.withColumn("_off", F.lit(0))
    extra = offsets.where(F.col("_offset").isNotNull()).withColumn("_off", F.lit(1))
    return rows.unionByName(extra, allowMissingColumns=True)


def _window(keys: Sequence[str], order: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "_chunk").orderBy(F.col("_off").desc(), *order)


def _prior_chunks(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    how: str = "sum",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
    out_type: str = "long",
) -> DataFrame:
    """Add `out` = running `how` ('sum', 'count' or 'max') of `value` per key in `order`.

    `order[0]` must be numeric; it defines the chunks. Rows are tie-broken by the rest of
    `order`. The running value includes the current row.
    """
    part = {"sum": F.sum, "count": F.count, "max": F.max}[how]
    fold = {"sum": F.sum, "count": F.sum, "max": F.max}[how]
    chunked = _chunked(df.withColumn("_v", value), order[0], chunk_width)
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(part("_v").alias("_part"))
    offsets = per_chunk.select(
        *keys, "_chunk", fold("_part").over(_prior_chunks(keys)).alias("_offset")
    )
    # Rows contribute their value (1 for a count); an offset row contributes its offset.
    step = F.lit(1) if how == "count" else F.col("_v")
    both = _with_offsets(chunked, offsets).withColumn(
        "_x", F.when(F.col("_off") == 1, F.col("_offset")).otherwise(
            F.when(F.col("_v").isNotNull(), step)
        )
    )
    running = fold("_x").over(
        _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        both.withColumn(out, running.cast(out_type))
        .where(F.col("_off") == 0)
        .drop("_v", "_x", "_offset", "_chunk", "_off", "_part")
    )


def running_text(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    out: str,
    separator: str,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add `out` = all values of the key so far, in order, joined by `separator`."""
    chunked = _chunked(df.withColumn("_v", value.cast("string")), order[0], chunk_width)
    per_chunk = chunked.groupBy(*keys, "_chunk").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct(*order, "_v"))), lambda r: r["_v"]),
            separator,
        ).alias("_part")
    )
    prior = F.collect_list("_part").over(_prior_chunks(keys))
    offsets = per_chunk.select(
        *keys, "_chunk",
        F.when(F.size(prior) > 0, F.array_join(prior, separator)).alias("_offset"),
    )
    both = _with_offsets(chunked, offsets).withColumn(
        "_x", F.when(F.col("_off") == 1, F.col("_offset")).otherwise(F.col("_v"))
    )
    running = F.array_join(
        F.collect_list("_x").over(
            _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        separator,
    )
    return (
        both.withColumn(out, running).where(F.col("_off") == 0)
        .drop("_v", "_x", "_offset", "_chunk", "_off", "_part")
    )


def previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add `out` = `value` of the key's previous row in `order` (null for the first row)."""
    chunked = _chunked(df, order[0], chunk_width)
    last_of_chunk = chunked.groupBy(*keys, "_chunk").agg(
        F.max_by(F.col(value), F.struct(*order)).alias("_last")
    )
    offsets = last_of_chunk.select(
        *keys, "_chunk",
        F.lag("_last").over(Window.partitionBy(*keys).orderBy("_chunk")).alias("_offset"),
    )
    both = _with_offsets(chunked, offsets).withColumn(
        "_x", F.when(F.col("_off") == 1, F.col("_offset")).otherwise(F.col(value))
    )
    return (
        both.withColumn(out, F.lag("_x").over(_window(keys, order)))
        .where(F.col("_off") == 0)
        .drop("_x", "_offset", "_chunk", "_off", "_last")
    )


def global_running_max(
    df: DataFrame, order: str, value: str, out: str, chunk_width: int = GLOBAL_CHUNK_WIDTH,
    exclusive: bool = True,
) -> DataFrame:
    """Add `out` = largest `value` over all rows before this one in `order` (whole table).

    This is the event-time high-water mark a stream reading the table in `order` has seen
    when the row arrives. The table is cut into chunks of `order`; the maximum per chunk is
    one row per chunk, its prefix maximum is a small window, and the per-row scan runs per
    chunk in parallel. With `exclusive` the row itself is not included.
    """
    chunked = _chunked(df, order, chunk_width)
    per_chunk = chunked.groupBy("_chunk").agg(F.max(value).alias("_part"))
    offsets = per_chunk.select(
        "_chunk",
        F.max("_part").over(
            Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("_offset"),
    )
    both = _with_offsets(chunked, offsets).withColumn(
        "_x", F.when(F.col("_off") == 1, F.col("_offset")).otherwise(F.col(value))
    )
    upto = -1 if exclusive else Window.currentRow
    running = F.max("_x").over(_window([], [order]).rowsBetween(Window.unboundedPreceding, upto))
    return (
        both.withColumn(out, running).where(F.col("_off") == 0)
        .drop("_x", "_offset", "_chunk", "_off", "_part")
    )
