"""Count windows: consecutive blocks of n rows per key, in a key's row order.

Block numbers come from a skew-safe running count (`scan.running_aggregate`), so a hot key
is numbered in parallel; the per-block aggregate is then an ordinary grouped aggregate on
(key, block), whose groups hold n rows each. Only complete blocks are emitted: a partial
last block never fires.

Operators that need only the first or last rows of a key (`first_block`, `key_tail`) do not
number every row: they use a per-key top-k, which Spark limits inside each task before the
shuffle, plus a row count per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ranking import top_n
from tidepool.operators.scan import DEFAULT_CHUNK_WIDTH, running_aggregate


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str = "row_index",
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Add the 1-based position of each row within its key."""
    return running_aggregate(df, keys, order, F.lit(1), out, how="count", chunk_width=chunk_width)


def count_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    value: str,
    n: int,
    chunk_width: int = DEFAULT_CHUNK_WIDTH,
) -> DataFrame:
    """Complete blocks of n rows per key: keys..., block, last_seq, total, peak, values.

    `block` is 0-based, `last_seq` is `order` of the block's n-th row, `total` the sum and
    `peak` the largest value; `values` holds the block's values in order.
    """
    numbered = number_rows(df, keys, [order], "_idx", chunk_width)
    blocks = numbered.groupBy(*keys, ((F.col("_idx") - 1) / n).cast("long").alias("block")).agg(
        F.count(F.lit(1)).alias("_size"),
        F.max(order).alias("last_seq"),
        F.sum(F.col(value).cast("decimal(38,0)")).alias("total"),
        F.max(value).alias("peak"),
        F.transform(F.array_sort(F.collect_list(F.struct(order, value))), lambda r: r[value])
        .alias("values"),
    )
    return blocks.where(F.col("_size") == n).drop("_size")


def first_block(
    df: DataFrame, keys: Sequence[str], order: str, value: str, n: int
) -> DataFrame:
    """The first n rows of every key with at least n rows: keys..., last_seq, total."""
    head = top_n(df, keys, [F.col(order).asc()], n, "_pos")
    return (
        head.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("_size"),
            F.max(order).alias("last_seq"),
            F.sum(F.col(value).cast("decimal(38,0)")).alias("total"),
        )
        .where(F.col("_size") == n)
        .drop("_size")
    )


def key_tail(
    df: DataFrame, keys: Sequence[str], order: str, value: str, depth: int
) -> DataFrame:
    """Per key: `rows` (row count) and `tail`, the last `depth` (order, value) newest first."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    last = top_n(df, keys, [F.col(order).desc()], depth, "_pos")
    tails = last.groupBy(*keys).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_pos", order, value))),
            lambda r: F.struct(r[order].alias("seq"), r[value].alias("value")),
        ).alias("tail")
    )
    return counts.join(tails, list(keys))
