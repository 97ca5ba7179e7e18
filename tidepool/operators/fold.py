"""Running folds per key with any associative function, parallel within a key.

Running sums and maxima come from Spark's window aggregates (`scan.running_aggregate`). A fold
whose partial results are merged by a function of one's own, such as a level held between two
bounds, has no such aggregate. Here the rows of a key are cut into blocks of equal length.
Each block is merged into one value, the blocks are folded in the same way, and what comes
before a block is put in front of its rows. Within a block each row merges with the row one
place before it, then two, then four, until all rows before it are in.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.blocks import number_rows

BLOCK_ROWS = 1024


def running_fold(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column,
    merge: Callable[[Column, Column], Column], out: str, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add `out` = the `value`s of the key so far, in `order`, merged into one.

    `merge(earlier, later)` takes two values and gives one of the same type. It must be
    associative, but need not be commutative. `order` must tell the rows of a key apart and
    start with a whole number.
    """
    numbered = number_rows(df.withColumn("_value", value), keys, order, "_at")
    numbered = numbered.withColumn("_at", F.col("_at") - 1)
    longest = df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0
    folded = _fold(numbered, keys, merge, longest, block_rows)
    return folded.withColumnRenamed("_value", out).drop("_at")


def _fold(
    rows: DataFrame, keys: Sequence[str], merge: Callable[[Column, Column], Column], longest: int, block_rows: int
) -> DataFrame:
    """`rows` with _value folded in order of _at, which counts the rows of a key from 0."""
    block = F.floor(F.col("_at") / block_rows).cast("long")
    blocks = rows.withColumn("_block", block).withColumn("_is_row", F.lit(True))
    if longest > block_rows:
        ordered = F.array_sort(F.collect_list(F.struct("_at", "_value")))
        merged = F.reduce(
            F.slice("_own", 2, block_rows), F.element_at("_own", 1)["_value"], lambda a, r: merge(a, r["_value"])
        )
        totals = blocks.groupBy(*keys, "_block").agg(ordered.alias("_own")).select(
            *keys, F.col("_block").alias("_at"), merged.alias("_value")
        )
        before = _fold(totals, keys, merge, -(-longest // block_rows), block_rows).select(
            *keys, (F.col("_at") + 1).alias("_block"), ((F.col("_at") + 1) * block_rows - 1).alias("_at"),
            "_value", F.lit(False).alias("_is_row"),
        )
        blocks = blocks.unionByName(before, allowMissingColumns=True)
    within = Window.partitionBy(*keys, "_block").orderBy("_at")
    distance = 1
    while distance <= min(block_rows, longest):
        earlier = F.col("_earlier")
        blocks = blocks.withColumn("_earlier", F.lag(F.struct("_value"), distance).over(within)).withColumn(
            "_value", F.when(earlier.isNull(), F.col("_value")).otherwise(merge(earlier["_value"], F.col("_value")))
        )
        distance *= 2
    return blocks.where("_is_row").drop("_earlier", "_block", "_is_row")
