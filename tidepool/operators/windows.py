"""Event-time windows: tumbling windows and sliding-window counts.

Windows are `[start, start + size)`, aligned to the Unix epoch (UTC), as Spark's `window`.

Sliding counts use panes: rows are first counted per key and slide-sized pane (partial
aggregation before the shuffle, so a hot key costs one counter per pane). A key's count then
stays constant over consecutive windows except where a pane enters or leaves, so each pane
becomes two change points, a running sum over a key's change points gives runs of windows
with one count, and each run is expanded once into its windows. No aggregation runs over the
`size / slide` expanded copies, which is where expanding raw rows (Spark's sliding `window`)
spends its time. A key's change points are bounded by the time span over the slide, not by
the number of rows, so a hot key stays small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.ranking import top_n

#: Blocks of windows whose counts for one key are computed together.
CHUNK_BLOCKS = 24
MICROS = {"second": 1_000_000, "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def micros(duration: str) -> int:
    """'5 seconds', '1 minute', '24 hours' -> microseconds."""
    amount, unit = duration.split()
    return int(amount) * MICROS[unit.lower().rstrip("s")]


def window_bounds(ts: Column, size: str) -> tuple[Column, Column]:
    """Start and end of the tumbling window of `size` that contains `ts`."""
    width = micros(size)
    start = F.timestamp_micros(F.floor(F.unix_micros(ts) / width) * width)
    return start, F.timestamp_micros(F.unix_micros(start) + width)


def tumbling(df: DataFrame, ts: str, size: str) -> DataFrame:
    """Add `window_start` and `window_end` of the tumbling window holding column `ts`."""
    start, end = window_bounds(F.col(ts), size)
    return df.withColumn("window_start", start).withColumn("window_end", end)


def tumbling_counts(
    df: DataFrame, ts: str, keys: Sequence[str], size: str, count_col: str = "views"
) -> DataFrame:
    """Rows per tumbling window and key: window_start, window_end, keys..., count."""
    start, end = window_bounds(F.col(ts), size)
    return (
        df.groupBy(start.alias("window_start"), *keys)
        .agg(F.count(F.lit(1)).alias(count_col))
        .select("window_start", F.timestamp_micros(F.unix_micros("window_start") + micros(size))
                .alias("window_end"), *keys, count_col)
    )


def _panes(df, ts, keys, width, step, weight, high_water, delay):
    per_window = width // step
    amount = F.col(weight) if weight else F.lit(1)
    pane = F.floor(F.unix_micros(F.col(ts)) / step)
    first = pane - (per_window - 1)
    if high_water:
        # window j counts when j * step + width > high_water - delay
        open_from = F.floor((F.unix_micros(F.col(high_water)) - micros(delay) - width) / step) + 1
        first = F.greatest(first, F.coalesce(open_from, first))
    return df.groupBy(*keys, pane.alias("_pane"), first.alias("_first")).agg(
        F.sum(amount).cast("long").alias("_n")
    ).where(F.col("_first") <= F.col("_pane"))


def _chunk_windows(width: int, step: int) -> int:
    """Windows in a chunk: a fixed number of blocks of half a window's length."""
    return max(1, width // step // 2) * CHUNK_BLOCKS


def _chunked(panes: DataFrame, keys: Sequence[str], chunk: int) -> DataFrame:
    """Panes cut at the ends of chunks of windows, those of a key and `_chunk` brought together.

    A key's runs then need only its rows of one chunk, and no further shuffle.
    """
    return panes.select(*keys, "_first", "_pane", "_n", F.explode(F.sequence(
        F.floor(F.col("_first") / chunk), F.floor(F.col("_pane") / chunk)
    )).alias("_chunk")).select(
        *keys, "_chunk", "_n", F.greatest("_first", F.col("_chunk") * chunk).alias("_first"),
        F.least("_pane", (F.col("_chunk") + 1) * chunk - 1).alias("_pane"),
    ).repartition(*keys, "_chunk")


def _runs(panes: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    # A key's count is constant across consecutive windows except where a pane enters
    # (+n at its first window) or leaves (-n after its last). Add the changes up per key in
    # window order: each row is a run of windows [_j, _next) over which the key has the same
    # count. Of several changes at one window only the last has the full sum and a later _next.
    changes = panes.select(
        *keys, F.explode(F.array(
            F.struct(F.col("_first").alias("j"), F.col("_n").alias("d")),
            F.struct((F.col("_pane") + 1).alias("j"), (-F.col("_n")).alias("d")),
        )).alias("_c"),
    ).select(*keys, F.col("_c.j").alias("_j"), F.col("_c.d").alias("_d"))
    along = Window.partitionBy(*keys).orderBy("_j")
    return changes.select(
        *keys, "_j",
        F.sum("_d").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias(count_col),
        F.lead("_j").over(along).alias("_next"),
    ).where((F.col(count_col) > 0) & (F.col("_next") > F.col("_j")))


def _expand(runs: DataFrame, keys: Sequence[str], count_col: str) -> DataFrame:
    return runs.select(
        *keys, count_col, F.explode(F.sequence(F.col("_j"), F.col("_next") - 1)).alias("_w")
    )


def _bounds(df: DataFrame, width: int, step: int, rest: Sequence[str]) -> DataFrame:
    return df.select(
        F.timestamp_micros(F.col("_w") * step).alias("window_start"),
        F.timestamp_micros(F.col("_w") * step + width).alias("window_end"),
        *rest,
    )


def _check(size: str, slide: str) -> tuple[int, int]:
    width, step = micros(size), micros(slide)
    if width % step:
        raise ValueError("window size must be a whole multiple of the slide")
    return width, step


def sliding_counts(
    df: DataFrame,
    ts: str,
    keys: Sequence[str],
    size: str,
    slide: str,
    count_col: str = "views",
    weight: str | None = None,
    high_water: str | None = None,
    delay: str = "10 seconds",
) -> DataFrame:
    """Rows (or the sum of `weight`) per sliding window and key, in pane form.

    Every row falls in `size / slide` windows; windows without rows are not emitted.
    `size` must be a whole multiple of `slide`.

    With `high_water` (a timestamp column: the largest event time seen before the row
    arrived), the row counts only in its windows whose end is after `high_water - delay`:
    the event-time watermark rule of a stream, applied per row. Windows already closed when
    the row arrives do not count it; its later windows do. A null high-water mark drops
    nothing.
    """
    panes = pane_counts(df, ts, keys, size, slide, weight, high_water, delay)
    return pane_windows(panes, keys, size, slide, count_col)


def pane_counts(
    df: DataFrame, ts: str, keys: Sequence[str], size: str, slide: str,
    weight: str | None = None, high_water: str | None = None, delay: str = "10 seconds",
) -> DataFrame:
    """The first half of `sliding_counts`: `_n` rows per key that count in the windows with
    index `_first` to `_pane`. Panes of separate inputs may be unioned."""
    width, step = _check(size, slide)
    return _panes(df, ts, keys, width, step, weight, high_water, delay)


def pane_windows(
    panes: DataFrame, keys: Sequence[str], size: str, slide: str, count_col: str = "views",
) -> DataFrame:
    """The second half of `sliding_counts`: the count of every window and key from panes."""
    width, step = _check(size, slide)
    cut = _chunked(panes, keys, _chunk_windows(width, step))
    counts = _expand(_runs(cut, [*keys, "_chunk"], count_col), keys, count_col)
    return _bounds(counts, width, step, [*keys, count_col])


def leading_windows(
    panes: DataFrame, key: str, size: str, slide: str, n: int, ascending: bool = False,
    count_col: str = "views",
) -> DataFrame:
    """As `pane_windows`, without most counts that are not among the first n of their window.

    First are the largest counts (or the smallest, if `ascending`), ties going to the smaller key.
    All of the first n are kept; `top_n` then picks them.

    Windows are taken in blocks of half a window's length. Where n keys are present throughout a
    block, the worst place that the last of them ever takes there is a bound: no window of the
    block has anything behind it among its first n. Runs behind the bound are left out before
    they are expanded, so a long tail of rare keys costs a few rows each, not one per window.
    """
    width, step = _check(size, slide)
    block = max(1, width // step // 2)
    cut = _chunked(panes, [key], _chunk_windows(width, step))
    place = F.col(count_col) if ascending else -F.col(count_col)
    runs = _runs(cut, [key, "_chunk"], count_col).withColumn("_block", F.explode(F.sequence(
        F.floor(F.col("_j") / block), F.floor((F.col("_next") - 1) / block)
    ))).select(
        key, "_chunk", "_block", count_col, place.alias("_place"),
        F.greatest("_j", F.col("_block") * block).alias("_j"),
        F.least("_next", (F.col("_block") + 1) * block).alias("_next"),
    )
    present = runs.groupBy(key, "_chunk", "_block").agg(
        F.max("_place").alias("_worst"), F.sum(F.col("_next") - F.col("_j")).alias("_windows")
    ).where(F.col("_windows") == block)
    last = top_n(present, ["_block"], [F.col("_worst"), F.col(key)], n, "_rank").where(F.col("_rank") == n)
    # One row for each block of time, however many rows and keys there are.
    bounds = F.broadcast(last.select("_block", F.struct("_worst", key).alias("_bound")))
    ahead = F.struct(F.col("_place").alias("_worst"), key) <= F.col("_bound")
    kept = runs.join(bounds, "_block", "left").where(F.coalesce(ahead, F.lit(True)))
    return _bounds(_expand(kept, [key], count_col), width, step, [key, count_col])
