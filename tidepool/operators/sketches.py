"""Approximate aggregates for inputs too large to count or rank exactly.

`heavy_hitters` estimates the most frequent items per group with Misra-Gries summaries
(Misra and Gries 1982; mergeability: Agarwal et al., "Mergeable Summaries", PODS 2012).
Each input partition keeps at most `counters` items per group: it counts its rows, and when
a group has more items it subtracts the (counters+1)-th largest count from all and keeps the
positive ones. Summaries of all partitions are then added per (group, item) -- the only
shuffle, at most `counters` rows per partition and group -- and the top items per group are
ranked by `WindowGroupLimit`. Every estimate is at most the true count and at least the true
count minus T / (counters + 1), T being the group's row count.

`distinct_counts` is exact: most groups are so small that a sketch would cost more.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidepool.operators.ranking import top_n


def _summarize(frame: pd.DataFrame, groups: list[str], item: str, counters: int) -> pd.DataFrame:
    counts = frame.groupby(groups + [item], dropna=False, sort=False).size().rename("_n")
    counts = counts.reset_index()
    if counts.empty:
        return counts
    counts = counts.sort_values("_n", ascending=False, kind="stable")
    position = counts.groupby(groups, dropna=False, sort=False).cumcount()
    cut = counts[position == counters][groups + ["_n"]].rename(columns={"_n": "_cut"})
    kept = counts[position < counters].merge(cut, on=groups, how="left")
    kept["_n"] = kept["_n"] - kept["_cut"].fillna(0).astype("int64")
    return kept[kept["_n"] > 0].drop(columns="_cut")


def heavy_hitters(
    df: DataFrame,
    groups: Sequence[str],
    item: str,
    top: int,
    counters: int = 2000,
    count_col: str = "views",
    rank_col: str = "rank",
) -> DataFrame:
    """Up to `top` items per group with estimated counts, ranked by estimate then item."""
    groups = list(groups)
    rows = df.select(*groups, item)
    schema = StructType(
        [rows.schema[c] for c in groups]
        + [rows.schema[item], StructField("_n", LongType(), False)]
    )

    def per_partition(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        summary = _summarize(pd.concat(frames, ignore_index=True), groups, item, counters)
        if len(summary):
            yield summary[groups + [item, "_n"]]

    summaries = rows.mapInPandas(per_partition, schema)
    merged = summaries.groupBy(*groups, item).agg(F.sum("_n").alias(count_col))
    return top_n(merged, groups, [F.col(count_col).desc(), F.col(item).asc()], top, rank_col)


def distinct_counts(df: DataFrame, groups: Sequence[str], col: str, out: str) -> DataFrame:
    """Distinct values of `col` per group, counted by de-duplicating (group, value) pairs."""
    return (
        df.select(*groups, col).distinct()
        .groupBy(*groups).agg(F.count(F.col(col)).alias(out))
    )
