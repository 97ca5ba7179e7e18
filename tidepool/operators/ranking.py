"""Per-group top-n and the text ranking report.

`top_n` filters `row_number() <= n` directly on the window output, which Spark turns into a
`WindowGroupLimit` on both sides of the shuffle: each task keeps at most n rows per group
before anything is exchanged, so a window with a long tail of keys costs n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first n rows of each group by `order`; `rank_col` is 1..n as bigint."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return ranked.withColumn(rank_col, F.col("_rn").cast("long")).drop("_rn")


def ranking_report(
    ranked: DataFrame,
    group_col: str = "window_end",
    item_col: str = "url",
    count_col: str = "views",
    rank_col: str = "rank",
    rule: str = "=" * 34,
    end_label: str = "窗口结束时间：",
    item_label: str = "页面url=",
    count_label: str = "访问量=",
) -> DataFrame:
    """One text block per group: a rule line, the group end time, one line per rank.

    The labels default to the report's original wording ("window end time", "page url",
    "views", with a full-width colon). The time prints as `yyyy-MM-dd HH:mm:ss.0` in the
    session zone (UTC in the jobs). Every line ends in a newline.
    """
    lines = F.transform(
        F.array_sort(F.collect_list(F.struct(rank_col, item_col, count_col))),
        lambda r: F.format_string(
            f"NO%d: {item_label}%s {count_label}%d\n", r[rank_col], r[item_col], r[count_col]
        ),
    )
    head = F.concat(
        F.lit(rule + "\n" + end_label),
        F.date_format(F.col(group_col), "yyyy-MM-dd HH:mm:ss"),
        F.lit(".0\n"),
    )
    return ranked.groupBy(group_col).agg(F.concat(head, F.array_join(lines, "")).alias("report"))
