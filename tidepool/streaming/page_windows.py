"""Page views per event-time window as a stream: each window comes out once, when it closes.

Carried between batches are the counts of windows still open and the newest event time read.
A row counts in those of its windows that had not closed when it arrived: windows whose end
is later than the newest event time before it, less the delay. What came before a row is
decided by line (`seq`) or by landed log file (`file_name`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.scan import global_running_max
from tidepool.operators.windows import micros, pane_counts, pane_windows
from tidepool.streaming.carried import CarriedJob

#: Length of a log file's name up to its day, such as access-20260302.
DAY_NAME = 15


def newest_before_line(events: DataFrame) -> DataFrame:
    """Add `high_water`: the newest event time of all lines before this one, by seq."""
    return global_running_max(events, "seq", "event_time", "high_water")


def newest_before_file(events: DataFrame) -> DataFrame:
    """Add `high_water`: the newest event time of all files landed before this line's file.

    The files of one day land together, days in the order of their names. There is one row
    per day to put in order. A day's files must all be read in one micro-batch.
    """
    name = F.substring_index("file_name", "/", -1)
    named = events.withColumn("_file", F.substring(name, 1, DAY_NAME))
    earlier = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    marks = named.groupBy("_file").agg(F.max("event_time").alias("_newest")).select(
        "_file", F.max("_newest").over(earlier).alias("high_water")
    )
    return named.join(F.broadcast(marks), "_file").drop("_file")


def page_windows(
    arrival, size: str, slide: str, rank=None, delay: str = "10 seconds"
) -> CarriedJob:
    """Views per url and window over parsed log rows; `rank`, if given, ranks the
    urls of the windows that close, from their panes. `arrival` is one of the two functions above."""
    width, step = micros(size), micros(slide)

    def counts(panes: DataFrame) -> DataFrame:
        return rank(panes, size, slide) if rank else pane_windows(panes, ["url"], size, slide)

    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        newest = batch.agg(F.max(F.unix_micros("event_time"))).first()[0]
        rows = arrival(batch)
        if carried is not None:
            before = carried.agg(F.max("newest")).first()[0]
            newest = max((t for t in (newest, before) if t is not None), default=None)
            seen = F.timestamp_micros(F.lit(before).cast("long"))
            rows = rows.withColumn("high_water", F.greatest("high_water", seen))
        panes = pane_counts(rows, "event_time", ["url"], size, slide, None, "high_water", delay)
        if carried is not None:
            panes = panes.unionByName(carried.where("url is not null").drop("newest"))
        # The row without a url keeps the newest time when no window is open.
        mark = batch.sparkSession.range(1).select(
            F.lit(None).cast("string").alias("url"), F.lit(0).cast("long").alias("_pane"),
            F.lit(0).cast("long").alias("_first"), F.lit(0).cast("long").alias("_n"),
        )
        return panes.unionByName(mark).withColumn("newest", F.lit(newest).cast("long"))

    def first_open() -> Column:
        past = F.floor((F.col("newest") - micros(delay) - width) / step)
        return F.coalesce(past + 1, F.col("_first"))

    def closed(panes: DataFrame) -> DataFrame:
        ended = panes.where("url is not null").withColumn(
            "_pane", F.least("_pane", first_open() - 1)
        )
        return counts(ended.where("_first <= _pane"))

    def still_open(panes: DataFrame) -> DataFrame:
        left = panes.withColumn("_first", F.greatest("_first", first_open()))
        return left.where("url is null or _first <= _pane")

    return CarriedJob(
        combine, closed, still_open,
        close=lambda carried: counts(carried.where("url is not null").drop("newest")),
    )
