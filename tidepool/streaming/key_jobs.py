"""Per-key statistics as streams that carry one short summary per key between batches.

Rows are (seq, key, value), and `ts` for bursts. Within a batch rows may come in any order;
across batches a key's rows must arrive in seq order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.operators.ranking import top_n
from tidepool.operators.scan import previous_value, running_aggregate, running_text
from tidepool.plans.keyed import CONTAINS, tail_state
from tidepool.streaming.carried import CarriedJob

SEPARATOR = " and "


def _with_carried(rows: DataFrame, carried: DataFrame | None) -> DataFrame:
    fresh = rows.withColumn("is_new", F.lit(True))
    return fresh if carried is None else fresh.unionByName(carried.withColumn("is_new", F.lit(False)))


def running_totals() -> CarriedJob:
    """The running sum after every row: seq, key, total. Carries each key's last total."""

    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        rows = _with_carried(batch.select("seq", "key", "value"), carried)
        return running_aggregate(rows, ["key"], ["seq"], F.col("value"), "total")

    return CarriedJob(
        combine,
        results=lambda rows: rows.where("is_new").select("seq", "key", "total"),
        carry=lambda rows: rows.groupBy("key").agg(
            F.max("seq").alias("seq"), F.max_by("total", "seq").alias("value")
        ),
    )


def key_statistics() -> CarriedJob:
    """Four statistics after every row: seq, key, total, text, first_average, block_average.

    `total` is the running sum and `text` lists all values so far; `first_average` stands on
    the third row of a key only, `block_average` on every third. One row carried per key
    stands for all its earlier rows: their sum, count and text.
    """

    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        rows = _with_carried(batch.select(
            "seq", "key", "value", F.lit(1).cast("long").alias("rows"),
            F.col("value").cast("string").alias("piece"),
        ), carried)
        summed = running_aggregate(rows, ["key"], ["seq"], F.col("value"), "total")
        counted = running_aggregate(summed, ["key"], ["seq"], F.col("rows"), "position")
        return running_text(counted, ["key"], ["seq"], F.col("piece"), "text", SEPARATOR)

    def results(rows: DataFrame) -> DataFrame:
        newest = F.split(F.substring_index("text", SEPARATOR, -3), SEPARATOR)
        added = F.aggregate(
            newest, F.lit(0).cast("decimal(38,0)"),
            lambda total, v: (total + v.cast("decimal(19,0)")).cast("decimal(38,0)"),
        )
        average = added.cast("double") / 3
        return rows.where("is_new").select(
            "seq", "key", "total", F.concat(F.lit(CONTAINS), "text").alias("text"),
            F.when(F.col("position") == 3, average).alias("first_average"),
            F.when(F.col("position") % 3 == 0, average).alias("block_average"),
        )

    def carry(rows: DataFrame) -> DataFrame:
        last = rows.groupBy("key").agg(
            F.max_by(F.struct("seq", "total", "position", "text"), "seq").alias("_l")
        )
        return last.select(
            "_l.seq", "key", F.col("_l.total").alias("value"), F.col("_l.position").alias("rows"),
            F.col("_l.text").alias("piece"),
        )

    return CarriedJob(combine, results, carry)


def _blocks(n: int, results) -> CarriedJob:
    # Carried are each key's newest n - 1 rows. The oldest of them counts for all rows before
    # it as well, so a running sum of `weight` numbers the rows of a key from its first on.
    # A finished block cannot come out again: at most n - 1 of its rows are carried.
    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        rows = _with_carried(
            batch.select("seq", "key", "value", F.lit(1).cast("long").alias("weight")), carried
        )
        return running_aggregate(rows, ["key"], ["seq"], F.col("weight"), "position")

    def complete(rows: DataFrame) -> DataFrame:
        blocks = rows.groupBy("key", F.expr(f"(position - 1) div {n}").alias("block")).agg(
            F.max("seq").alias("last_seq"),
            F.array_sort(F.collect_list(F.struct("seq", "value"))).alias("_rows"),
        )
        wide = F.transform("_rows", lambda r: r["value"].cast("decimal(20,0)"))
        return blocks.where(F.size("_rows") == n).withColumn("values", wide)

    def carry(rows: DataFrame) -> DataFrame:
        newest = top_n(rows, ["key"], [F.col("seq").desc()], n - 1, "_age")
        weight = F.when(F.col("_age") == n - 1, F.col("position")).otherwise(1)
        return newest.select("seq", "key", "value", weight.alias("weight"))

    return CarriedJob(combine, lambda rows: results(complete(rows)), carry)


def block_averages() -> CarriedJob:
    """The average of each complete block of three values: key, block, last_seq, average."""
    average = "double(values[0] + values[1] + values[2]) / 3 as average"
    return _blocks(3, lambda b: b.selectExpr("key", "block", "last_seq", average))


def pair_peaks() -> CarriedJob:
    """The larger of each two consecutive pair averages: key, block, last_seq, peak."""
    peak = "greatest((values[0] + values[1]) div 2, (values[2] + values[3]) div 2) as peak"
    return _blocks(4, lambda b: b.selectExpr("key", "block", "last_seq", peak))


def pair_state(carried: DataFrame) -> DataFrame:
    """The latest pair average and the open pair of each key, from what `pair_peaks` carries."""
    newest_first = F.reverse(F.array_sort(F.collect_list(F.struct("seq", "value"))))
    tails = carried.groupBy("key").agg(F.sum("weight").alias("rows"), newest_first.alias("tail"))
    return tail_state(tails).select("key", "latest_average", "pending_count", "pending_sum")


def bursts(idle_seconds: int = 2, disorder_seconds: int = 3600) -> CarriedJob:
    """The total of each burst of a key, which ends `idle_seconds` after the key's last row.

    Columns: key, first_seq, last_seq, burst_start, burst_end, rows, total. A burst is emitted
    once, when a later row of its key starts another or when no row to come can belong to it;
    only the others are carried. Times may go back: rows up to `disorder_seconds` older than
    the newest one read still find their burst, however the input is cut into batches.
    """
    idle, disorder = idle_seconds * 1_000_000, disorder_seconds * 1_000_000
    columns = ["key", "first_seq", "last_seq", "burst_start", "burst_end", "rows", "total"]

    def combine(batch: DataFrame, carried: DataFrame | None) -> DataFrame:
        rows = batch.select(
            "key", F.col("seq").alias("first_seq"), F.col("seq").alias("last_seq"),
            F.col("ts").alias("burst_start"), F.col("ts").alias("burst_end"),
            F.lit(1).cast("long").alias("rows"), F.col("value").alias("total"),
        )
        if carried is not None:
            rows = rows.unionByName(carried)
        newest = rows.agg(F.max(F.unix_micros("burst_end"))).first()[0]
        before = previous_value(rows, ["key"], ["last_seq"], "burst_end", "_before")
        gap = F.unix_micros("burst_start") - F.unix_micros("_before")
        numbered = running_aggregate(
            before.withColumn("_starts", F.when(gap < idle, 0).otherwise(1)),
            ["key"], ["last_seq"], F.col("_starts"), "_burst",
        )
        found = numbered.groupBy("key", "_burst").agg(
            F.min_by("burst_start", "first_seq").alias("burst_start"),
            F.max_by("burst_end", "last_seq").alias("burst_end"),
            F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
            F.sum("rows").alias("rows"), F.sum("total").alias("total"),
        )
        latest = numbered.groupBy("key").agg(F.max("_burst").alias("_latest"))
        expired = F.lit(newest).cast("long") - F.unix_micros("burst_end") >= idle + disorder
        return found.join(latest, "key").select(
            *columns, ((F.col("_burst") == F.col("_latest")) & ~expired).alias("is_open")
        )

    return CarriedJob(
        combine,
        results=lambda found: found.where("not is_open").select(*columns),
        carry=lambda found: found.where("is_open").select(*columns),
        close=lambda carried: carried,
    )
