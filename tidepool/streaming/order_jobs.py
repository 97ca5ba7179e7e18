"""Clicks and orders as live streams: window and interval join, attribution, abandoned clicks.

All take message-log records and put a watermark on each topic, `delay` behind its newest
message; the slower topic decides. A record at or behind the watermark comes too late and is
dropped, and what can't be matched any more leaves the state.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tidepool.operators.windows import micros
from tidepool.plans import messages
from tidepool.streaming.runner import start_to_parquet, use_rocksdb_state

WINDOW = "10 seconds"
MINUTE = 60_000
#: Keys among which waiting rows are dealt; a running stream's checkpoint depends on it.
STATE_KEYS = 48
HELD = ["waits", "merchandise_id", "stretch", "at", "partition", "offset", "detail"]
CLICK_FIELDS = {**messages.CLICK_FIELDS, "userId": "user_id"}
SETTLED = (
    "merchandise_id string, partition int, offset long, at long, detail string, matches long, "
    "match_partition int, match_offset long, match_at long"
)


def identified(records: DataFrame, fields: dict[str, str], delay: str) -> DataFrame:
    """Accepted messages with a merchandise id, under a watermark."""
    rows = messages.decode(records, fields).where("accepted and merchandise_id is not null")
    return rows.withWatermark("timestamp", delay)


def quarantine(clicks: DataFrame, orders: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Start writing the messages of both topics that are not JSON objects to `path`."""
    rejects = clicks.unionByName(orders)
    rejects = messages.decode(rejects, {}).where("not accepted").drop("accepted")
    return start_to_parquet(rejects, path, checkpoint)


def window_join(clicks: DataFrame, orders: DataFrame, delay: str = "10 seconds", how: str = "inner") -> DataFrame:
    """Clicks joined with the orders of the same merchandise in the same 10-second window.

    `how` may also be left_outer, right_outer or full_outer: a row without a match then comes out
    once, padded with nulls, when its window closes.
    """

    def side(records: DataFrame, fields: dict[str, str], name: str, *more: str) -> DataFrame:
        return identified(records, fields, delay).select(
            F.window("timestamp", WINDOW).alias(f"{name}_window"), F.col("merchandise_id").alias(f"{name}_merchandise"),
            F.col("partition").alias(f"{name}_partition"), F.col("offset").alias(f"{name}_offset"),
            F.unix_micros("timestamp").alias(f"{name}_at"), *more,
        )

    c = side(clicks, messages.CLICK_FIELDS, "click")
    o = side(orders, messages.ORDER_FIELDS, "order", "price", "coupon_money", "rebate_amount")
    same = (F.col("click_merchandise") == F.col("order_merchandise")) & (F.col("click_window") == F.col("order_window"))
    pairs = c.join(o, same, how)
    window = F.coalesce("click_window", "order_window")
    merchandise = F.coalesce("click_merchandise", "order_merchandise")
    return pairs.select(
        window["start"].alias("window_start"), window["end"].alias("window_end"), merchandise.alias("merchandise_id"),
        "click_partition", "click_offset", "order_partition", "order_offset", "price", "coupon_money", "rebate_amount",
        F.array_join(F.array(merchandise, "price", "coupon_money", "rebate_amount"), "\t", "").alias("line"),
        F.timestamp_micros("click_at").alias("click_time"), F.timestamp_micros("order_at").alias("order_time"),
    )


def interval_join(clicks: DataFrame, orders: DataFrame, delay: str = "10 seconds", within: str = "10 minutes") -> DataFrame:
    """Clicks paired with the orders of the same merchandise from then on until `within` later.

    With a range of time and both watermarks known, Spark frees each row when no partner can come.
    """
    c = identified(clicks, messages.CLICK_FIELDS, delay).select(
        "merchandise_id", F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"),
        F.col("timestamp").alias("click_time"),
    )
    o = identified(orders, messages.ORDER_FIELDS, delay).select(
        F.col("merchandise_id").alias("ordered_id"), F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"), F.col("timestamp").alias("order_time"),
    )
    return c.join(o, F.expr(
        f"merchandise_id = ordered_id and order_time >= click_time and order_time <= click_time + interval {within}"
    )).drop("ordered_id")


def join_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The clicks and orders that a stopped `window_join` still holds, from its saved state.

    Columns: side, partition, offset, timestamp, merchandise_id, window_start and window_end.
    """

    def side(name: str, which: str) -> DataFrame:
        state = spark.read.format("statestore").option("joinSide", which).load(checkpoint).select("value.*")
        return state.select(
            F.lit(name).alias("side"), F.col(f"{name}_partition").alias("partition"),
            F.col(f"{name}_offset").alias("offset"), F.timestamp_micros(f"{name}_at").alias("timestamp"),
            F.col(f"{name}_merchandise").alias("merchandise_id"),
            F.col(f"{name}_window.start").alias("window_start"), F.col(f"{name}_window.end").alias("window_end"),
        )

    return side("click", "left").unionByName(side("order", "right"))


class SavedRows(list):
    """What `Settling` holds for a key, with its timers, as one value of the stream's state."""

    SCHEMA = "held array<binary>, timers array<long>"

    def __init__(self, state: GroupState):
        held, timers = state.get if state.exists else ([], [])
        super().__init__(held)
        self.state, self.timers = state, list(timers)

    def getListState(self, name: str, schema: str) -> SavedRows:
        return self

    def exists(self) -> bool:
        return bool(self)

    def get(self) -> Iterator[tuple[bytes]]:
        return ((rows,) for rows in self)

    def appendValue(self, value: tuple[bytes]) -> None:
        self.append(value[0])

    def put(self, values: list[tuple[bytes]]) -> None:
        self[:] = [rows for rows, in values]

    def registerTimer(self, at: int) -> None:
        self.timers.append(at)

    def getCurrentWatermarkInMs(self) -> int:
        return self.state.getCurrentWatermarkMs()

    def expired(self) -> bool:
        """Take away the timers that the watermark has reached; whether there were any."""
        left = [at for at in self.timers if at > self.getCurrentWatermarkInMs()]
        found, self.timers = len(left) < len(self.timers), left
        return found

    def save(self) -> None:
        if self:
            self.state.update((list(self), self.timers))
            self.state.setTimeoutTimestamp(min(self.timers))
        elif self.state.exists:
            self.state.remove()


class Settling:
    """Holds rows until the time is up for anything that could match them.

    A row at time t matches those of the other side from t - before to t + after that have the same
    merchandise and stretch of time. A key stands for many of these, whose rows are saved and
    settled together: what comes in a batch is one entry of the state.
    """

    def __init__(self, before: int, after: int, width: int):
        self.before, self.after, self.width = before, after, width

    def advance(self, key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """Hold a key's new rows, and give those whose time is up."""
        saved = SavedRows(state)
        self.init(saved)
        yield from self.handleInputRows(key, (batch for batch in batches if len(batch)), saved)
        while saved.expired():
            yield from self.handleExpiredTimer(key, saved, None)
        saved.save()

    def init(self, handle: SavedRows) -> None:
        self.handle = handle
        self.held = handle.getListState("held", "rows binary")

    def _free_at(self, rows: pd.DataFrame) -> pd.Series:
        """When the time of each row is up: nothing that waits or is yet to come can need it."""
        return rows["at"] + np.where(rows["waits"], self.after, self.before + self.after)

    def _wake(self, rows: pd.DataFrame) -> None:
        """Come back when the next waiting row is due, or else when all rows can go."""
        free = self._free_at(rows)
        at = int(free[rows["waits"]].min() if rows["waits"].any() else free.max())
        self.handle.registerTimer(-(-at // 1000 // MINUTE) * MINUTE)

    def _pack(self, rows: pd.DataFrame) -> tuple[bytes]:
        packed = io.BytesIO()
        rows.reset_index(drop=True).to_feather(packed)
        return (packed.getvalue(),)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        for batch in rows:
            self.held.appendValue(self._pack(batch[HELD]))
            self._wake(batch)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentWatermarkInMs() * 1000
        if not self.held.exists():
            return
        rows = pd.concat([pd.read_feather(io.BytesIO(r[0])) for r in self.held.get()], ignore_index=True)
        free = self._free_at(rows) <= now
        if (free & rows["waits"]).any():
            yield self._settled(rows, free & rows["waits"])
        left = rows[~free]
        self.held.clear()
        if len(left):
            self.held.put([self._pack(left)])
            self._wake(left)

    def _settled(self, rows: pd.DataFrame, due: pd.Series) -> pd.DataFrame:
        # One line of numbers for all merchandise and stretches, each with a section of its own.
        section = rows.groupby(["merchandise_id", "stretch"], sort=False).ngroup()
        place = section * 3 * self.width + rows["at"] - (rows["stretch"] - 1) * self.width
        others = rows.assign(place=place)[~rows["waits"]].sort_values(["place", "partition", "offset"])
        own, at = rows[due], place[due].to_numpy()
        first = np.searchsorted(others["place"], at - self.before, "left")
        end = np.searchsorted(others["place"], at + self.after, "right")
        latest = others[["partition", "offset", "at"]].reset_index(drop=True).astype("Int64").reindex(
            np.where(end > first, end - 1, -1)
        )
        return pd.DataFrame({
            "merchandise_id": own["merchandise_id"].array, "partition": own["partition"].array,
            "offset": own["offset"].array, "at": own["at"].array, "detail": own["detail"].array, "matches": end - first,
            "match_partition": latest["partition"].astype("Int32").array,
            "match_offset": latest["offset"].array, "match_at": latest["at"].array,
        })


def settle(waiting: DataFrame, others: DataFrame, before: str | None, after: str | None) -> DataFrame:
    """Each row of `waiting` once, when nothing can match it any more, with its matches.

    Both streams have merchandise_id, partition, offset and timestamp, `waiting` also `detail`.
    Returned are the number of matches and the latest, ties going to the larger partition and
    offset. Rows are dealt to `STATE_KEYS` keys by merchandise and stretch of time, so a popular one
    has many tasks and rare ones share the cost of looking up their state. `applyInPandasWithState`
    keeps its Python workers from batch to batch, so a stream that is often resumed starts quickly.
    """
    use_rocksdb_state(waiting.sparkSession)
    back, ahead = (micros(t) if t else 0 for t in (before, after))
    width = max(back, ahead)
    at = F.unix_micros("timestamp")
    state_key = F.pmod(F.xxhash64("merchandise_id", "stretch"), F.lit(STATE_KEYS)).alias("state_key")
    columns = [state_key, "timestamp", "waits", "merchandise_id", "stretch", at.alias("at"), "partition", "offset", "detail"]
    own = waiting.withColumn("waits", F.lit(True)).withColumn("stretch", F.floor(at / width))
    reach = F.sequence(F.floor((at - ahead) / width), F.floor((at + back) / width))
    other = others.withColumn("waits", F.lit(False)).withColumn("detail", F.lit(None).cast("string")).withColumn(
        "stretch", F.explode(reach)
    )
    return own.select(*columns).unionByName(other.select(*columns)).groupBy(
        "state_key"
    ).applyInPandasWithState(
        Settling(back, ahead, width).advance, SETTLED, SavedRows.SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def attributed_orders(clicks: DataFrame, orders: DataFrame, delay: str = "10 seconds", within: str = "10 minutes") -> DataFrame:
    """Each order with the last click on its merchandise in the ten minutes before it."""
    settled = settle(
        identified(orders, messages.ORDER_FIELDS, delay).withColumn("detail", F.col("order_id")),
        identified(clicks, CLICK_FIELDS, delay), before=within, after=None,
    )
    return settled.select(
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        F.timestamp_micros("at").alias("order_time"), F.col("detail").alias("order_id"), "merchandise_id",
        F.col("matches").alias("clicks"), F.col("match_partition").alias("click_partition"),
        F.col("match_offset").alias("click_offset"), F.timestamp_micros("match_at").alias("click_time"),
    )


def abandoned_clicks(clicks: DataFrame, orders: DataFrame, delay: str = "10 seconds", within: str = "10 minutes") -> DataFrame:
    """Each click that no order of its merchandise follows within ten minutes, when these are up."""
    settled = settle(
        identified(clicks, CLICK_FIELDS, delay).withColumn("detail", F.col("user_id")),
        identified(orders, messages.ORDER_FIELDS, delay), before=None, after=within,
    )
    return settled.where("matches = 0").select(
        "partition", "offset", F.timestamp_micros("at").alias("click_time"), "merchandise_id",
        F.col("detail").alias("user_id"), F.timestamp_micros(F.col("at") + micros(within)).alias("due_at"),
    )
