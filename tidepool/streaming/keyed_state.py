"""Per-key stateful stream processors (`transformWithStateInPandas`).

Each processor sees, per micro-batch, the new rows of one key, sorts them by seq (arrival
order), folds them into the key's value state and emits one row per result. The time mode
is "None": every row is taken, however late, as the keyed statistics require.

Processors:
* `RunningTotal`: running sum after every row; with `ttl_seconds`, the sum restarts when a
  row comes that long or longer (event time) after the key's previous row.

A key's rows of one micro-batch are processed by one task, so the size of a micro-batch
(`maxFilesPerTrigger`) bounds the work a hot key puts on a single task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

INT64_MAX = 2**63 - 1


def _batch(rows: Iterator[pd.DataFrame]) -> pd.DataFrame:
    pdf = pd.concat(list(rows), ignore_index=True)
    order = ["seq", "pos"] if "pos" in pdf.columns else ["seq"]
    return pdf.sort_values(order, kind="stable")


def _checked(total: int) -> int:
    if not -INT64_MAX - 1 <= total <= INT64_MAX:
        raise OverflowError("64-bit running sum overflow")
    return total


class RunningTotal(StatefulProcessor):
    def __init__(self, ttl_seconds: float | None = None, passthrough: tuple[str, ...] = ()):
        self.ttl_us = None if ttl_seconds is None else int(ttl_seconds * 1_000_000)
        self.passthrough = passthrough

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("running", "total long, last_ts_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _batch(rows)
        total, last = self.state.get() if self.state.exists() else (0, None)
        stamps = (
            pd.to_datetime(pdf["ts"], utc=True).astype("int64") // 1000
            if self.ttl_us is not None else None
        )
        out = []
        for i, value in enumerate(pdf["value"].tolist()):
            if self.ttl_us is not None:
                ts = int(stamps.iloc[i])
                if last is not None and ts - last >= self.ttl_us:
                    total = 0
                last = ts
            total = _checked(total + int(value))
            out.append(total)
        self.state.update((total, last))
        result = {"seq": pdf["seq"].to_numpy()}
        result.update({c: pdf[c].to_numpy() for c in self.passthrough})
        result.update({"key": key[0], "total": out})
        yield pd.DataFrame(result)

    def close(self) -> None:
        pass


def running_totals(
    rows: DataFrame, ttl_seconds: float | None = None, key: str = "key",
    passthrough: tuple[str, ...] = (),
) -> DataFrame:
    """Stream of (seq, passthrough..., <key>, total): the running sum per key after every
    row; `passthrough` columns of the input row are carried along."""
    key_type = rows.schema[key].dataType.simpleString()
    keyed = rows.withColumnRenamed(key, "key") if key != "key" else rows
    carried = "".join(
        f"{c} {rows.schema[c].dataType.simpleString()}, " for c in passthrough
    )
    totals = keyed.groupBy("key").transformWithStateInPandas(
        statefulProcessor=RunningTotal(ttl_seconds, passthrough),
        outputStructType=f"seq long, {carried}key {key_type}, total long",
        outputMode="Append",
        timeMode="None",
    )
    return totals.withColumnRenamed("key", key) if key != "key" else totals


def running_counts(occurrences: DataFrame, key: str) -> DataFrame:
    """Stream of (seq, pos, <key>, count): occurrences of each key so far, per occurrence."""
    rows = occurrences.select("seq", "pos", F.col(key).alias("_k"), F.lit(1).cast("long").alias("value"))
    counted = rows.groupBy("_k").transformWithStateInPandas(
        statefulProcessor=RunningTotal(passthrough=("pos",)),
        outputStructType="seq long, pos int, key string, total long",
        outputMode="Append",
        timeMode="None",
    )
    return counted.select("seq", "pos", F.col("key").alias(key), F.col("total").alias("count"))
