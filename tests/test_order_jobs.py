"""Live joins of two small topics, landed in three parts and stopped after each."""

import datetime as dt
import json
from types import SimpleNamespace

import pandas as pd
import pytest

from tidepool.plans import messages
from tidepool.streaming import order_jobs
from tidepool.streaming.runner import run_until_done, start_to_parquet, state_partitions, stream_folder, use_rocksdb_state

START = dt.datetime(2026, 3, 2, 12, tzinfo=dt.timezone.utc)
SCHEMA = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"


def message(topic, offset, seconds, merchandise):
    value = None if merchandise is None else json.dumps({"merchandiseId": merchandise, "price": "1", "userId": "u"}).encode()
    return topic, 0, offset, START + dt.timedelta(seconds=seconds), None, value


# Made-up messages: by part, (topic, seconds, merchandise). No row is late; c 3000 and o 3000 close all windows.
PARTS = [
    [("c", 1, "a"), ("c", 2, "b"), ("c", 5, None), ("o", 4, "a"), ("o", 8, "x"), ("c", 20, "a")],
    [("c", 40, "a"), ("o", 31, "a"), ("o", 47, "a"), ("o", 48, "a"), ("c", 620, "b")],
    [("o", 602, "b"), ("o", 640, "a"), ("o", 641, "a"), ("c", 3000, "end"), ("o", 3000, "stop")],
]
RECORDS = [[message(t, 100 * i + n, s, m) for n, (t, s, m) in enumerate(part)] for i, part in enumerate(PARTS)]


@pytest.fixture
def run(spark, tmp_path):
    def start(job):
        use_rocksdb_state(spark)
        for i, part in enumerate(RECORDS):
            spark.createDataFrame(part, SCHEMA).write.parquet(f"{tmp_path}/landed/{i}")
            stream = stream_folder(spark, f"{tmp_path}/landed/*", spark.createDataFrame([], SCHEMA).schema)
            with state_partitions(spark, 0):
                out = job(stream.where("topic = 'c'"), stream.where("topic = 'o'"))
                run_until_done(start_to_parquet(out, f"{tmp_path}/table", f"{tmp_path}/checkpoint"))
        return spark.read.parquet(f"{tmp_path}/table")

    return start


def topics(spark):
    rows = spark.createDataFrame([r for part in RECORDS for r in part], SCHEMA)
    clicks = messages.decode(rows.where("topic = 'c'"), messages.CLICK_FIELDS).where("accepted")
    return clicks, messages.decode(rows.where("topic = 'o'"), messages.ORDER_FIELDS).where("accepted")


def test_interval_join_equals_the_batch_join(spark, run):
    want = messages.interval_match(*topics(spark))
    got = run(order_jobs.interval_join)
    assert sorted(map(tuple, got.select(want.columns).collect())) == sorted(map(tuple, want.collect())) != []


def test_unmatched_rows_of_closed_windows_come_once(spark, run):
    batch = messages.window_outer_match(*messages._windowed(*topics(spark), "10 seconds"))
    key = ["click_offset", "order_offset"]
    closed = batch.where("merchandise_id not in ('end', 'stop')")
    got = run(lambda c, o: order_jobs.window_join(c, o, how="full_outer"))
    order = lambda rows: sorted((tuple(r) for r in rows), key=str)
    assert order(got.select(key).collect()) == order(closed.select(key).collect())


def test_orders_and_clicks_are_settled_when_their_time_is_up(spark, run):
    got = {r["order_offset"]: (r["clicks"], r["click_offset"]) for r in run(order_jobs.attributed_orders).collect()}
    assert got == {3: (1, 0), 4: (0, None), 101: (2, 5), 102: (3, 100), 103: (3, 100), 200: (1, 1), 201: (1, 100), 202: (0, None)}


def test_clicks_without_an_order_are_reported_once(spark, run):
    assert [r["offset"] for r in run(order_jobs.abandoned_clicks).collect()] == [104]


class Held(list):
    """State of one key, kept in memory for the test."""

    registerTimer = lambda self, at: self.timers.append(at)
    getListState = lambda self, name, schema: self
    exists = lambda self: bool(self)
    get = lambda self: iter(list(self))
    appendValue = list.append
    put = list.extend
    timers: list = []


def test_one_state_key_settles_many_merchandise_and_frees_them():
    minute = 60_000_000
    job = order_jobs.Settling(before=0, after=10 * minute, width=10 * minute)
    held = Held()
    job.init(held)
    # Made-up rows: a is answered at its last moment, b an instant too late, c only in another stretch.
    rows = pd.DataFrame(
        [(True, "a", 1, 12, 1), (False, "a", 1, 22, 2), (True, "b", 1, 11, 3), (False, "b", 1, 21.00001, 4),
         (True, "c", 2, 25, 5), (False, "c", 1, 26, 6)],
        columns=["waits", "merchandise_id", "stretch", "at", "offset"],
    ).assign(partition=0, detail=None)
    rows["at"] = (rows["at"] * minute).astype("int64")
    assert list(job.handleInputRows((0,), iter([rows]), None)) == [] and len(held) == 1
    clock = SimpleNamespace(getCurrentWatermarkInMs=lambda: 40 * minute // 1000)
    out, = job.handleExpiredTimer((0,), clock, None)
    assert dict(zip(out["offset"], out["matches"])) == {1: 1, 3: 0, 5: 0}
    assert held == []


def test_settling_streams_keep_their_python_workers_between_batches(spark, capsys):
    # A plan with TransformWithState starts new Python processes for every batch and every resumed stream.
    records = spark.readStream.format("rate").load().selectExpr(
        "'t' as topic", "0 as partition", "value as offset", "timestamp", "cast('{}' as binary) as value"
    )
    for job in (order_jobs.attributed_orders, order_jobs.abandoned_clicks):
        job(records, records).explain()
        plan = capsys.readouterr().out
        assert "PandasWithState" in plan and "TransformWithState" not in plan
