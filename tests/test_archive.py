import datetime as dt

import pytest

from tidepool.plans import messages
from tidepool.sources.archive import archive_topic, replay_topic
from tidepool.streaming.jobs import order_replay_stream
from tidepool.streaming.runner import run_until_done, start_to_parquet
from tests.compare import assert_same_rows

START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def records(spark, partition, offsets, minutes=lambda o: o):
    # Messages made up for the test.
    rows = [("t", partition, o, START + dt.timedelta(minutes=minutes(o)), 0, None, f"{partition}:{o}".encode())
            for o in offsets]
    return spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, timestamp_type int, key binary, value binary"
    )


@pytest.mark.parametrize("start,first", [
    ("earliest", {0: 0, 1: 5}), ({0: 7, 1: 6}, {0: 7, 1: 6}), (START + dt.timedelta(minutes=8), {0: 8, 1: 9}),
], ids=["earliest", "offsets", "time"])
def test_a_stopped_replay_goes_on_without_loss_or_repeats(spark, tmp_path, start, first):
    archive, table, checkpoint = (str(tmp_path / n) for n in ("archive", "table", "checkpoint"))

    def run():
        replay = replay_topic(spark, archive, start, task_offsets=4)
        run_until_done(start_to_parquet(replay, table, checkpoint))
        return sorted((r["partition"], r["offset"], r["timestamp"], bytes(r["value"])) for r in spark.read.parquet(table).collect())

    def rows(partition, offsets):
        own = records(spark, partition, offsets).collect()
        return [(partition, r["offset"], r["timestamp"], bytes(r["value"])) for r in own]

    # Partition 1 has lost its first offsets and a few others.
    archive_topic(records(spark, 0, range(20)).union(records(spark, 1, [5, 6, 9])), archive)
    before = rows(0, range(first[0], 20)) + rows(1, [o for o in (5, 6, 9) if o >= first[1]])
    assert run() == before == run()
    archive_topic(records(spark, 0, range(20, 23)).union(records(spark, 2, [0, 1])), archive)
    assert run() == sorted(before + rows(0, range(20, 23)) + rows(2, [0, 1]))


def test_replay_since_a_time_equals_reading_the_topic(spark, sf_small):
    assert_same_rows(order_replay_stream(spark, sf_small), messages.ORDER_MESSAGES_SINCE_SQL, sf_small)


def test_a_replay_waits_for_its_offset_and_is_planned_without_python(spark, tmp_path):
    archive, table, checkpoint = (str(tmp_path / n) for n in ("archive", "table", "checkpoint"))
    for offsets in (range(4), range(4, 9)):
        archive_topic(records(spark, 0, offsets), archive)
        query = start_to_parquet(replay_topic(spark, archive, {0: 7}), table, checkpoint)
        run_until_done(query)
        # A source written in Python would keep processes of its own beside the driver.
        assert query.lastProgress["sources"][0]["description"].startswith("FileStreamSource")
    assert sorted(r["offset"] for r in spark.read.parquet(table).collect()) == [7, 8]
