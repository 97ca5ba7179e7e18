"""Property tests: results do not depend on partitioning or chunking, and equal a plain
Python computation over the same rows."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidepool.operators.scan import previous_value, running_aggregate
from tidepool.operators.windows import leading_windows, pane_counts, sliding_counts
from tidepool.plans.access_log import rank_windows

UTC = dt.timezone.utc
SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

rows_strategy = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 3)), st.integers(-1000, 1000)),
    min_size=1, max_size=40,
)


@SETTINGS
@given(rows=rows_strategy, width=st.integers(1, 50), parts=st.integers(1, 5))
def test_running_scans_match_brute_force(spark, rows, width, parts):
    data = [(seq, key, value) for seq, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, value long").repartition(parts)
    sums = running_aggregate(df, ["key"], ["seq"], F.col("value"), "total", chunk_width=width)
    peaks = running_aggregate(df, ["key"], ["seq"], F.col("value"), "peak", "max", width)
    prev = previous_value(df, ["key"], ["seq"], "value", "prev", width)
    got_sum = {r.seq: r.total for r in sums.collect()}
    got_max = {r.seq: r.peak for r in peaks.collect()}
    got_prev = {r.seq: r.prev for r in prev.collect()}
    total, peak, last = {}, {}, {}
    for seq, key, value in data:
        total[key] = total.get(key, 0) + value
        peak[key] = max(peak.get(key, value), value)
        assert got_sum[seq] == total[key]
        assert got_max[seq] == peak[key]
        assert got_prev[seq] == last.get(key)
        last[key] = value


events_strategy = st.lists(
    st.tuples(st.integers(0, 400), st.sampled_from(["/a", "/b", "/c"])), min_size=1, max_size=30
)


@SETTINGS
@given(events=events_strategy, parts=st.integers(1, 4), late=st.booleans())
def test_sliding_counts_match_brute_force(spark, events, parts, late):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = [(i, base + dt.timedelta(seconds=t), u) for i, (t, u) in enumerate(events)]
    df = spark.createDataFrame(data, "seq long, ts timestamp, url string").repartition(parts)
    mark = None
    if late:
        earlier = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
        df = df.withColumn("hw", F.max("ts").over(earlier))
        mark = "hw"
    got = {(r.window_start, r.url): r.views for r in sliding_counts(
        df, "ts", ["url"], "60 seconds", "20 seconds", high_water=mark, delay="10 seconds"
    ).collect()}
    want, high = {}, None
    for _, t, u in data:
        sec = int((t - base).total_seconds()) + int(base.timestamp())
        first = sec // 20 * 20
        for start in range(first - 40, first + 1, 20):
            end = start + 60
            if late and high is not None and end <= high - 10:
                continue
            key = (dt.datetime.fromtimestamp(start, UTC), u)
            want[key] = want.get(key, 0) + 1
        high = sec if high is None else max(high, sec)
    got = {(k[0].astimezone(UTC) if k[0].tzinfo else k[0].replace(tzinfo=UTC), k[1]): v
           for k, v in got.items()}
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1,
                     max_size=40),
       n=st.sampled_from([2, 3]), width=st.integers(1, 30), parts=st.integers(1, 4))
def test_count_blocks_and_pair_state_match_brute_force(spark, rows, n, width, parts):
    from tidepool.operators.blocks import count_blocks
    from tidepool.plans.keyed import pair_state

    data = [(seq, key, value) for seq, (key, value) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, value long").repartition(parts)
    got = {(r.key, r.block): (r.last_seq, r.total, r.peak)
           for r in count_blocks(df, ["key"], "seq", "value", n, width).collect()}
    per_key = {}
    for seq, key, value in data:
        per_key.setdefault(key, []).append((seq, value))
    want = {}
    for key, items in per_key.items():
        for b in range(len(items) // n):
            block = items[b * n:(b + 1) * n]
            want[(key, b)] = (block[-1][0], sum(v for _, v in block), max(v for _, v in block))
    assert got == want
    state = {r.key: (r.latest_average, r.pending_count, r.pending_sum)
             for r in pair_state(df).collect()}
    expected = {}
    for key, items in per_key.items():
        pairs = len(items) // 2
        latest = None
        if pairs:
            s = items[2 * pairs - 2][1] + items[2 * pairs - 1][1]
            latest = abs(s) // 2 * (1 if s >= 0 else -1)
        odd = len(items) % 2
        expected[key] = (latest, odd, items[-1][1] if odd else None)
    assert state == expected


@pytest.mark.parametrize("ascending", [False, True], ids=["most", "least"])
def test_counts_behind_the_first_are_left_out_before_ranking(spark, ascending):
    """The ranking equals that of all counts, though few rows of a long tail are expanded."""
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    popular = [(base + dt.timedelta(seconds=t), f"/p{k}") for t in range(0, 900, 5) for k in range(3) for _ in range(k + 1)]
    tail = [(base + dt.timedelta(seconds=t), f"/tail/{t * 7 % 900}") for t in range(900)]
    df = spark.createDataFrame(popular + tail, "ts timestamp, url string").repartition(3)
    size, slide = "5 minutes", "5 seconds"
    panes = pane_counts(df, "ts", ["url"], size, slide)
    every = sliding_counts(df, "ts", ["url"], size, slide)
    leading = leading_windows(panes, "url", size, slide, 3, ascending)
    want = sorted(rank_windows(every, 3, ascending).collect())
    assert sorted(rank_windows(leading, 3, ascending).collect()) == want
    assert leading.count() < every.count() / 4


def test_sliding_counts_move_counts_twice_and_keep_odd_rows(spark):
    # Repeated rows, no key, an empty one, no time, times before 1970 and a key seen for hours.
    rows = [("a", -7), ("a", -7), (None, 3), (None, 3), ("", 3), ("b", None), *(("c", t) for t in range(0, 9000, 45))]
    df = spark.createDataFrame(rows, "url string, at long").select("url", F.timestamp_seconds("at").alias("ts"))
    counts = sliding_counts(df, "ts", ["url"], "5 minutes", "5 seconds")
    want = Counter((at // 5 * 5 - 5 * i, url) for url, at in rows if at is not None for i in range(60))
    got = counts.select(F.unix_seconds("window_start"), "url", "views").collect()
    assert len(got) == len(want)
    assert {(r[0], r[1]): r[2] for r in got} == want
    # Once to count the rows of each pane, once to bring a key's panes together.
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
