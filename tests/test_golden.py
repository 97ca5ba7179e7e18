"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidepool.functions.messages import decode_object
from tidepool.operators.sketches import heavy_hitters
from tidepool.operators.windows import sliding_counts
from tidepool.operators.ranking import ranking_report
from tidepool.plans import access_log, calls, keyed, messages, words

UTC = dt.timezone.utc

SAMPLE = [(4, 10), (7, 2), (7, 9), (4, -6), (7, 7), (4, 5)]
SEVEN = [(9, v) for v in range(1, 8)]


def keyed_rows(spark, pairs, start=0):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = [(start + i, k, v, base + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(data, "seq long, key long, value long, ts timestamp")


def by_key(df, *cols):
    return {tuple(r[:len(cols)]): r[len(cols):] for r in df.select(*cols, *[
        c for c in df.columns if c not in cols]).collect()}


@pytest.fixture()
def sample(spark):
    return keyed_rows(spark, SAMPLE + SEVEN)


def test_running_sums(sample):
    got = {r.seq: r.total for r in keyed.running_sums(sample).collect()}
    assert [got[i] for i in (0, 3, 5)] == [10, 4, 9]
    assert [got[i] for i in (1, 2, 4)] == [2, 11, 18]
    assert [got[i] for i in range(6, 13)] == [1, 3, 6, 10, 15, 21, 28]


def test_running_text_after_each_row(spark):
    rows = keyed_rows(spark, SAMPLE + SEVEN + [(5, -2)])
    from tidepool.operators.scan import running_text
    got = {r.seq: r.t for r in running_text(rows, ["key"], ["seq"], F.col("value"), "t",
                                              " and ", 2).collect()}
    assert got[5] == "10 and -6 and 5"
    assert got[4] == "2 and 9 and 7"
    assert got[12] == " and ".join(str(v) for v in range(1, 8))
    assert got[13] == "-2"


def test_block_average_resets_but_first_average_fires_once(sample):
    blocks = {(r.key, r.block): r.average for r in keyed.block_averages(sample, 3).collect()}
    assert blocks == {(4, 0): 3.0, (7, 0): 6.0, (9, 0): 2.0, (9, 1): 5.0}
    from tidepool.operators.blocks import first_block
    first = {r.key: r.total / 3 for r in first_block(sample, ["key"], "seq", "value", 3).collect()}
    assert first == {4: 3.0, 7: 6.0, 9: 2.0}


def test_pair_averages_truncate_toward_zero(spark, sample):
    got = {(r.key, r.block): r.average for r in keyed.pair_averages(sample).collect()}
    assert got == {(4, 0): 2, (7, 0): 5, (9, 0): 1, (9, 1): 3, (9, 2): 5}
    neg = keyed.pair_averages(keyed_rows(spark, [(4, -3), (4, -4)])).first()
    assert neg.average == -3


def test_pair_state_and_peaks(spark, sample):
    state = {r.key: (r.latest_average, r.pending_count, r.pending_sum)
             for r in keyed.pair_state(sample).collect()}
    assert state == {4: (2, 1, 5), 7: (5, 1, 7), 9: (5, 1, 7)}
    lone = keyed.pair_state(keyed_rows(spark, [(3, 8)])).first()
    assert (lone.latest_average, lone.pending_count, lone.pending_sum) == (None, 1, 8)
    peaks = [(r.key, r.block, r.peak) for r in keyed.pair_peaks(sample).collect()]
    assert peaks == [(9, 0, 3)]


def test_count_window_sums_and_repeated_values(spark, sample):
    from tidepool.operators.blocks import count_blocks
    got = {(r.key, r.block): r.total for r in count_blocks(sample, ["key"], "seq", "value", 2)
           .collect()}
    assert got == {(4, 0): 4, (7, 0): 11, (9, 0): 3, (9, 1): 7, (9, 2): 11}
    same = keyed.block_averages(keyed_rows(spark, [(7, 2), (7, 2), (7, 2)]), 3).first()
    assert same.average == 2.0


def test_expiring_sum_restarts_after_gap(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)
    data = [(0, 1, 5, base), (1, 1, 1, base + dt.timedelta(seconds=1.9)),
            (2, 1, 2, base + dt.timedelta(seconds=3.9)), (3, 2, 4, base),
            (4, 1, 3, base + dt.timedelta(seconds=4))]
    rows = spark.createDataFrame(data, "seq long, key long, value long, ts timestamp")
    got = {r.seq: r.total for r in keyed.expiring_sums(rows, 2).collect()}
    assert got == {0: 5, 1: 6, 2: 2, 3: 4, 4: 5}


# Log lines made up for the tests.
LOG = [
    "10.20.30.40 - kim 03/03/2026:08:15:30 +0000 GET /basket",
    "10.20.30.41 - - 03/03/2026:08:16:20 +0000 GET /basket?id=7",
]


def log_lines(spark, lines):
    return spark.createDataFrame([(i, "f.log", l) for i, l in enumerate(lines)],
                                 "seq long, file_name string, line string")


def test_access_log_parse_and_rejects(spark):
    # Malformed log lines made up for the test: empty, blanks, impossible dates, tabs.
    odd = LOG + ["", "   ", "1.2.3.4 - - 32/05/2015:10:05:04 +0000 GET /x",
                 "1.2.3.4 - - 17/13/2015:10:05:04 +0000 GET /x",
                 "1.2.3.4 - - 7/05/2015:10:05:04 +0000 GET /x",
                 "1.2.3.4\t-\t-\t17/05/2015:10:05:04\t+0000\tGET\t/x",
                 "1.2.3.4 - - 17/05/2015:10:05:04 -0500 get /Index.html 200 512 ",
                 "1.2.3.4 - - 17/05/2015:10:05:04 +05 GET /x"]
    parsed = access_log.parse_lines(log_lines(spark, odd)).collect()
    accepted = [r for r in parsed if r.accepted]
    assert [r.seq for r in accepted] == [0, 1, 8, 9]
    assert accepted[0].event_time.timestamp() == dt.datetime(2026, 3, 3, 8, 15, 30, tzinfo=UTC).timestamp()
    assert (accepted[2].method, accepted[2].url) == ("get", "/Index.html")
    zoned = {r.seq: r for r in access_log.parse_lines(log_lines(spark, odd), True).collect()
             if r.accepted}
    assert sorted(zoned) == [0, 1, 8]
    assert zoned[8].event_time.timestamp() == dt.datetime(2015, 5, 17, 15, 5, 4, tzinfo=UTC).timestamp()


def test_sliding_windows_of_two_lines(spark):
    events = access_log.accepted_events(log_lines(spark, LOG))
    counts = sliding_counts(events, "event_time", ["url"], "5 minutes", "5 seconds").collect()
    assert len(counts) == 120 and all(r.views == 1 for r in counts)
    ends = {r.window_end for r in counts}
    assert len(ends) == 70
    assert min(ends).strftime("%H:%M:%S") == "08:15:35"
    assert max(ends).strftime("%H:%M:%S") == "08:21:20"
    both = [e for e in ends if sum(1 for r in counts if r.window_end == e) == 2]
    assert len(both) == 50
    report = ranking_report(access_log.rank_windows(
        sliding_counts(events, "event_time", ["url"], "5 minutes", "5 seconds"), 5))
    first = report.orderBy("window_end").first().report
    assert first == ("==================================\n窗口结束时间：2026-03-03 08:15:35.0\n"
                     "NO1: 页面url=/basket 访问量=1\n")


def test_ranking_direction_and_ties(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=UTC)
    views = {"/a": 1, "/b": 2, "/c": 3, "/d": 4, "/e": 5, "/f": 6, "/g": 6}
    events = spark.createDataFrame(
        [(t, u) for u, n in views.items() for _ in range(n)], "event_time timestamp, url string")
    top = access_log.page_rankings(events, "1 minute", "1 minute", 5).orderBy("rank")
    assert [r.url for r in top.collect()] == ["/f", "/g", "/e", "/d", "/c"]
    low = access_log.page_rankings(events, "1 minute", "1 minute", 5, ascending=True)
    assert [r.url for r in low.orderBy("rank").collect()] == ["/a", "/b", "/c", "/d", "/e"]


def test_late_rows_drop_only_from_closed_windows(spark):
    base = dt.datetime(2026, 3, 2, tzinfo=UTC)

    def at(s):
        return base + dt.timedelta(seconds=s)

    events = spark.createDataFrame(
        [(0, at(1), "/a"), (1, at(100), "/z"), (2, at(2), "/late"), (3, at(61), "/open")],
        "seq long, event_time timestamp, url string")
    got = {(r.window_start.second + 60 * r.window_start.minute, r.url): r.views
           for r in access_log.watermarked_counts(events, chunk_width=2).collect()}
    assert got == {(0, "/a"): 1, (60, "/z"): 1, (60, "/open"): 1}


def test_tokenizers_on_odd_lines(spark):
    # Text lines made up for the test.
    lines = spark.createDataFrame(
        [(0, " a  b  "), (1, ""), (2, "   "), (3, "café über_x"), (4, "A\tb"), (5, "Ünïcode İ")],
        "seq long, line string")
    space = {}
    for r in words.tokens(lines, "space").collect():
        space.setdefault(r.seq, []).append((r.pos, r.word))
    assert [w for _, w in sorted(space[0])] == ["", "a", "", "b"]
    assert space[1] == [(0, "")] and 2 not in space
    assert [w for _, w in sorted(space[4])] == ["A\tb"]
    found = {}
    for r in words.tokens(lines, "words").collect():
        found.setdefault(r.seq, []).append(r.word)
    assert found[3] == ["caf", "ber_x"]
    lower = [r.word for r in words.tokens(lines, "lower").where("seq = 4").collect()]
    assert lower == ["a", "b"]


def test_call_lines_parse(spark):
    # Call-record lines made up for the test, including broken numbers and fields.
    lines = [
        "sid,call_in,call_out,call_type,call_time,duration",
        "s1,1001,2001,success,1700000000000,30",
        "s1,1002,2002,fail,1700000001000,0",
        "s1,1003,2003,success,1700000002000,12",
        "s2,1004,2004,Success,1700000003000,9",
        "s1,1001", "s1,1,2,success,x,3", "s3,1,2,success,+5,3", "s3,1,2, success, 17 ,-4,extra",
        "s3,1,2,success,1,12.5", "s3,1,2,success,1,", "",
    ]
    df = calls.parse_lines(spark.createDataFrame(
        [(i, "f", l) for i, l in enumerate(lines)], "seq long, file_name string, line string"))
    ok = {r.seq: r for r in df.where("accepted").collect()}
    assert sorted(ok) == [1, 2, 3, 4, 8]
    assert (ok[8].call_type, ok[8].call_time, ok[8].duration) == (" success", 17, -4)
    success = calls.successful(df.where("accepted").select(*calls.CALL_COLUMNS)).collect()
    assert sorted((r.sid, r.duration) for r in success) == [("s1", 12), ("s1", 30)]


def test_call_detail_merge_is_idempotent(spark):
    rows = spark.createDataFrame(
        [(0, "s1", "a", "b", "success", 5, 1), (1, "s1", "a", "b", "fail", 5, 2),
         (2, "s2", "a", "b", "success", 5, 3)],
        "seq long, sid string, call_in string, call_out string, call_type string, "
        "call_time long, duration int")
    once = calls.merge_call_details(None, rows)
    twice = calls.merge_call_details(once, rows)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {(r.sid, r.seq) for r in once.collect()} == {("s1", 1), ("s2", 2)}


def test_json_values_bind_exactly():
    # Message values made up for the test; the last loop holds deliberately broken JSON.
    names = ["merchandiseId", "price"]
    assert decode_object(b'{"merchandiseId":"a","price":12.50}', names) == (True, "a", "12.50")
    assert decode_object(b' {"price":"9"}\n', names) == (True, None, "9")
    assert decode_object(b'{"MerchandiseId":"a"}', names) == (True, None, None)
    assert decode_object(b'{"merchandiseId":" m1 \\u00e9"}', names) == (True, " m1 é", None)
    assert decode_object(b'{"price":{"x":1.0,"y":[true,null]}}', names) == (
        True, None, '{"x":1.0,"y":[true,null]}')
    for bad in [None, b'{"a":', b'[1]', b'{"a":1} x', b'"text"', b'{"a":NaN}']:
        assert decode_object(bad, names)[0] is False


def test_window_and_interval_joins(spark):
    def t(s):
        return dt.datetime.fromtimestamp(s, UTC)

    click_rows = spark.createDataFrame(
        [(0, 0, t(1), "a", "lamp"), (0, 1, t(9), "a", "lamp"), (0, 2, t(2), "b", "desk"),
         (0, 3, t(3), None, "x")],
        "partition int, offset long, timestamp timestamp, merchandise_id string, "
        "merchandise_name string")
    order_rows = spark.createDataFrame(
        [(0, 0, t(5), "o1", "a", "12.50", None, "1"), (0, 1, t(10), "o2", "a", "9", "2", "0"),
         (0, 2, t(3), "o3", "c", "4", "0", "0"), (0, 3, t(3), "o4", None, "1", "0", "0")],
        "partition int, offset long, timestamp timestamp, order_id string, "
        "merchandise_id string, price string, coupon_money string, rebate_amount string")
    from tidepool.operators.windows import tumbling

    def sides():
        c = tumbling(click_rows, "timestamp", "10 seconds").select(
            "window_start", "window_end", "merchandise_id",
            F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"))
        o = tumbling(order_rows, "timestamp", "10 seconds").select(
            "window_start", "window_end", "merchandise_id",
            F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
            "price", "coupon_money", "rebate_amount")
        return c, o

    inner = messages.window_match(*sides()).collect()
    assert sorted((r.click_offset, r.order_offset) for r in inner) == [(0, 0), (1, 0)]
    assert {r.line for r in inner} == {"a\t12.50\t\t1"}
    outer = messages.window_outer_match(*sides()).collect()
    # five rows for the six messages, plus the null-id click and the null-id order
    assert len(outer) == 7
    interval = messages.interval_match(click_rows, order_rows, "9 seconds").collect()
    assert sorted((r.click_offset, r.order_offset) for r in interval) == [(0, 0), (0, 1), (1, 1)]


def test_revenue_counts_each_order_once(spark):
    t = dt.datetime(2026, 3, 2, 23, 59, tzinfo=UTC)
    rows = spark.createDataFrame(
        [(0, 0, t, "o1", "m1", " 12.50 ", None, None),
         (1, 5, t + dt.timedelta(minutes=5), "o1", "m1", "12.50", None, None),
         (0, 1, t, "o2", "m1", "", None, None), (0, 2, t, "o3", "m1", "1.2345", None, None),
         (0, 3, t, "o4", None, "3", None, None)],
        "partition int, offset long, timestamp timestamp, order_id string, "
        "merchandise_id string, price string, coupon_money string, rebate_amount string")
    got = messages.daily_revenue(messages.first_delivery(rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (str(r.day), r.orders, r.priced_orders, str(r.price_total)) == (
        "2026-03-02", 3, 2, "13.7345")


def test_heavy_hitters_error_bound(spark):
    import random
    rnd = random.Random(7)
    items = [f"/p{int(rnd.paretovariate(1.2))}" for _ in range(20000)]
    df = spark.createDataFrame([("w", i) for i in items], "g string, url string").repartition(6)
    counters = 50
    est = {r.url: r.views for r in heavy_hitters(df, ["g"], "url", 10, counters).collect()}
    truth = {}
    for i in items:
        truth[i] = truth.get(i, 0) + 1
    bound = len(items) / (counters + 1)
    assert len(est) == 10
    for url, e in est.items():
        assert truth[url] - bound <= e <= truth[url]
    c10 = sorted(truth.values(), reverse=True)[9]
    for url, c in truth.items():
        if c > c10 + 2 * bound:
            assert url in est


def test_report_lists_ranks_in_order(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 1, tzinfo=UTC)
    views = {"/a": 1, "/b": 2, "/c": 3, "/d": 4, "/e": 5, "/f": 6, "/g": 6}
    events = spark.createDataFrame(
        [(t, u) for u, n in views.items() for _ in range(n)], "event_time timestamp, url string")
    ranked = access_log.page_rankings(events, "1 minute", "1 minute", 5)
    report = ranking_report(ranked).first().report
    assert report == (
        "==================================\n窗口结束时间：2026-03-02 00:01:00.0\n"
        "NO1: 页面url=/f 访问量=6\nNO2: 页面url=/g 访问量=6\nNO3: 页面url=/e 访问量=5\n"
        "NO4: 页面url=/d 访问量=4\nNO5: 页面url=/c 访问量=3\n"
    )
