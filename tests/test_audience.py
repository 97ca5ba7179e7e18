import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tidepool.plans import access_log, keyed, messages
from tidepool.streaming import audience


def in_cuts(job, rows, cuts):
    """Run a carried job over `rows` in batches that end at `cuts`; all results, last carried."""
    carried, results = None, []
    for low, high in zip([0, *cuts], [*cuts, 1 << 40]):
        combined = job.combine(rows(low, high), carried)
        results += job.results(combined).collect()
        carried = job.carry(combined)
    return results, carried


def test_reach_counts_each_visitor_once_whatever_the_cuts(spark):
    views = [(i, f"u{i % 3 // 2}", f"ip{i * 7 % 5}", "-" if i % 4 else "") for i in range(60)]
    df = spark.createDataFrame(views, "seq long, url string, ip string, user_id string")
    seen, want = {}, []
    for seq, url, *visitor in views:
        seen.setdefault(url, set()).add(tuple(visitor))
        want.append((seq, url, len(seen[url])))
    for cuts in ([], [1, 20, 45]):
        got, _ = in_cuts(audience.page_reach(), lambda a, b: df.where(f"seq >= {a} and seq < {b}"), cuts)
        assert sorted(tuple(r) for r in got) == want


def test_deliveries_add_up_whatever_the_cuts(spark):
    start = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    late = {5: -11, 8: -10, 9: -3600}
    rows = [("t", 0, i + i // 6, start + dt.timedelta(seconds=i + late.get(i, 0)), None if i == 3 else b"x") for i in range(12)]
    rows.append(("t", 1, 7, start, b""))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp, value binary")
    for cuts in ([], [4, 9]):
        _, carried = in_cuts(audience.deliveries(), lambda a, b: df.where(f"offset >= {a} and offset < {b}"), cuts)
        got = {r["partition"]: tuple(r)[2:] for r in audience.delivery_report(carried).collect()}
        assert got == {0: (12, 0, 12, 1, 1, 1, 3598_000), 1: (1, 7, 7, 0, 0, 0, 0)}


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(1, 2), st.integers(-(2**63), 2**62)), min_size=1, max_size=25))
def test_balance_equals_a_plain_loop(spark, bookings):
    balance, want = {}, []
    for seq, (key, value) in enumerate(bookings):
        value = value if value < 0 else value // 32
        balance[key] = max(0, balance.get(key, 0) + value)
        want.append((seq, key, value, balance[key]))
    df = spark.createDataFrame([r[:3] for r in want], "seq long, key long, value long")
    assert sorted(tuple(r) for r in keyed.balances(df, chunk_width=4).collect()) == want


def test_batch_reports_match_plain_sql(spark, sf_small):
    assert_same_rows(access_log.page_flow(spark, sf_small), access_log.PAGE_FLOW_SQL, sf_small)
    assert_same_rows(messages.merchandise_also_viewed(spark, sf_small), messages.MERCHANDISE_ALSO_VIEWED_SQL, sf_small, 0)
    assert_same_rows(keyed.running_balance(spark, sf_small), keyed.RUNNING_BALANCE_SQL, sf_small)
    assert_same_rows(audience.page_reach_stream(spark, sf_small), audience.PAGE_REACH_SQL, sf_small)
    assert_same_rows(audience.topic_delivery_audit(spark, sf_small), audience.TOPIC_DELIVERY_AUDIT_SQL, sf_small)
