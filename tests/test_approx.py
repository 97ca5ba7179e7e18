"""Approximate queries checked against exact answers computed with plain Spark."""

from pyspark.sql import functions as F

from tidepool.plans import access_log, calls


def test_approx_hot_pages_within_bounds(spark, sf_mid):
    est = access_log.approx_hot_pages(spark, sf_mid, counters=2000).toPandas()
    events = access_log.tumbling(access_log.ingest_access_log(spark, sf_mid), "event_time", "1 hour")
    exact = events.groupBy("window_start", "url").agg(F.count(F.lit(1)).alias("c")).toPandas()
    totals = exact.groupby("window_start")["c"].sum()
    assert len(est) > 0
    for start, group in exact.groupby("window_start"):
        T = totals[start]
        truth = dict(zip(group.url, group.c))
        c10 = sorted(truth.values(), reverse=True)[9] if len(truth) >= 10 else 0
        mine = est[est.window_start == start]
        assert len(mine) == min(10, len(truth))
        assert sorted(mine["rank"]) == list(range(1, len(mine) + 1))
        for row in mine.itertuples():
            assert abs(row.views - truth[row.url]) <= 0.001 * T
            assert truth[row.url] >= c10 - 0.002 * T
        chosen = set(mine.url)
        for url, c in truth.items():
            if c > c10 + 0.002 * T:
                assert url in chosen


def test_approx_distinct_visitors_within_five_percent(spark, sf_mid):
    est = access_log.approx_distinct_visitors(spark, sf_mid)
    events = access_log.tumbling(access_log.ingest_access_log(spark, sf_mid), "event_time", "1 hour")
    exact = events.groupBy("window_start", "url").agg(F.countDistinct("ip").alias("truth"))
    joined = est.join(exact, ["window_start", "url"], "full_outer").toPandas()
    assert len(joined) > 0
    assert joined["visitors"].notna().all() and joined["truth"].notna().all()
    assert ((joined.visitors - joined.truth).abs() <= 0.05 * joined.truth).all()


def test_call_load_ids_are_unique_and_stable(spark, sf_small):
    first = calls.call_record_load(spark, sf_small).select("seq", "id").toPandas()
    second = calls.call_record_load(spark, sf_small).select("seq", "id").toPandas()
    assert first["id"].notna().all() and first["id"].is_unique
    merged = first.merge(second, on="seq")
    assert len(merged) == len(first) > 0 and (merged.id_x == merged.id_y).all()
