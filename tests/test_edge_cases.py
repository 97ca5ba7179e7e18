"""Odd values and folders of several files, each with its known answer."""

import datetime as dt
import decimal
import os

from pyspark.sql import functions as F

from tidepool.functions import parse, text
from tidepool.functions.messages import decode_object
from tidepool.plans import access_log, calls, keyed, messages
from tidepool.streaming import jobs
from tidepool.streaming.merge import read_latest, start_versioned_merge
from tidepool.streaming.runner import run_until_done, stream_table


def values(spark, texts, column):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in rows.orderBy("i").select(column(F.col("t"))).collect()]


def test_line_breaks_are_not_blanks(spark):
    assert values(spark, ["5\n", "5\r", " 5\t", "5"], parse.strict_long) == [None, None, 5, 5]
    assert values(spark, ["a b  \r", "a  ", "  "], text.space_tokens) == [["a", "b", "", "\r"], ["a"], []]


def test_any_zone_offset_with_minutes_below_60(spark):
    zones = ["+1900", "-2359", "+0060", "+0530"]
    got = values(spark, zones, lambda z: parse.log_time_zoned(F.lit("02/03/2026:00:00:00"), z).cast("long"))
    midnight = int(dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc).timestamp())
    assert got == [midnight - 19 * 3600, midnight + 23 * 3600 + 59 * 60, None, midnight - 19800]


def test_json_with_half_a_surrogate_pair_and_deep_nesting():
    # Message text made up for the test.
    deep = "[" * 500 + "]" * 500
    raw = '{"a":"x\\ud83d","b":%s,"c":{"n":[1.50,null,true],"m":{}}}' % deep
    assert decode_object(raw.encode(), ["a", "b", "c"]) == (
        True, "x�", deep, '{"n":[1.50,null,true],"m":{}}'
    )


def test_messages_are_decoded_once(spark, sf_small):
    plan = messages.ingest_clicks(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pair_average_of_large_values(spark):
    big = 2**63 - 1
    rows = spark.createDataFrame([(1, 1, big), (2, 1, big - 2), (3, 1, big)], "seq long, key long, value long")
    assert keyed.pair_averages(rows).first()["average"] == big - 1
    assert keyed.pair_state(rows).first()["latest_average"] == big - 1


def test_revenue_is_rounded_once(spark):
    day = dt.datetime(2026, 3, 2, 12)
    orders = spark.createDataFrame([(day, "m1", "0.00004"), (day, "m1", "0.00004"), (day, "m1", "1")],
                                   "timestamp timestamp, merchandise_id string, price string")
    assert messages.daily_revenue(orders).first()["price_total"] == decimal.Decimal("1.0001")


def folder_of_parts(spark, source, target):
    """The tables of `source`, those that streams read as folders of several files."""
    for name in os.listdir(source):
        if name.startswith(("keyed_values", "access_log_lines")):
            spark.read.parquet(f"{source}/{name}").repartition(3).write.parquet(f"{target}/{name}")
        else:
            os.symlink(f"{source}/{name}", f"{target}/{name}")


def test_streams_read_tables_of_several_files(spark, sf_small, tmp_path):
    folder_of_parts(spark, sf_small, tmp_path)
    for stream, batch in ((jobs.resume_running_sum, keyed.running_reduce),
                          (jobs.access_log_landing_stream, access_log.ingest_access_log)):
        got, want = stream(spark, str(tmp_path)), batch(spark, sf_small)
        assert got.count() == want.count() > 0
        assert got.select(want.columns).exceptAll(want).count() == 0


def test_a_second_load_adds_to_the_first(spark, sf_small, tmp_path):
    rows = spark.read.parquet(f"{sf_small}/call_log_lines.parquet")
    for half in (0, 1):
        rows.where(f"seq % 2 = {half}").write.parquet(f"{tmp_path}/{half}/call_log_lines.parquet")
    table = str(tmp_path / "table")
    for half in (0, 1, 1):
        lines = stream_table(spark, f"{tmp_path}/{half}", calls.TABLE).select("seq", "file_name", "line")
        run_until_done(start_versioned_merge(
            calls.accepted_calls(lines), table, f"{tmp_path}/checkpoint-{half}", calls.merge_call_details
        ))
    got, want = read_latest(spark, table), calls.call_detail_upsert(spark, sf_small)
    assert got.count() == want.count() > 0

    rows = spark.read.parquet(f"{sf_small}/access_log_lines.parquet")
    landed = str(tmp_path / "landed")
    for half in (0, 1):
        rows.where(f"seq % 2 = {half}").write.parquet(f"{tmp_path}/{half}/access_log_lines.parquet")
        lines = stream_table(spark, f"{tmp_path}/{half}", access_log.TABLE).select("seq", "file_name", "line")
        run_until_done(jobs.land_access_logs(lines, landed, f"{landed}-rejects", f"{tmp_path}/log-{half}"))
    assert jobs.read_landed(spark, landed).count() == access_log.ingest_access_log(spark, sf_small).count()


def test_averages_of_values_near_64_bits(spark, tmp_path):
    rows = spark.createDataFrame([(i, 1, 2**62, None) for i in range(3)], "seq long, key long, value long, ts timestamp")
    rows.write.parquet(str(tmp_path / "keyed_values.parquet"))
    for job in (keyed.block_average, keyed.first_n_average):
        assert [r["average"] for r in job(spark, str(tmp_path)).collect()] == [float(2**62)]


def test_a_call_time_beyond_the_calendar_is_left_out(spark):
    rows = [(1, "s", calls.SUCCESS, 2**63 - 1, 5), (2, "s", calls.SUCCESS, 3_600_000, 7)]
    details = spark.createDataFrame(rows, "seq long, sid string, call_type string, call_time long, duration int")
    assert [(r["calls"], r["total_duration"]) for r in calls.hourly_success(details).collect()] == [(1, 7)]


def test_a_price_too_long_for_money_is_set_aside(spark):
    rows = [(f"o{i}", "m", p, dt.datetime(2026, 3, 2, 12)) for i, p in enumerate(["1" * 23, "2.50", "x"])]
    orders = spark.createDataFrame(rows, "order_id string, merchandise_id string, price string, timestamp timestamp")
    found = messages.daily_revenue(orders).collect()
    assert [(r["orders"], r["priced_orders"], r["price_total"]) for r in found] == [(3, 1, decimal.Decimal("2.5000"))]
