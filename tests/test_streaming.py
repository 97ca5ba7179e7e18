import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tidepool.plans import access_log, calls, keyed, messages
from tidepool.streaming import jobs, key_jobs
from tidepool.streaming.carried import read_carried, read_results, start_carried
from tidepool.streaming.page_windows import newest_before_file, newest_before_line, page_windows
from tidepool.streaming.runner import (
    run_until_done, start_to_parquet, stream_folder, stream_text_lines, use_rocksdb_state,
)


def land_in_parts(source: str, landing: str, parts: int, first: int, upto: int) -> None:
    """Write parts [first, upto) of a table, cut by seq, as files in arrival order."""
    table = pq.read_table(source)
    seqs = table.column("seq").to_pylist()
    lo, hi = min(seqs), max(seqs) + 1
    step = (hi - lo + parts - 1) // parts
    os.makedirs(landing, exist_ok=True)
    for i in range(first, upto):
        mask = pc.and_(pc.greater_equal(table["seq"], lo + i * step),
                       pc.less(table["seq"], lo + (i + 1) * step))
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.filter(mask), path)
        stamp = time.time() - 1000 + i
        os.utime(path, (stamp, stamp))


def rows(df, order):
    return df.toPandas().sort_values(order).reset_index(drop=True)


def test_landing_ingest_resumes_and_replays_without_duplicates(spark, sf_small, tmp_path):
    source = f"{sf_small}/access_log_lines.parquet"
    landing, table, quarantine, ckpt = (str(tmp_path / n) for n in ("in", "t", "q", "c"))
    land_in_parts(source, landing, 3, 0, 1)
    schema = spark.read.parquet(source).schema

    def run():
        lines = stream_folder(spark, landing, schema, max_files=1).select("seq", "file_name", "line")
        run_until_done(jobs.land_access_logs(lines, table, quarantine, ckpt))

    run()
    land_in_parts(source, landing, 3, 1, 3)
    run()
    run()
    got = rows(jobs.read_landed(spark, table), ["seq"])
    want = rows(access_log.ingest_access_log(spark, sf_small), ["seq"])
    assert len(got) == len(want) > 0
    assert got.equals(want)
    rejects = spark.read.parquet(quarantine).count()
    assert rejects + len(got) == spark.read.parquet(source).count()


def run_in_cuts(spark, source, tmp_path, job, parts=4, prepare=lambda rows: rows):
    """Run a carried job over a table that lands in parts, one per batch, with a stop between."""
    landing, root = str(tmp_path / "in"), str(tmp_path / "job")
    schema = spark.read.parquet(source).schema
    for first, upto in ((0, parts // 2), (parts // 2, parts)):
        land_in_parts(source, landing, parts, first, upto)
        rows_in = prepare(stream_folder(spark, landing, schema, max_files=1))
        run_until_done(start_carried(rows_in, root, job))
    return root, read_results(spark, root, job)


@pytest.mark.parametrize("job,whole,order", [
    (key_jobs.running_totals(), keyed.running_reduce, ["seq"]),
    (key_jobs.block_averages(), keyed.block_average, ["key", "block"]),
    (key_jobs.key_statistics(), jobs.key_statistics_stream, ["seq"]),
    (key_jobs.bursts(), jobs.key_burst_totals, ["key", "first_seq"]),
], ids=["running_sum", "block_average", "statistics", "bursts"])
def test_keyed_streams_do_not_depend_on_cuts(spark, sf_small, tmp_path, job, whole, order):
    _, got = run_in_cuts(spark, f"{sf_small}/keyed_values.parquet", tmp_path, job)
    got, want = rows(got, order), rows(whole(spark, sf_small), order)
    assert len(got) == len(want) > 0
    assert got[list(want.columns)].equals(want)


def test_key_statistics_of_a_small_key(spark):
    job = key_jobs.key_statistics()
    first = spark.createDataFrame([(1, 7, 3), (2, 7, 4)], "seq long, key long, value long")
    second = spark.createDataFrame([(3, 7, 5), (4, 7, -1)], "seq long, key long, value long")
    carried = job.carry(job.combine(first, None))
    got = sorted(map(tuple, job.results(job.combine(second, carried)).collect()))
    assert got == [
        (3, 7, 12, "Contains：3 and 4 and 5", 4.0, 4.0),
        (4, 7, 11, "Contains：3 and 4 and 5 and -1", None, None),
    ]


def test_bursts_end_after_two_idle_seconds_and_leave_the_state(spark):
    job = key_jobs.bursts(disorder_seconds=0)

    def batch(*values):
        return spark.createDataFrame(
            [(s, k, v, dt.datetime(2026, 3, 2, 0, 0, sec)) for s, k, v, sec in values],
            "seq long, key long, value long, ts timestamp",
        )

    found = job.combine(batch((1, 1, 5, 0), (2, 1, 6, 1), (3, 1, 7, 3), (4, 2, 1, 4)), None)
    assert {(r.key, r.first_seq, r.total) for r in job.results(found).collect()} == {(1, 1, 11)}
    later = job.combine(batch((5, 2, 9, 5)), job.carry(found))
    assert {(r.key, r.first_seq, r.total) for r in job.results(later).collect()} == {(1, 3, 7)}
    assert [(r.key, r.rows, r.total) for r in job.carry(later).collect()] == [(2, 2, 10)]


def test_bursts_do_not_depend_on_cuts_when_times_go_back(spark):
    start, job = dt.datetime(2026, 3, 2), key_jobs.bursts(disorder_seconds=10)
    seconds = [0, 9, 1, 3, 12, 2, 12, 11, 30, 21, 23, 40]
    table = [(i, i % 2, i, start + dt.timedelta(seconds=s)) for i, s in enumerate(seconds)]
    want, last = {}, {}
    for seq, key, value, ts in table:
        if key not in last or (ts - last[key][0]).total_seconds() >= 2:
            last[key] = (ts, seq)
        first = last[key][1]
        last[key] = (ts, first)
        rows, total = want.get((key, first), (0, 0))
        want[key, first] = (rows + 1, total + value)
    for cut in (1, 5, 12):
        found, carried = [], None
        for at in range(0, len(table), cut):
            batch = spark.createDataFrame(table[at:at + cut], "seq long, key long, value long, ts timestamp")
            combined = job.combine(batch, carried)
            found += job.results(combined).collect()
            kept = job.carry(combined)
            carried = spark.createDataFrame(kept.collect(), kept.schema)
        found += carried.collect()
        assert len(found) == len(want)
        assert {(r["key"], r["first_seq"]): (r["rows"], r["total"]) for r in found} == want


def test_pair_monitor_peaks_and_state_lookup(spark, sf_small, tmp_path):
    source = f"{sf_small}/pair_lines.parquet"
    root, got = run_in_cuts(spark, source, tmp_path, key_jobs.pair_peaks(), 3, keyed.parse_pairs)
    got, want = rows(got, ["key", "block"]), rows(keyed.pair_average_peak(spark, sf_small), ["key", "block"])
    assert len(got) == len(want) > 0
    assert got.equals(want)
    state = rows(key_jobs.pair_state(read_carried(spark, root)), ["key"])
    expected = rows(keyed.pair_state_snapshot(spark, sf_small), ["key"])
    assert state.astype("float64").equals(expected.astype("float64"))
    rejects = spark.read.parquet(f"{root}/quarantine").count()
    assert rejects == keyed.pair_line_rejects(spark, sf_small).count() > 0


@pytest.mark.parametrize("stream_job,batch_job,order", [
    (jobs.resume_running_sum, keyed.running_reduce, ["seq"]),
    (jobs.block_average_stream, keyed.block_average, ["key", "block"]),
    (jobs.station_running_duration_stream, calls.station_running_duration, ["seq"]),
    (jobs.access_log_landing_stream, access_log.ingest_access_log, ["seq"]),
    (jobs.click_order_match_stream, messages.click_order_match,
     ["click_partition", "click_offset", "order_partition", "order_offset"]),
], ids=["running_sum", "block_average", "station_running", "landing", "click_order"])
def test_stream_jobs_equal_batch_jobs(spark, sf_small, stream_job, batch_job, order):
    got = rows(stream_job(spark, sf_small), order)
    want = rows(batch_job(spark, sf_small), order)
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want) > 0
    assert got.equals(want)


@pytest.mark.parametrize("job,whole,order", [
    (jobs.hot_pages_job(), access_log.hot_pages_replay, ["window_end", "rank"]),
    (page_windows(newest_before_line, "1 minute", "1 minute"), access_log.watermarked_counts,
     ["window_start", "url"]),
], ids=["hot_pages", "page_views"])
def test_page_windows_come_out_once_whatever_the_cuts(spark, sf_small, tmp_path, job, whole, order):
    source = f"{sf_small}/access_log_lines.parquet"
    root, got = run_in_cuts(spark, source, tmp_path, job, 3, access_log.parse_lines)
    emitted = spark.read.parquet(f"{root}/results")
    assert emitted.select("window_end", "batch_id").distinct().groupBy("window_end").count().where(
        "count > 1").isEmpty()
    got, want = rows(got, order), rows(whole(access_log.ingest_access_log(spark, sf_small)), order)
    assert len(got) == len(want) > 0
    assert got[list(want.columns)].equals(want)


def test_windows_close_between_landed_files_of_text_lines(spark, tmp_path):
    landing, root = tmp_path / "in", str(tmp_path / "job")
    landing.mkdir()
    # Made-up log lines for the test; the second file repeats a time of the first, too late.
    days = {
        "access-20260302-a.log": "1.1.1.1 - - 02/03/2026:10:00:01 +0000 GET /a\nno log line\n"
                                 "1.1.1.1 - - 02/03/2026:12:00:00 +0000 GET /b\n",
        "access-20260303-a.log": "1.1.1.2 - - 02/03/2026:10:00:01 +0000 GET /late\n"
                                 "1.1.1.2 - - 03/03/2026:10:00:00 +0000 GET /c\n",
    }
    job = page_windows(newest_before_file, "1 minute", "1 minute")
    for name, text in days.items():
        (landing / name).write_text(text)
        lines = access_log.parse_lines(stream_text_lines(spark, str(landing)))
        run_until_done(start_carried(lines, root, job))
    got = {(r.url, r.views) for r in read_results(spark, root, job).collect()}
    assert got == {("/a", 1), ("/b", 1), ("/c", 1)}
    assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_rows_find_their_files_mark_where_they_are(spark):
    day = lambda n: dt.datetime(2026, 3, n)
    files = ["logs/access-20260302-b.log", "access-20260302", "x/access-20260303.log", "", "x/", "a\nb", None]
    events = spark.createDataFrame([(f, day(9 - i)) for i, f in enumerate(files)], "file_name string, event_time timestamp")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        marked = newest_before_file(events)
        got = {r.file_name: r.high_water for r in marked.collect()}
        plan = marked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    # The newest row has no file name: it comes before all others and is left out itself.
    assert got == {"": day(3), "x/": day(3), "a\nb": day(6), files[0]: day(6), files[1]: day(6), files[2]: day(9)}
    assert "SortMergeJoin" not in plan


def test_rolling_word_count_stream_resumes(spark, sf_small, tmp_path):
    use_rocksdb_state(spark)
    source = f"{sf_small}/text_lines.parquet"
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "c"))
    schema = spark.read.parquet(source).schema
    land_in_parts(source, landing, 3, 0, 1)

    def run():
        lines = stream_folder(spark, landing, schema, max_files=1).select("seq", "line")
        run_until_done(start_to_parquet(jobs.rolling_word_counts(lines), out, ckpt))

    run()
    land_in_parts(source, landing, 3, 1, 3)
    run()
    got = rows(spark.read.parquet(out), ["seq", "pos"])
    from tidepool.plans import words
    want = rows(words.rolling_word_count(spark, sf_small), ["seq", "pos"])
    assert len(got) == len(want) > 0
    assert got.equals(want)


def test_message_tail_resumes_without_repeats(spark, sf_small, tmp_path):
    source = f"{sf_small}/click_messages.parquet"
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "out", "c"))
    table = pq.read_table(source)
    os.makedirs(landing)
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(landing, "a.parquet"))
    schema = spark.read.parquet(source).schema

    def run():
        run_until_done(jobs.tail_messages(stream_folder(spark, landing, schema), out, ckpt))

    run()
    pq.write_table(table.slice(half), os.path.join(landing, "b.parquet"))
    run()
    got = spark.read.text(out)
    assert got.count() == table.num_rows
    keys = got.select(F.split("value", "\t").getItem(0).alias("p"),
                      F.split("value", "\t").getItem(1).alias("o")).distinct().count()
    assert keys == table.num_rows


def test_pair_monitor_text_lines(spark, sf_small):
    got = sorted(map(tuple, jobs.pair_monitor_text_sink(spark, sf_small).collect()))
    want = sorted((r.last_seq, f"({r.key},{r.peak})")
                  for r in keyed.pair_average_peak(spark, sf_small).collect())
    assert got == want and got


def test_batch_merges_give_the_same_table_as_one_pass(spark, sf_small, tmp_path):
    from tidepool.plans import calls as call_jobs
    from tidepool.streaming.merge import read_latest, start_versioned_merge

    source = f"{sf_small}/call_log_lines.parquet"
    landing, table, ckpt = (str(tmp_path / n) for n in ("in", "t", "c"))
    land_in_parts(source, landing, 4, 0, 4)
    schema = spark.read.parquet(source).schema
    stream = stream_folder(spark, landing, schema, max_files=1)
    calls_stream = call_jobs.accepted_calls(stream.select("seq", "file_name", "line"))
    run_until_done(start_versioned_merge(calls_stream, table, ckpt, call_jobs.merge_call_details))
    got = rows(read_latest(spark, table), ["sid", "call_in", "call_out", "call_time"])
    want = rows(call_jobs.call_detail_upsert(spark, sf_small), ["sid", "call_in", "call_out", "call_time"])
    assert len(got) == len(want) > 0
    assert got[list(want.columns)].equals(want)
    again = call_jobs.merge_call_details(read_latest(spark, table),
                                         call_jobs.ingest_call_records(spark, sf_small))
    assert again.count() == len(want)


def test_order_dedup_merge_is_idempotent(spark, sf_small):
    orders = messages.orders(spark, sf_small)
    once = messages.merge_first_deliveries(None, orders)
    twice = messages.merge_first_deliveries(once, orders)
    order = ["order_id"]
    assert rows(once, order).equals(rows(twice, order))
    assert rows(once, order).equals(rows(messages.order_dedup(spark, sf_small), order))


def test_batch_job_runners_write_results(spark, tmp_path):
    from tidepool.plans import access_log as logs, words

    folder = tmp_path / "logs"
    folder.mkdir()
    # Made-up log lines for the test: two good lines and one broken line.
    (folder / "a.log").write_text(
        "1.1.1.1 - - 17/05/2015:10:05:04 +0000 GET /a\n"
        "1.1.1.2 - - 17/05/2015:10:05:09 +0000 GET /b\nnot a log line\n")
    out = tmp_path / "out"
    logs.run_hot_pages(spark, str(folder), str(out / "rank"), str(out / "bad"), str(out / "report"))
    assert spark.read.parquet(str(out / "bad")).count() == 1
    assert spark.read.parquet(str(out / "rank")).count() > 0
    assert spark.read.text(str(out / "report")).count() > 0
    words.run_word_count(spark, str(folder), str(out / "words"))
    counts = {r.word: r["count"] for r in spark.read.parquet(str(out / "words")).collect()}
    assert counts["GET"] == 2 and counts["log"] == 1


def test_windowed_word_count_stream_emits_closed_windows(spark, sf_small, tmp_path):
    from tidepool.plans import words

    source = f"{sf_small}/text_lines.parquet"
    landing, out, ckpt = (str(tmp_path / n) for n in ("in", "o", "c"))
    land_in_parts(source, landing, 3, 0, 3)
    lines = stream_folder(spark, landing, spark.read.parquet(source).schema, max_files=1)
    run_until_done(jobs.windowed_word_counts(lines.select("ingest_ts", "line"), out, ckpt))
    last = spark.read.parquet(source).agg(F.max("ingest_ts")).first()[0]
    want = words.windowed_word_count(spark, sf_small).where(F.col("window_end") <= F.lit(last))
    order = ["window_start", "word"]
    g, w = rows(spark.read.parquet(out), order), rows(want, order)
    assert len(g) == len(w) > 0
    assert g.equals(w)


def test_processing_time_join_pairs_rows_read_together(spark, sf_small):
    got = jobs.click_order_match_stream(spark, sf_small, processing_time=True)
    # All rows are read in one micro-batch, so ids match within one window of its clock.
    assert got.select("window_start").distinct().count() == 1
    assert got.count() > 0
