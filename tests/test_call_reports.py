import os

import pandas as pd
from hypothesis import given
from hypothesis import strategies as st

from tidepool.plans import call_reports, calls
from tidepool.sources.tables import numbered_text_lines


def test_quantiles_are_within_a_hundredth_of_their_rank(spark, sf_mid):
    got = call_reports.station_call_length_quantiles(spark, sf_mid).toPandas()
    rows = calls.ingest_call_records(spark, sf_mid).where("call_type = 'success'").toPandas()
    rows["hour"] = pd.to_datetime(rows["call_time"], unit="ms").dt.floor("h")
    rows["day"] = rows["hour"].dt.floor("D")
    lengths = {
        (sid, period, start): own["duration"]
        for period in ("hour", "day") for (sid, start), own in rows.groupby(["sid", period])
    }
    assert len(got) == len(lengths)
    for r in got.itertuples():
        own = lengths[r.sid, r.period, r.period_start]
        assert r.calls == len(own)
        for q, value in ((0.5, r.median), (0.95, r.p95)):
            assert (own <= value).sum() >= (q - 0.01) * len(own) and (own < value).sum() <= (q + 0.01) * len(own)


def test_merged_summaries_of_a_busy_station(spark):
    rows = spark.range(200_000).selectExpr(
        "id as seq", "'s' as sid", "'success' as call_type", "id * 431 as call_time", "cast(id * 7919 % 100003 as int) as duration"
    )
    got = {r["period_start"].isoformat(): (r["calls"], r["median"], r["p95"])
           for r in call_reports.call_length_quantiles(call_reports.hourly_lengths(rows)).where("period = 'day'").collect()}
    assert len(got) == 1
    for n, median, p95 in got.values():
        assert n == 200_000 and abs(median - 50_000) < 1000 and abs(p95 - 95_000) < 1000


def test_lines_keep_their_numbers_when_files_land(spark, tmp_path):
    folder = tmp_path / "log"
    folder.mkdir()
    text = {"b.log": [f"b{i}" * (i % 50) for i in range(3000)], "c.log": ["x", "", "x"]}
    for name, lines in text.items():
        (folder / name).write_text("".join(f"{x}\n" for x in lines))

    def numbered():
        rows = numbered_text_lines(spark, str(folder)).collect()
        return {(os.path.basename(r["file_name"]), r["number"]): r["line"] for r in rows}

    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        first = numbered()
        assert first == {(name, i): x for name, lines in text.items() for i, x in enumerate(lines, 1)}
        (folder / "a.log").write_text("new\n" * 700)
        with open(folder / "c.log", "a") as c:
            c.write("more\n")
        later = numbered()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert first.items() <= later.items() and len(later) == len(first) + 701


@given(st.dictionaries(st.text(max_size=3), st.integers(1, 1000), max_size=30))
def test_no_partition_is_fuller_than_another_by_more_than_its_smallest_key(loads):
    places = call_reports.station_partitions(loads)
    own = [[n for k, n in loads.items() if places[k] == p] for p in range(6)]
    assert all(sum(p) - sum(q) <= min(p, default=0) for p in own for q in own)


def test_lines_are_published_by_station(spark, sf_mid):
    got = call_reports.call_log_by_station(spark, sf_mid).toPandas().sort_values(["partition", "seq"])
    lines = spark.read.parquet(f"{sf_mid}/call_log_lines.parquet").toPandas().set_index("seq")["line"]
    assert len(got) == len(lines)
    assert all(bytes(v).decode() == lines[s] and bytes(k).decode() == lines[s].split(",")[0]
               for s, k, v in zip(got["seq"], got["key"], got["value"]))
    assert got.groupby("partition")["offset"].apply(lambda o: list(o) == list(range(len(o)))).all()
    assert got.assign(key=got["key"].map(bytes)).groupby("key")["partition"].nunique().max() == 1
    sizes = got["partition"].value_counts().reindex(range(6), fill_value=0)
    assert sizes.max() - sizes.min() <= len(lines) / 100
