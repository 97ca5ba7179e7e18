import datetime as dt
import os

import pytest

from tidepool.plans import calls
from tidepool.sources.kafka import source_options
from tidepool.sources.tables import numbered_text_lines, read_text_lines


def test_kafka_source_options():
    base = source_options("b:9092", topic="click_events")
    assert base == {"kafka.bootstrap.servers": "b:9092", "subscribe": "click_events",
                    "startingOffsets": "earliest"}
    since = source_options("b:9092", topic="t", start=dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc))
    assert since["startingTimestamp"] == "1772668800000"
    offsets = source_options("b:9092", pattern="click_.*", start={"t": {0: 5, 1: 7}})
    assert offsets["subscribePattern"] == "click_.*"
    assert offsets["startingOffsets"] == '{"t": {"0": 5, "1": 7}}'
    with pytest.raises(ValueError):
        source_options("b:9092")


def test_call_load_into_database_is_replay_safe(spark, sf_small):
    # An embedded in-memory Derby database, visible only to this process.
    url = "jdbc:derby:memory:tidepool_calls;create=true"
    lines = spark.read.parquet(f"{sf_small}/call_log_lines.parquet")
    first = calls.load_call_records_jdbc(spark, lines, url)
    again = calls.load_call_records_jdbc(spark, lines, url)
    assert first[0] == calls.ingest_call_records(spark, sf_small).count()
    assert first[1] == calls.success_call_durations(spark, sf_small).count()
    assert again == (0, 0)
    from tidepool.sources.jdbc import read_table
    detail = read_table(spark, url, "stationlog")
    assert detail.count() == first[0]
    assert detail.select("id").distinct().count() == first[0]


def test_loading_a_grown_folder_again_adds_only_what_is_new(spark, tmp_path):
    # Made-up call lines, two of them alike. The database is seen by this process only.
    url = "jdbc:derby:memory:tidepool_grown;create=true"
    folder = tmp_path / "calls"
    folder.mkdir()
    (folder / "m.log").write_text("s1,a,b,success,1000,5\ns1,a,b,success,1000,5\nsid,header\n")

    def load():
        lines = numbered_text_lines(spark, str(folder)).withColumnRenamed("number", "seq")
        return calls.load_call_records_jdbc(spark, lines, url)

    assert load() == (2, 2) and load() == (0, 0)
    (folder / "a.log").write_text("s1,a,b,success,1000,5\ns2,a,b,busy,2000,0\n")
    with open(folder / "m.log", "a") as log:
        log.write("s3,a,b,success,3000,7\n")
    assert load() == (3, 2) and load() == (0, 0)


def test_text_lines_count_on_when_files_land(spark, tmp_path):
    for age, name in ((300, "b.log"), (200, "a.log"), (100, "0.log")):
        (tmp_path / name).write_text(f"{name} 1\n{name} 2\n")
        os.utime(tmp_path / name, (2_000_000_000 - age,) * 2)
        lines = [r["line"] for r in read_text_lines(spark, str(tmp_path)).orderBy("seq").collect()]
        assert lines[-2:] == [f"{name} 1", f"{name} 2"]
    assert lines == [f"{n} {i}" for n in ("b.log", "a.log", "0.log") for i in (1, 2)]
    assert [r["seq"] for r in read_text_lines(spark, str(tmp_path)).orderBy("seq").collect()] == [1, 2, 3, 4, 5, 6]


def test_text_folder_lines(spark, tmp_path):
    from tidepool.plans import access_log
    folder = tmp_path / "logs"
    folder.mkdir()
    # A made-up log file with one good line, one empty line and one broken line.
    (folder / "a.log").write_text(
        "10.1.1.9 - ada 04/03/2026:17:00:01 +0000 GET /stock?page=2\n\nbroken line\n")
    lines = read_text_lines(spark, str(folder))
    assert lines.count() == 3
    assert {r.file_name.rsplit("/", 1)[-1] for r in lines.collect()} == {"a.log"}
    parsed = access_log.parse_lines(lines.withColumn("seq", lines["line"].isNull().cast("long")))
    assert parsed.where("accepted").count() == 1
