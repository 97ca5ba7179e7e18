import pytest

from tidepool.plans import calls as job
from tests.compare import assert_same_rows

CASES = [
    ("ingest_call_records", job.INGEST_CALL_RECORDS_SQL),
    ("call_record_rejects", job.CALL_RECORD_REJECTS_SQL),
    ("success_call_durations", job.SUCCESS_CALL_DURATIONS_SQL),
    ("station_call_totals", job.STATION_CALL_TOTALS_SQL),
    ("station_running_duration", job.STATION_RUNNING_DURATION_SQL),
    ("station_hourly_success", job.STATION_HOURLY_SUCCESS_SQL),
    ("station_peak_calls", job.STATION_PEAK_CALLS_SQL),
    ("call_detail_upsert", job.CALL_DETAIL_UPSERT_SQL),
    ("ship_call_log_to_kafka", job.SHIP_CALL_LOG_TO_KAFKA_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(job, name)(spark, sf_small), sql, sf_small)


def test_running_duration_is_independent_of_chunking(spark, sf_small):
    whole = job.station_running_duration(spark, sf_small).toPandas()
    chunked = job.station_running_duration(spark, sf_small, chunk_width=7).toPandas()
    key = ["seq"]
    assert whole.sort_values(key).reset_index(drop=True).equals(
        chunked.sort_values(key).reset_index(drop=True)
    )


def test_load_writes_three_tables_and_rerun_adds_nothing(spark, sf_small, tmp_path):
    from pyspark.sql import functions as F

    lines = spark.read.parquet(f"{sf_small}/call_log_lines.parquet")
    paths = [str(tmp_path / n) for n in ("detail", "success", "quarantine")]
    fixed = F.lit("2026-03-09 00:00:00").cast("timestamp")
    job.load_call_records(spark, lines, *paths, load_time=fixed)
    first = [spark.read.parquet(p).count() for p in paths]
    job.load_call_records(spark, lines, *paths, load_time=fixed)
    second = [spark.read.parquet(p).count() for p in paths]
    assert first == second
    assert first[0] + first[2] == lines.count()
    detail = spark.read.parquet(paths[0])
    assert detail.select("id").distinct().count() == first[0]


def test_a_call_that_ends_as_another_starts_is_not_in_progress(spark):
    # Made-up calls for the test: 0-10 s, 5-15 s, 10-11 s and a failed one.
    details = spark.createDataFrame(
        [("a", "success", 0, 10), ("a", "success", 5000, 10), ("a", "success", 10000, 1),
         ("a", "fail", 5000, 10)],
        "sid string, call_type string, call_time long, duration int",
    )
    row = job.peak_calls(details).first()
    assert (row.calls, row.peak_calls, row.peak_at.second) == (3, 2, 5)
