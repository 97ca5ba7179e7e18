import datetime as dt

import pytest

from tidepool.plans import access_log as job
from tests.compare import assert_same_rows

CASES = [
    ("ingest_access_log", job.INGEST_ACCESS_LOG_SQL),
    ("access_log_rejects", job.ACCESS_LOG_REJECTS_SQL),
    ("ingest_access_log_zoned", job.INGEST_ACCESS_LOG_ZONED_SQL),
    ("hot_pages", job.HOT_PAGES_SQL),
    ("hot_pages_ascending", job.HOT_PAGES_ASCENDING_SQL),
    ("hot_pages_report", job.HOT_PAGES_REPORT_SQL),
    ("sliding_page_views", job.SLIDING_PAGE_VIEWS_SQL),
    ("tumbling_page_views", job.TUMBLING_PAGE_VIEWS_SQL),
    ("url_view_totals", job.URL_VIEW_TOTALS_SQL),
    ("daily_trending_pages", job.DAILY_TRENDING_PAGES_SQL),
    ("hot_pages_stream", job.HOT_PAGES_STREAM_SQL),
    ("watermarked_page_views", job.WATERMARKED_PAGE_VIEWS_SQL),
    ("visitor_sessions", job.VISITOR_SESSIONS_SQL),
    ("hourly_status_counts", job.HOURLY_STATUS_COUNTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_small, name, sql):
    assert_same_rows(getattr(job, name)(spark, sf_small), sql, sf_small)


def test_a_visit_ends_after_thirty_idle_minutes(spark):
    def view(seq, hour, minute, url, second=0):
        return (seq, "1.1.1.1", "-", dt.datetime(2026, 3, 2, hour, minute, second), url)

    events = spark.createDataFrame(
        [view(1, 10, 10, "/in"), view(5, 10, 39, "/out", 59), view(2, 11, 9, "/next", 59),
         view(4, 11, 9, "/last", 59), view(3, 10, 20, "/late")],
        "seq long, ip string, user_id string, event_time timestamp, url string",
    )
    got = sorted((r.views, r.entry_url, r.exit_url) for r in job.sessions(events).collect())
    assert got == [(2, "/next", "/last"), (3, "/in", "/out")]
