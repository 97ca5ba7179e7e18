import pytest

from tidepool.plans import messages as job
from tests.compare import assert_same_rows

CASES = [
    ("ingest_clicks", job.INGEST_CLICKS_SQL),
    ("ingest_orders", job.INGEST_ORDERS_SQL),
    ("click_message_rejects", job.CLICK_MESSAGE_REJECTS_SQL),
    ("order_message_rejects", job.ORDER_MESSAGE_REJECTS_SQL),
    ("order_dedup", job.ORDER_DEDUP_SQL),
    ("kafka_message_tail", job.KAFKA_MESSAGE_TAIL_SQL),
    ("order_messages_since", job.ORDER_MESSAGES_SINCE_SQL),
    ("click_order_match", job.CLICK_ORDER_MATCH_SQL),
    ("click_order_match_closed", job.CLICK_ORDER_MATCH_CLOSED_SQL),
    ("click_order_outer_match", job.CLICK_ORDER_OUTER_MATCH_SQL),
    ("click_to_order_interval", job.CLICK_TO_ORDER_INTERVAL_SQL),
    ("merchandise_hourly_activity", job.MERCHANDISE_HOURLY_ACTIVITY_SQL),
    ("daily_merchandise_revenue", job.DAILY_MERCHANDISE_REVENUE_SQL),
    ("click_order_conversion", job.CLICK_ORDER_CONVERSION_SQL),
]


def test_latest_click_is_independent_of_chunking(spark, sf_mid):
    c = job.clicks(spark, sf_mid)
    o = job.order_dedup(spark, sf_mid)
    cols = ["partition", "offset", "last_click"]
    hourly = job.latest_click_before(c, o).select(*cols).toPandas().sort_values(cols[:2])
    tiny = job.latest_click_before(c, o, "1 second").select(*cols).toPandas().sort_values(cols[:2])
    assert len(hourly) > 0
    assert hourly.reset_index(drop=True).equals(tiny.reset_index(drop=True))


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert_same_rows(getattr(job, name)(spark, sf_mid), sql, sf_mid)
