"""Click and order messages from the message log: decoding, quarantine, joins and rollups.

Both topics arrive as message-log records (topic, partition, offset, timestamp, key, value).
A value is accepted when it is one JSON object; fields bind by exact name and stay text
(money included), see `tidepool.functions.messages`. A row's time is its record timestamp.
Merchandise ids match only when exactly equal; a null id matches nothing.

Joins:
* `window_match`: clicks and orders of the same id in the same 10-second window (all pairs).
* `window_outer_match`: the same as a full outer join, unmatched rows of both sides kept.
* `interval_match`: orders placed 0 to 10 minutes after a click of the same id. Orders are
  copied into the two 10-minute buckets that can hold a matching click, so the join is an
  equi-join on (id, bucket) plus a range filter and never compares all of a hot id's rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.messages import json_fields, utf8_text
from tidepool.operators.ranking import top_n
from tidepool.operators.scan import running_aggregate
from tidepool.operators.windows import micros, tumbling, window_bounds
from tidepool.session import use_utc
from tidepool.sources.tables import read_table

CLICKS = "click_messages"
ORDERS = "order_messages"
RECORD = ["partition", "offset", "timestamp"]
CLICK_FIELDS = {"merchandiseId": "merchandise_id", "merchandiseName": "merchandise_name"}
ORDER_FIELDS = {
    "orderId": "order_id", "merchandiseId": "merchandise_id", "price": "price",
    "couponMoney": "coupon_money", "rebateAmount": "rebate_amount",
}
ORDER_COLUMNS = list(ORDER_FIELDS.values())


def decode(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Add `accepted` and one text column per JSON field to message-log records."""
    decoded = records.withColumn("_json", json_fields(F.col("value"), list(fields)))
    return decoded.select(
        *records.columns,
        F.col("_json.ok").alias("accepted"),
        *[F.col(f"_json.{name}").alias(out) for name, out in fields.items()],
    )


def _records(spark: SparkSession, folder: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, table, [*RECORD, "key", "value"])


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    rows = decode(_records(spark, folder, CLICKS), CLICK_FIELDS)
    return rows.where("accepted").select(*RECORD, *CLICK_FIELDS.values())


def orders(spark: SparkSession, folder: str) -> DataFrame:
    rows = decode(_records(spark, folder, ORDERS), ORDER_FIELDS)
    return rows.where("accepted").select(*RECORD, *ORDER_COLUMNS)


def _rejects(spark: SparkSession, folder: str, table: str, fields: dict[str, str]) -> DataFrame:
    rows = decode(_records(spark, folder, table), fields)
    return rows.where(~F.col("accepted")).select(*RECORD, "key", "value")


def ingest_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted click messages: partition, offset, timestamp, merchandise id and name."""
    return clicks(spark, folder)


def ingest_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted order messages with the five order fields as text."""
    return orders(spark, folder)


def click_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Click records whose value is missing or not one JSON object, unchanged."""
    return _rejects(spark, folder, CLICKS, CLICK_FIELDS)


def order_message_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Order records whose value is missing or not one JSON object, unchanged."""
    return _rejects(spark, folder, ORDERS, ORDER_FIELDS)


def first_delivery(order_rows: DataFrame) -> DataFrame:
    """One row per order id: the earliest record (timestamp, then partition, then offset).

    `min` over a struct compares its fields in order, and is combined before the shuffle,
    so a redelivered id costs one row per task.
    """
    first = order_rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.min(F.struct(*RECORD, *[c for c in ORDER_COLUMNS if c != "order_id"])).alias("_f")
    )
    return first.select(
        "order_id", "_f.partition", "_f.offset", "_f.timestamp", "_f.merchandise_id",
        "_f.price", "_f.coupon_money", "_f.rebate_amount",
    )


def merge_first_deliveries(table: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch of order rows into the deduplicated order table by order id.

    The table's rows are first deliveries themselves, so merging is `first_delivery` over
    both; merging the same batch twice, or a redelivered message, changes nothing.
    """
    cols = ["order_id", *RECORD, *[c for c in ORDER_COLUMNS if c != "order_id"]]
    rows = batch.select(*cols)
    if table is not None:
        rows = table.select(*cols).unionByName(rows)
    return first_delivery(rows)


def order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Orders without redeliveries: one row per order id, its first delivery."""
    return first_delivery(orders(spark, folder))


def kafka_message_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Every click record from the earliest offset as text (invalid UTF-8 -> U+FFFD)."""
    records = _records(spark, folder, CLICKS)
    return records.select(*RECORD, utf8_text(F.col("value")).alias("text"))


def messages_since(records: DataFrame, start: dt.datetime) -> DataFrame:
    """Records from each partition's first offset with timestamp >= start, onwards.

    This is where a consumer started by timestamp begins reading: later records of the
    partition follow whatever their timestamps. Partitions with no such record give none.
    """
    begin = records.where(F.col("timestamp") >= F.lit(start)).groupBy("partition").agg(
        F.min("offset").alias("_begin")
    )
    # One row per partition of the topic, so it is small enough for every task.
    return records.join(F.broadcast(begin), "partition").where(F.col("offset") >= F.col("_begin")).select(
        *RECORD, utf8_text(F.col("value")).alias("text")
    )


ORDERS_SINCE = dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc)


def order_messages_since(spark: SparkSession, folder: str) -> DataFrame:
    """The order topic read from 2026-03-05 00:00 UTC, as a consumer started by timestamp."""
    return messages_since(_records(spark, folder, ORDERS), ORDERS_SINCE)


def _sides(spark: SparkSession, folder: str, size: str):
    return _windowed(clicks(spark, folder), orders(spark, folder), size)


def _windowed(click_rows: DataFrame, order_rows: DataFrame, size: str):
    c = tumbling(click_rows, "timestamp", size).select(
        "window_start", "window_end", "merchandise_id",
        F.col("partition").alias("click_partition"), F.col("offset").alias("click_offset"),
    )
    o = tumbling(order_rows, "timestamp", size).select(
        "window_start", "window_end", "merchandise_id",
        F.col("partition").alias("order_partition"), F.col("offset").alias("order_offset"),
        "price", "coupon_money", "rebate_amount",
    )
    return c, o


def window_match(click_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Inner join of windowed clicks and orders on (window, merchandise id)."""
    pairs = click_rows.join(
        order_rows, ["window_start", "window_end", "merchandise_id"], "inner"
    )
    line = F.array_join(
        F.array("merchandise_id", "price", "coupon_money", "rebate_amount"), "\t", ""
    )
    return pairs.select(
        "window_start", "window_end", "merchandise_id", "click_partition", "click_offset",
        "order_partition", "order_offset", "price", "coupon_money", "rebate_amount",
        line.alias("line"),
    )


def click_order_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every click-order pair of the same merchandise in the same 10-second window."""
    return window_match(*_sides(spark, folder, "10 seconds"))


def with_arrival_day(rows: DataFrame) -> DataFrame:
    """Add `arrival_day`: the UTC day of the largest timestamp up to the row's own offset in
    its partition, which is when a late row was really appended."""
    marked = running_aggregate(
        rows, ["partition"], ["offset"], F.unix_micros("timestamp"), "_newest", how="max"
    )
    return marked.withColumn("arrival_day", F.to_date(F.timestamp_micros("_newest"))).drop("_newest")


def closed_window_match(
    click_rows: DataFrame, order_rows: DataFrame, delay: str = "10 seconds"
) -> DataFrame:
    """The 10-second window join of both topics fed one day at a time, all windows closed.

    A day's watermark is the smaller of the topics' newest timestamps over earlier days, less
    `delay`. Rows whose window had closed by then are dropped. Rows without a merchandise id
    can match nothing and do not move the watermark.
    """
    size = micros("10 seconds")
    c, o = (
        with_arrival_day(rows.where(F.col("merchandise_id").isNotNull()))
        for rows in (click_rows, order_rows)
    )
    # One row per day, so a single ordered window over them stays small.
    newest = c.select("arrival_day", F.col("timestamp").alias("c"), F.lit(None).alias("o")).unionByName(
        o.select("arrival_day", F.lit(None).alias("c"), F.col("timestamp").alias("o"))
    ).groupBy("arrival_day").agg(F.max("c").alias("c"), F.max("o").alias("o"))
    earlier = Window.orderBy("arrival_day").rowsBetween(Window.unboundedPreceding, -1)
    clicked, ordered = F.max("c").over(earlier), F.max("o").over(earlier)
    marks = newest.select("arrival_day", F.when(
        clicked.isNotNull() & ordered.isNotNull(),
        F.unix_micros(F.least(clicked, ordered)) - micros(delay),
    ).alias("_mark"))

    def on_time(rows: DataFrame) -> DataFrame:
        end = (F.floor(F.unix_micros("timestamp") / size) + 1) * size
        return rows.join(marks, "arrival_day").where(F.col("_mark").isNull() | (end > F.col("_mark")))

    return window_match(*_windowed(on_time(c), on_time(o), "10 seconds"))


def click_order_match_closed(spark: SparkSession, folder: str) -> DataFrame:
    """Click-order pairs as the daily fed window join emits them, late rows left out."""
    return closed_window_match(clicks(spark, folder), orders(spark, folder))


def window_outer_match(click_rows: DataFrame, order_rows: DataFrame) -> DataFrame:
    """Full outer join of windowed clicks and orders; null ids never match."""
    c, o = click_rows.alias("c"), order_rows.alias("o")
    cond = (
        (F.col("c.merchandise_id") == F.col("o.merchandise_id"))
        & (F.col("c.window_start") == F.col("o.window_start"))
    )
    joined = c.join(o, cond, "full_outer")
    return joined.select(
        F.coalesce("c.window_start", "o.window_start").alias("window_start"),
        F.coalesce("c.window_end", "o.window_end").alias("window_end"),
        F.coalesce("c.merchandise_id", "o.merchandise_id").alias("merchandise_id"),
        "c.click_partition", "c.click_offset", "o.order_partition", "o.order_offset",
        "o.price", "o.coupon_money", "o.rebate_amount",
    )


def click_order_outer_match(spark: SparkSession, folder: str) -> DataFrame:
    """Matched pairs plus unmatched clicks and orders per merchandise and 10-second window."""
    return window_outer_match(*_sides(spark, folder, "10 seconds"))


def interval_match(
    click_rows: DataFrame, order_rows: DataFrame, within: str = "10 minutes"
) -> DataFrame:
    """Pairs with equal id and click.time <= order.time <= click.time + within."""
    width = micros(within)
    c = click_rows.select(
        "merchandise_id", F.col("partition").alias("click_partition"),
        F.col("offset").alias("click_offset"), F.col("timestamp").alias("click_time"),
        F.floor(F.unix_micros("timestamp") / width).alias("_bucket"),
    ).where(F.col("merchandise_id").isNotNull())
    o_bucket = F.floor(F.unix_micros("timestamp") / width)
    o = order_rows.select(
        "merchandise_id", F.col("partition").alias("order_partition"),
        F.col("offset").alias("order_offset"), F.col("timestamp").alias("order_time"),
        F.explode(F.array(o_bucket - 1, o_bucket)).alias("_bucket"),
    ).where(F.col("merchandise_id").isNotNull())
    pairs = c.join(o, ["merchandise_id", "_bucket"], "inner").where(
        (F.col("click_time") <= F.col("order_time"))
        & (F.unix_micros("order_time") <= F.unix_micros("click_time") + width)
    )
    return pairs.select(
        "merchandise_id", "click_partition", "click_offset", "click_time",
        "order_partition", "order_offset", "order_time",
    )


def click_to_order_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks paired with orders of the same merchandise 0 to 10 minutes after them."""
    return interval_match(clicks(spark, folder), orders(spark, folder))


def activity_counts(click_rows: DataFrame, order_rows: DataFrame, size: str) -> DataFrame:
    """Clicks and orders per window and merchandise id: a co-group of both streams.

    Both sides are tagged, unioned and grouped once, so each side is counted before the
    shuffle and no join is needed.
    """
    tagged = click_rows.select("timestamp", "merchandise_id", F.lit(1).alias("c"),
                               F.lit(0).alias("o")).unionByName(
        order_rows.select("timestamp", "merchandise_id", F.lit(0).alias("c"),
                          F.lit(1).alias("o")))
    start, end = window_bounds(F.col("timestamp"), size)
    return (
        tagged.where(F.col("merchandise_id").isNotNull())
        .groupBy(start.alias("window_start"), end.alias("window_end"), "merchandise_id")
        .agg(F.sum("c").cast("long").alias("clicks"), F.sum("o").cast("long").alias("orders"))
    )


def merchandise_hourly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and orders per merchandise and hour."""
    return activity_counts(clicks(spark, folder), orders(spark, folder), "1 hour")


def latest_click_before(
    click_rows: DataFrame, order_rows: DataFrame, chunk: str = "1 hour"
) -> DataFrame:
    """Each order with `last_click`: the latest click time of its merchandise at or before
    the order's time (an as-of join), null when there is none.

    Clicks and orders are unioned and a running maximum of click time is taken per id in
    time order, clicks before orders at equal times. The scan is chunked by time, so a
    merchandise with a tenth of all clicks is scanned by many tasks, and no click-order
    pairs are ever formed.
    """
    events = click_rows.select(
        "merchandise_id", F.unix_micros("timestamp").alias("_t"), F.lit(0).alias("_kind"),
        F.col("timestamp").alias("_click"), F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("timestamp"),
    ).unionByName(order_rows.select(
        "merchandise_id", F.unix_micros("timestamp").alias("_t"), F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_click"), "partition", "offset", "timestamp",
    )).where(F.col("merchandise_id").isNotNull())
    scanned = running_aggregate(
        events, ["merchandise_id"], ["_t", "_kind", "partition", "offset"],
        F.unix_micros("_click"), "_last", how="max", chunk_width=micros(chunk),
    )
    return scanned.where(F.col("_kind") == 1).select(
        "merchandise_id", "partition", "offset", "timestamp",
        F.timestamp_micros("_last").alias("last_click"),
    )


def click_order_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and merchandise: clicks, orders (each order id once), and orders placed
    within 10 minutes after a click of the same merchandise."""
    click_rows = clicks(spark, folder).where(F.col("merchandise_id").isNotNull())
    first = order_dedup(spark, folder).where(F.col("merchandise_id").isNotNull())
    matched = latest_click_before(click_rows, first)
    converted = (
        F.col("last_click").isNotNull()
        & (F.unix_micros("timestamp") - F.unix_micros("last_click") <= micros("10 minutes"))
    )
    per_day_orders = matched.groupBy(F.to_date("timestamp").alias("day"), "merchandise_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(converted, F.lit(1))).alias("converted_orders"),
    )
    per_day_clicks = click_rows.groupBy(F.to_date("timestamp").alias("day"), "merchandise_id").agg(
        F.count(F.lit(1)).alias("clicks")
    )
    return per_day_clicks.join(per_day_orders, ["day", "merchandise_id"], "full_outer").select(
        "day", "merchandise_id",
        F.coalesce("clicks", F.lit(0)).alias("clicks"),
        F.coalesce("orders", F.lit(0)).alias("orders"),
        F.coalesce("converted_orders", F.lit(0)).alias("converted_orders"),
    )


def also_viewed(clicked: DataFrame, most: int = 5) -> DataFrame:
    """For each merchandise the others that most of its users clicked too.

    Takes rows of merchandise_id and user_id; each user counts once for each merchandise.
    """
    seen = clicked.where("merchandise_id is not null and user_id is not null").distinct()
    other = seen.select("user_id", F.col("merchandise_id").alias("other_id"))
    shared = seen.join(other, "user_id").where(F.col("merchandise_id") != F.col("other_id"))
    users = shared.groupBy("merchandise_id", "other_id").agg(F.count(F.lit(1)).alias("users"))
    best = top_n(users, ["merchandise_id"], [F.col("users").desc(), F.col("other_id")], most)
    return best.select("merchandise_id", "rank", "other_id", "users")


def merchandise_also_viewed(spark: SparkSession, folder: str) -> DataFrame:
    """The five merchandise ids that share the most users with each."""
    fields = {"merchandiseId": "merchandise_id", "userId": "user_id"}
    return also_viewed(
        decode(_records(spark, folder, CLICKS), fields).where("accepted").select("merchandise_id", "user_id")
    )


DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def daily_revenue(first_orders: DataFrame) -> DataFrame:
    """Orders, priced orders and exact price total per UTC day and merchandise id.

    A price with more than 22 digits before the point is set aside, like one that is no number.
    """
    price = F.trim(F.col("price"), F.lit(" \t"))
    amount = F.when(price.rlike(DECIMAL_TEXT), price.try_cast("decimal(38,16)"))
    priced = amount.isNotNull()
    return (
        first_orders.where(F.col("merchandise_id").isNotNull())
        .groupBy(F.to_date("timestamp").alias("day"), "merchandise_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count(F.when(priced, F.lit(1))).alias("priced_orders"),
            F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(22,4)").alias("price_total"),
        )
    )


def daily_merchandise_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and merchandise: orders, priced orders, price total; each order once."""
    return daily_revenue(order_dedup(spark, folder))


# Reference SQL (DuckDB). Number fields keep their JSON text: taken from the raw value when
# the field holds a number, since DuckDB's JSON functions print numbers in their own form.
def _field_sql(name: str, out: str) -> str:
    return (
        f"CASE WHEN NOT ok THEN NULL "
        f"WHEN json_type(v, '$.{name}') IN ('UBIGINT','BIGINT','DOUBLE','HUGEINT') "
        f"THEN regexp_extract(v, '\"{name}\"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1) "
        f"ELSE json_extract_string(v, '$.{name}') END AS {out}"
    )


def _decoded_sql(table: str, fields: dict[str, str]) -> str:
    cols = ",\n    ".join(_field_sql(n, o) for n, o in fields.items())
    return f"""
  SELECT partition, "offset", "timestamp", key, value,
    ok AS accepted,
    {cols}
  FROM (SELECT *, coalesce(CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' END, false)
                  AS ok
        FROM (SELECT *, decode(value) AS v FROM {table}) s0) s
"""


MESSAGES_SQL = (
    "WITH click_rows AS (" + _decoded_sql("click_messages", CLICK_FIELDS) + "),\n"
    "order_rows AS (" + _decoded_sql("order_messages", ORDER_FIELDS) + "),\n"
    "clicks AS (SELECT * FROM click_rows WHERE accepted),\n"
    "orders AS (SELECT * FROM order_rows WHERE accepted),\n"
    """dedup AS (
  SELECT order_id, arg_min(partition, ("timestamp", partition, "offset")) AS partition,
         arg_min("offset", ("timestamp", partition, "offset")) AS "offset",
         min("timestamp") AS "timestamp",
         arg_min(merchandise_id, ("timestamp", partition, "offset")) AS merchandise_id,
         arg_min(price, ("timestamp", partition, "offset")) AS price,
         arg_min(coupon_money, ("timestamp", partition, "offset")) AS coupon_money,
         arg_min(rebate_amount, ("timestamp", partition, "offset")) AS rebate_amount
  FROM orders WHERE order_id IS NOT NULL GROUP BY order_id
), cw AS (
  SELECT *, make_timestamp((epoch_us("timestamp") // 10000000) * 10000000) AS window_start,
         make_timestamp((epoch_us("timestamp") // 10000000 + 1) * 10000000) AS window_end
  FROM clicks
), ow AS (
  SELECT *, make_timestamp((epoch_us("timestamp") // 10000000) * 10000000) AS window_start,
         make_timestamp((epoch_us("timestamp") // 10000000 + 1) * 10000000) AS window_end
  FROM orders
)
"""
)

INGEST_CLICKS_SQL = MESSAGES_SQL + """
SELECT partition, "offset", "timestamp", merchandise_id, merchandise_name FROM clicks"""
INGEST_ORDERS_SQL = MESSAGES_SQL + """
SELECT partition, "offset", "timestamp", order_id, merchandise_id, price, coupon_money,
       rebate_amount FROM orders"""
CLICK_MESSAGE_REJECTS_SQL = MESSAGES_SQL + """
SELECT partition, "offset", "timestamp", key, value FROM click_rows WHERE NOT accepted"""
ORDER_MESSAGE_REJECTS_SQL = MESSAGES_SQL + """
SELECT partition, "offset", "timestamp", key, value FROM order_rows WHERE NOT accepted"""
MERCHANDISE_ALSO_VIEWED_SQL = (
    "WITH r AS (" + _decoded_sql("click_messages", {"merchandiseId": "m", "userId": "u"}) + """)
, seen AS (SELECT DISTINCT m, u FROM r WHERE accepted AND m IS NOT NULL AND u IS NOT NULL)
, shared AS (
  SELECT a.m, b.m AS other_id, count(*) AS users FROM seen a JOIN seen b ON a.u = b.u AND a.m <> b.m GROUP BY ALL
)
SELECT m AS merchandise_id, row_number() OVER (PARTITION BY m ORDER BY users DESC, other_id) AS rank, other_id, users
FROM shared QUALIFY rank <= 5""")
ORDER_DEDUP_SQL = MESSAGES_SQL + "SELECT * FROM dedup"
KAFKA_MESSAGE_TAIL_SQL = """
SELECT partition, "offset", "timestamp", decode(value) AS text FROM click_messages"""
ORDER_MESSAGES_SINCE_SQL = """
WITH b AS (SELECT partition, min("offset") AS first_offset FROM order_messages
           WHERE "timestamp" >= TIMESTAMPTZ '2026-03-05 00:00:00+00' GROUP BY partition)
SELECT m.partition, m."offset", m."timestamp", decode(m.value) AS text
FROM order_messages m JOIN b ON m.partition = b.partition AND m."offset" >= b.first_offset"""
CLICK_ORDER_MATCH_SQL = MESSAGES_SQL + """
SELECT c.window_start, c.window_end, c.merchandise_id, c.partition AS click_partition,
       c."offset" AS click_offset, o.partition AS order_partition, o."offset" AS order_offset,
       o.price, o.coupon_money, o.rebate_amount,
       coalesce(c.merchandise_id, '') || chr(9) || coalesce(o.price, '') || chr(9)
         || coalesce(o.coupon_money, '') || chr(9) || coalesce(o.rebate_amount, '') AS line
FROM cw c JOIN ow o ON c.merchandise_id = o.merchandise_id AND c.window_start = o.window_start"""
CLICK_ORDER_OUTER_MATCH_SQL = MESSAGES_SQL + """
SELECT coalesce(c.window_start, o.window_start) AS window_start,
       coalesce(c.window_end, o.window_end) AS window_end,
       coalesce(c.merchandise_id, o.merchandise_id) AS merchandise_id,
       c.partition AS click_partition, c."offset" AS click_offset,
       o.partition AS order_partition, o."offset" AS order_offset,
       o.price, o.coupon_money, o.rebate_amount
FROM cw c FULL OUTER JOIN ow o
  ON c.merchandise_id = o.merchandise_id AND c.window_start = o.window_start"""
CLICK_TO_ORDER_INTERVAL_SQL = MESSAGES_SQL + """
SELECT c.merchandise_id, c.partition AS click_partition, c."offset" AS click_offset,
       c."timestamp" AS click_time, o.partition AS order_partition,
       o."offset" AS order_offset, o."timestamp" AS order_time
FROM clicks c JOIN orders o ON c.merchandise_id = o.merchandise_id
 AND o."timestamp" BETWEEN c."timestamp" AND c."timestamp" + INTERVAL 10 MINUTE"""
MERCHANDISE_HOURLY_ACTIVITY_SQL = MESSAGES_SQL + """
SELECT make_timestamp((epoch_us(t) // 3600000000) * 3600000000) AS window_start,
       make_timestamp((epoch_us(t) // 3600000000 + 1) * 3600000000) AS window_end,
       merchandise_id, sum(c) AS clicks, sum(o) AS orders
FROM (SELECT "timestamp" AS t, merchandise_id, 1 AS c, 0 AS o FROM clicks
      UNION ALL SELECT "timestamp", merchandise_id, 0, 1 FROM orders) x
WHERE merchandise_id IS NOT NULL GROUP BY ALL"""
DAILY_MERCHANDISE_REVENUE_SQL = MESSAGES_SQL + r"""
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, merchandise_id,
       count(*) AS orders,
       count(*) FILTER (WHERE regexp_full_match(trim(price, ' ' || chr(9)),
                        '[+-]?[0-9]+(\.[0-9]+)?')) AS priced_orders,
       CAST(coalesce(sum(TRY_CAST(trim(price, ' ' || chr(9)) AS DECIMAL(22,4)))
            FILTER (WHERE regexp_full_match(trim(price, ' ' || chr(9)), '[+-]?[0-9]+(\.[0-9]+)?')),
            0) AS DECIMAL(22,4)) AS price_total
FROM dedup WHERE merchandise_id IS NOT NULL GROUP BY ALL"""
CLICK_ORDER_CONVERSION_SQL = MESSAGES_SQL + """
, o AS (SELECT * FROM dedup WHERE merchandise_id IS NOT NULL),
c AS (SELECT * FROM clicks WHERE merchandise_id IS NOT NULL),
m AS (
  SELECT o.order_id, o.merchandise_id, o."timestamp",
         (SELECT max(c."timestamp") FROM c WHERE c.merchandise_id = o.merchandise_id
            AND c."timestamp" <= o."timestamp") AS last_click
  FROM o
), od AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, merchandise_id, count(*) AS orders,
         count(*) FILTER (WHERE last_click IS NOT NULL
                          AND "timestamp" - last_click <= INTERVAL 10 MINUTE) AS converted_orders
  FROM m GROUP BY ALL
), cd AS (
  SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS day, merchandise_id, count(*) AS clicks
  FROM c GROUP BY ALL
)
SELECT coalesce(cd.day, od.day) AS day, coalesce(cd.merchandise_id, od.merchandise_id)
       AS merchandise_id, coalesce(clicks, 0) AS clicks, coalesce(orders, 0) AS orders,
       coalesce(converted_orders, 0) AS converted_orders
FROM cd FULL OUTER JOIN od ON cd.day = od.day AND cd.merchandise_id = od.merchandise_id"""

CLICK_ORDER_MATCH_CLOSED_SQL = MESSAGES_SQL + """
, arrived AS (
  SELECT *, CAST(timezone('UTC', newest) AS DATE) AS day FROM (
    SELECT 'c' AS side, partition, "offset", "timestamp" AS t, max("timestamp") OVER
           (PARTITION BY partition ORDER BY "offset") AS newest
    FROM clicks WHERE merchandise_id IS NOT NULL
    UNION ALL
    SELECT 'o', partition, "offset", "timestamp", max("timestamp") OVER
           (PARTITION BY partition ORDER BY "offset")
    FROM orders WHERE merchandise_id IS NOT NULL) a
), marks AS (
  SELECT d.day, least(max(t) FILTER (side = 'c'), max(t) FILTER (side = 'o')) AS mark,
         count(DISTINCT side) AS sides
  FROM (SELECT DISTINCT day FROM arrived) d LEFT JOIN arrived a ON a.day < d.day GROUP BY d.day
), kept AS (
  SELECT DISTINCT side, partition, "offset" FROM arrived JOIN marks USING (day)
  WHERE sides < 2 OR (epoch_us(t) // 10000000 + 1) * 10000000 > epoch_us(mark) - 10000000
)
""" + CLICK_ORDER_MATCH_SQL.removeprefix(MESSAGES_SQL) + """
JOIN kept kc ON kc.side = 'c' AND kc.partition = c.partition AND kc."offset" = c."offset"
JOIN kept ko ON ko.side = 'o' AND ko.partition = o.partition AND ko."offset" = o."offset"
"""
