"""Jobs over the sale-event log, consumer commits and the audit sink, and event publishing."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.operators import events, quality, reconcile
from kirana.plans.batch import CUSTOMER_REVENUE_FILLED_SQL, CUSTOMER_REVENUE_SQL
from kirana.schemas import SALE_EVENT_LOG
from kirana.session import run_dir
from kirana.sources.files import write_json
from kirana.sources.paths import path_exists
from kirana.sources.tables import read_tables


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables(spark, tables_dir, "sale_event_log")[0]


def resolve_event_fields(spark: SparkSession, tables_dir: str, check: bool = True) -> DataFrame:
    """Canonical typed columns of every event; fails when a required field is absent everywhere."""
    log = _log(spark, tables_dir)
    if check:
        events.check_required_fields(log)
    return events.resolve_event_fields(log)


def dedupe_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept copy, copies and payload variants of every event id."""
    return events.dedupe_events(_log(spark, tables_dir))


def event_scan(spark: SparkSession, tables_dir: str, group: str = "audit-writer") -> DataFrame:
    """Events a consumer group has not yet processed."""
    log, commits = read_tables(spark, tables_dir, "sale_event_log", "consumer_commits")
    return events.event_scan(log, commits, group)


def consumer_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log end, committed position and unread events per consumer group and shard."""
    log, commits = read_tables(spark, tables_dir, "sale_event_log", "consumer_commits")
    return events.consumer_lag(log, commits)


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit sink against the topic: missing, extra and unknown entries."""
    log, audit = read_tables(spark, tables_dir, "sale_event_log", "audit_trail")
    return events.delivery_audit(log, audit)


def replay_cutoff(spark: SparkSession, tables_dir: str, fraction: float = 0.8) -> DataFrame:
    """Default start of a partial replay."""
    return events.replay_cutoff(_log(spark, tables_dir), fraction)


def replay_from_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events at or after the default replay cut-off."""
    return events.replay_from_time(_log(spark, tables_dir))


def replay_determinism(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event count and exact revenue per customer, rebuilt from the start of the log."""
    return events.replay_rebuild(_log(spark, tables_dir))


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late-joining analytics: events and revenue per payment method, top 100."""
    return events.revenue_by_payment_method(_log(spark, tables_dir))


def shard_balance(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """Events per shard of the log with share and skew."""
    return quality.shard_balance(_log(spark, tables_dir), shards)


def replay_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """A new consumer rebuilds per-customer count and revenue twice, then replays the last 20%.

    The late-joining analytics table is written beside the report, and the
    time of the first full replay is recorded in it.
    """
    log = _log(spark, tables_dir)
    out = output_dir or run_dir(spark, "replay_report")
    started = time.perf_counter()
    first_path, second_path = f"{out}/replay_1", f"{out}/replay_2"
    events.replay_rebuild(log).write.parquet(first_path)
    replay_seconds = time.perf_counter() - started
    events.replay_rebuild(log).write.parquet(second_path)
    first, second = spark.read.parquet(first_path), spark.read.parquet(second_path)
    same = (first.exceptAll(second).limit(1).count() == 0
            and second.exceptAll(first).limit(1).count() == 0)
    analytics = events.revenue_by_payment_method(log)
    analytics.write.parquet(f"{out}/late_joining_analytics")
    cut = events.replay_cutoff(log)
    partial = events.replay_from_time(log, cut.select("cutoff").scalar())
    report = spark.range(1).select(
        log.agg(F.count(F.lit(1)).cast("long")).scalar().alias("total_events"),
        first.agg(F.count(F.lit(1)).cast("long")).scalar().alias("replay_groups"),
        F.lit(same).alias("rewind_deterministic"),
        cut.select("cutoff").scalar().alias("partial_from"),
        partial.agg(F.count(F.lit(1)).cast("long")).scalar().alias("partial_events"),
        spark.read.parquet(f"{out}/late_joining_analytics").agg(F.count(F.lit(1)).cast("long"))
        .scalar().alias("analytics_rows"),
        F.lit(replay_seconds).alias("replay_seconds"))
    write_json(report, f"{out}/report")
    return spark.read.schema(report.schema).json(f"{out}/report").drop("replay_seconds")


# ------------------------------------------------------------- order events

def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables(spark, tables_dir, "order_records")[0]


def order_event_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UUIDv5 event id of every order id."""
    return events.order_event_ids(_orders(spark, tables_dir))


def route_customer_keys(spark: SparkSession, tables_dir: str, shards: int = 4) -> DataFrame:
    """CRC-32 and shard of every customer key."""
    return events.route_keys(_orders(spark, tables_dir), shards)


def chronological_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay order of the sales, with shared positions for identical keys."""
    return events.chronological_order(_orders(spark, tables_dir))


def assign_offsets(spark: SparkSession, tables_dir: str, base: dict[int, int] | None = None) -> DataFrame:
    """Shard and gap-free offset of every order row."""
    return events.assign_offsets(_orders(spark, tables_dir), base)


def key_set_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys of the orders against the keys of the event log."""
    orders, log = read_tables(spark, tables_dir, "order_records", "sale_event_log")
    return reconcile.key_set_diff(orders, log, "customer_id", "key")


def normalize_customer_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw customer keys of the orders and the log with their normalised form."""
    orders, log = read_tables(spark, tables_dir, "order_records", "sale_event_log")
    return reconcile.normalize_customer_keys([orders.select("customer_id"), log.select("key")])


def _next_offsets(log: DataFrame) -> dict[int, int]:
    ends = log.groupBy("shard").agg(F.max("offset").alias("m")).collect()  # one row per shard
    return {int(r["shard"]): int(r["m"]) + 1 for r in ends}


def _write_topic(events_df: DataFrame, topic: str, mode: str) -> None:
    events_df.withColumn("appended_at", F.localtimestamp().cast("timestamp_ntz")) \
        .write.mode(mode).partitionBy("shard").parquet(topic)


def publish_events(spark: SparkSession, tables_dir: str, topic_dir: str | None = None,
                   mode: str = "replace") -> tuple[DataFrame, DataFrame]:
    """Publish every order row as a keyed event to a topic folder partitioned by shard.

    ``append`` adds to an existing topic, continuing each shard's offsets from
    its current end (appending again repeats the same event ids).
    ``replace`` starts the topic afresh in a folder that must not hold data
    yet (by default a new folder below the shared folder); existing data is
    never deleted.  Topic rows carry the log columns (shard, offset, key,
    payload, appended_at) plus typed event columns.  Returns the events and a
    summary (events, bytes written, events per shard, skew), which each run
    also appends as JSON to the folder ``<topic>.summaries``.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    orders, customers, products = read_tables(spark, tables_dir, "order_records",
                                              "customer_master", "product_catalog")
    topic = topic_dir or f"{run_dir(spark, 'topic')}/sale.recorded"
    there = mode == "append" and path_exists(spark, topic)
    ev = events.sale_events(orders, customers, products, _next_offsets(spark.read.parquet(topic)) if there else None)
    _write_topic(ev, topic, "append" if mode == "append" else "errorifexists")
    written = spark.read.parquet(topic)
    files = written.select("_metadata.file_path", "_metadata.file_size").distinct()
    size = files.agg(F.coalesce(F.sum("file_size"), F.lit(0)).cast("long")).scalar()
    balance = quality.shard_balance(written)
    total = balance.agg(F.sum("events").cast("long")).scalar()
    summary = balance.select("shard", "events", "skew", total.alias("total_events"),
                             size.alias("bytes_written"))
    summary.coalesce(1).withColumn("published_at", F.current_timestamp()).write.mode("append").json(f"{topic}.summaries")
    cols = ["event_id", "key", "shard", "offset", "order_id", "event_time", "total_amount",
            "payment_method", "state_customer", "city_customer", "category", "brand"]
    return written.select(*cols), summary


def publish_sale_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order row as a keyed, routed and numbered sale event, published to a new topic."""
    return publish_events(spark, tables_dir)[0]


def backfill_missing_events(spark: SparkSession, tables_dir: str, topic_dir: str | None = None) -> DataFrame:
    """Publish the events of orders that the log lacks, numbered behind its end.

    The log is the ``sale_event_log`` table together with ``topic_dir``, the
    folder that earlier runs added to (by default a new one); the events are
    appended there in the log's form, and what is there stays unchanged.  So a
    second run with the same folder finds nothing to publish.
    """
    orders, customers, products, log = read_tables(spark, tables_dir, "order_records", "customer_master",
                                                   "product_catalog", "sale_event_log")
    topic, columns = topic_dir or f"{run_dir(spark, 'backfill')}/sale.recorded", ["shard", "offset", "payload"]
    whole = log.select(columns)
    if path_exists(spark, topic):
        whole = whole.unionByName(spark.read.schema(SALE_EVENT_LOG).parquet(topic).select(columns))
    missing = events.sale_events(events.unpublished_orders(orders, whole), customers, products, _next_offsets(whole))
    path = f"{run_dir(spark, 'missing-events')}/events"
    missing.write.parquet(path)  # fixed before the topic, which it was compared with, grows
    added = spark.read.schema(missing.schema).parquet(path)
    _write_topic(added.select("shard", "offset", "key", "payload"), topic, "append")
    return added.select("event_id", "key", "shard", "offset", "order_id", "event_time", "total_amount")



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) of the jobs above, used by the test suite.
# Payload fields are found with case-insensitive patterns over the JSON text.

ORDER_DAY_SQL = ("CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END")
EVENT_NS_HEX = "7782aac0a2224e39b4c2579a4e050aed"
UUID5_SQL = ("lower(substr(h, 1, 8) || '-' || substr(h, 9, 4) || '-5' || substr(h, 14, 3) || '-' || "
             "translate(substr(h, 17, 1), '0123456789abcdef', '89ab89ab89ab89ab') || substr(h, 18, 3)"
             " || '-' || substr(h, 21, 12))")


def _text_field(name: str) -> str:
    return f"""nullif(regexp_extract(payload, '(?i)"{name}": "([^"]*)"', 1), '')"""


def number_field(name: str) -> str:
    raw = f"""regexp_extract(payload, '(?i)"{name}": "?([^",}}]*)"?[,}}]', 1)"""
    return (f"CASE WHEN regexp_full_match(trim({raw}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"
            f" THEN CAST(trim({raw}) AS DOUBLE) END")


LOG_VIEW_SQL = f"""
SELECT shard, "offset", payload, {_text_field('event_id')} AS event_id,
       {_text_field('Customer_ID')} AS customer_id, {_text_field('Order_ID')} AS order_id,
       {number_field('Total_Amount')} AS total_amount, {number_field('Quantity')} AS quantity,
       {number_field('Rating')} AS rating,
       coalesce({_text_field('Payment_Method')}, {_text_field('mechanism')}, 'Unknown') AS payment_method,
       try_strptime({_text_field('event_time')}, '%Y-%m-%dT%H:%M:%S') AS event_time
FROM sale_event_log
"""

KEPT_EVENTS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY shard, "offset") AS rn
  FROM ({LOG_VIEW_SQL}) WHERE event_id IS NOT NULL) WHERE rn = 1
"""

STREAM_CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS txn_count,
       sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE AS revenue_total,
       sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE / count(total_amount) AS revenue_mean,
       sum(CAST(trunc(quantity) AS BIGINT))::BIGINT AS quantity_total,
       sum(CAST(rating AS DECIMAL(38,10)))::DOUBLE / count(rating) AS rating_mean
FROM ({KEPT_EVENTS_SQL}) GROUP BY customer_id
"""

STREAM_PAYMENT_MIX_SQL = f"""
SELECT payment_method AS value, count(*)::BIGINT AS events,
       sum(CAST(coalesce(total_amount, 0) AS DECIMAL(38,10)))::DOUBLE AS revenue
FROM ({KEPT_EVENTS_SQL}) GROUP BY payment_method
"""

STREAM_DAILY_REVENUE_SQL = f"""
SELECT CAST(event_time AS DATE) AS event_day, count(*)::BIGINT AS events,
       coalesce(sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE, 0) AS revenue
FROM ({KEPT_EVENTS_SQL}) WHERE event_time IS NOT NULL GROUP BY 1
"""

STREAM_HIGH_VALUE_ALERTS_SQL = f"""
SELECT event_id, order_id, customer_id, total_amount,
       CASE WHEN regexp_matches(payload, '(?i)"event_time": "')
            THEN regexp_extract(payload, '(?i)"event_time": "([^"]*)"', 1) END AS event_time
FROM ({KEPT_EVENTS_SQL}) WHERE total_amount >= 5000.0
"""

STREAM_AUDIT_LOG_SQL = f"""
SELECT event_id, shard, "offset", payload FROM ({KEPT_EVENTS_SQL})
"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""
SELECT 'Payment_Method' AS dimension, payment_method AS value, count(*)::BIGINT AS events,
       sum(CAST(coalesce(total_amount, 0) AS DECIMAL(38,10)))::DOUBLE AS revenue
FROM ({LOG_VIEW_SQL}) GROUP BY payment_method ORDER BY revenue DESC, value ASC LIMIT 100
"""

REPLAY_DETERMINISM_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS events,
       round(sum(CAST(coalesce(total_amount, 0) AS DECIMAL(38,10))), 2)::DOUBLE AS revenue
FROM ({LOG_VIEW_SQL}) GROUP BY customer_id
"""

DEDUPE_EVENTS_SQL = f"""
SELECT event_id, arg_min(shard, (shard, "offset")) AS shard, arg_min("offset", (shard, "offset")) AS "offset",
       count(*)::BIGINT AS copies, count(DISTINCT payload)::BIGINT AS payload_variants
FROM ({LOG_VIEW_SQL}) WHERE event_id IS NOT NULL GROUP BY event_id
"""

REPLAY_CUTOFF_SQL = f"""
WITH t AS (SELECT event_time FROM ({LOG_VIEW_SQL}) WHERE event_time IS NOT NULL),
o AS (SELECT event_time, row_number() OVER (ORDER BY event_time) - 1 AS pos FROM t)
SELECT (SELECT count(*) FROM t)::BIGINT AS timed_events,
       (SELECT event_time FROM o WHERE pos = (SELECT floor(0.8 * count(*)) FROM t)) AS cutoff
"""

REPLAY_FROM_TIME_SQL = f"""
WITH c AS ({REPLAY_CUTOFF_SQL})
SELECT shard, "offset", event_id, event_time FROM ({LOG_VIEW_SQL})
WHERE event_time IS NOT NULL AND event_time >= (SELECT cutoff FROM c)
"""

COMMITTED_SQL = """
SELECT consumer_group, shard, next_offset AS committed_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY consumer_group, shard
                               ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM consumer_commits) WHERE rn = 1
"""

EVENT_SCAN_SQL = f"""
WITH p AS ({COMMITTED_SQL})
SELECT l.shard, l."offset", l.key, l.payload, l.appended_at FROM sale_event_log l
LEFT JOIN p ON p.shard = l.shard AND p.consumer_group = 'audit-writer'
WHERE l."offset" >= coalesce(p.committed_offset, 0)
"""

CONSUMER_LAG_REPORT_SQL = f"""
WITH g AS (SELECT DISTINCT consumer_group FROM consumer_commits),
s AS (SELECT CAST(range AS INTEGER) AS shard FROM range(4)),
p AS ({COMMITTED_SQL}),
e AS (SELECT shard, max("offset") + 1 AS end_offset FROM sale_event_log GROUP BY shard),
grid AS (SELECT g.consumer_group, s.shard, p.committed_offset
         FROM g CROSS JOIN s LEFT JOIN p ON p.consumer_group = g.consumer_group AND p.shard = s.shard),
lag AS (SELECT grid.consumer_group, grid.shard, grid.committed_offset,
               (SELECT count(*) FROM sale_event_log l WHERE l.shard = grid.shard
                  AND (grid.committed_offset IS NULL OR l."offset" >= grid.committed_offset)) AS lag
        FROM grid)
SELECT lag.consumer_group, lag.shard, e.end_offset::BIGINT AS end_offset,
       lag.committed_offset::BIGINT AS committed_offset, lag.lag::BIGINT AS lag,
       (sum(lag.lag) OVER (PARTITION BY lag.consumer_group))::BIGINT AS group_lag
FROM lag LEFT JOIN e ON e.shard = lag.shard
"""

DELIVERY_AUDIT_SQL = f"""
WITH t AS (SELECT DISTINCT event_id FROM ({LOG_VIEW_SQL}) WHERE event_id IS NOT NULL),
w AS (SELECT event_id, count(*) AS n FROM audit_trail GROUP BY event_id)
SELECT (SELECT count(*) FROM t)::BIGINT AS events, (SELECT count(*) FROM audit_trail)::BIGINT AS entries_written,
       (SELECT count(*) FROM t WHERE event_id NOT IN (SELECT event_id FROM w WHERE event_id IS NOT NULL))::BIGINT
         AS missing_events,
       (SELECT coalesce(sum(n - 1), 0) FROM w)::BIGINT AS extra_entries,
       (SELECT coalesce(sum(n), 0) FROM w WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM t))::BIGINT
         AS unknown_entries,
       greatest((SELECT count(*) FROM audit_trail) - (SELECT count(*) FROM t), 0)::BIGINT AS redelivered
"""

SHARD_BALANCE_SQL = """
WITH s AS (SELECT CAST(range AS INTEGER) AS shard FROM range(4)),
c AS (SELECT shard, count(*) AS events FROM sale_event_log GROUP BY shard),
j AS (SELECT s.shard, coalesce(c.events, 0) AS events FROM s LEFT JOIN c ON c.shard = s.shard),
t AS (SELECT sum(events)::DOUBLE AS total,
             coalesce(max(events) FILTER (WHERE events > 0)::DOUBLE
                      / min(events) FILTER (WHERE events > 0), 0) AS skew FROM j)
SELECT shard, events::BIGINT AS events, 100.0 * events / total AS share_pct,
       100.0 * (events - total / 4) / (total / 4) AS off_even_pct, skew
FROM j, t
"""

ORDER_EVENT_IDS_SQL = f"""
SELECT order_id, {UUID5_SQL} AS event_id FROM (
  SELECT order_id, sha1(unhex('{EVENT_NS_HEX}') || encode(order_id)) AS h
  FROM (SELECT DISTINCT order_id FROM order_records WHERE order_id IS NOT NULL))
"""

CHRONOLOGICAL_ORDER_SQL = f"""
SELECT order_id, order_date, (rank() OVER (ORDER BY order_date ASC NULLS LAST, order_id ASC) - 1)::BIGINT
       AS position
FROM (SELECT order_id, {ORDER_DAY_SQL} AS order_date FROM order_records)
"""

KEY_SET_DIFF_SQL = """
WITH l AS (SELECT DISTINCT customer_id AS k, true AS l_present FROM order_records),
r AS (SELECT DISTINCT key AS k, true AS r_present FROM sale_event_log),
m AS (SELECT coalesce(l.k, r.k) AS customer_id,
             CASE WHEN l_present AND r_present THEN 'both'
                  WHEN l_present THEN 'left_only' ELSE 'right_only' END AS presence
      FROM l FULL OUTER JOIN r ON l.k IS NOT DISTINCT FROM r.k)
SELECT customer_id, presence, (SELECT bool_and(presence = 'both') FROM m) AS identical FROM m
"""

NORMALIZE_CUSTOMER_KEYS_SQL = """
WITH k AS (SELECT DISTINCT customer_id AS raw_key, 0 AS src FROM order_records
           UNION SELECT DISTINCT key, 1 FROM sale_event_log)
SELECT raw_key, regexp_replace(raw_key, '\\.0$', '') AS normalized_key,
       count(DISTINCT src)::INTEGER AS source_count
FROM k GROUP BY raw_key
"""

# CRC-32 (zip) of an ASCII key, bit by bit: each character becomes its code and
# seven zero steps, folded with the reflected polynomial 0xEDB88320.
CRC32_SQL = ("xor(list_reduce(list_prepend(4294967295::BIGINT, flatten(list_transform(string_split({k}, ''), "
             "lambda ch: [ascii(ch)::BIGINT, 0, 0, 0, 0, 0, 0, 0]))), "
             "lambda a, b: xor(xor(a, b) >> 1, (xor(a, b) & 1) * 3988292384)), 4294967295)")

ROUTE_CUSTOMER_KEYS_SQL = f"""
SELECT customer_id, crc AS crc32, CAST(crc % 4 AS INTEGER) AS shard FROM (
  SELECT customer_id, CASE WHEN customer_id = '' THEN 0 ELSE {CRC32_SQL.format(k='customer_id')} END AS crc
  FROM (SELECT DISTINCT coalesce(customer_id, 'None') AS customer_id FROM order_records))
"""

# Rows tied on day and order id are numbered in file order, as the job numbers
# the rows of a single-file table.
ASSIGN_OFFSETS_SQL = f"""
WITH k AS (
  SELECT order_id, coalesce(customer_id, 'None') AS key, {ORDER_DAY_SQL} AS day,
         row_number() OVER () AS file_position
  FROM order_records),
s AS (SELECT *, CAST((CASE WHEN key = '' THEN 0 ELSE {CRC32_SQL.format(k='key')} END) % 4 AS INTEGER) AS shard FROM k)
SELECT order_id, key, shard,
       (row_number() OVER (PARTITION BY shard ORDER BY day ASC NULLS LAST, order_id ASC, file_position) - 1)::BIGINT
         AS "offset"
FROM s
"""

PUBLISH_SALE_EVENTS_SQL = f"""
WITH c AS (SELECT customer_id, state, city FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY state, city) AS rn
             FROM customer_master WHERE customer_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT product_id, category, brand FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY category, brand) AS rn
        FROM product_catalog WHERE product_id IS NOT NULL) WHERE rn = 1),
k AS (SELECT *, coalesce(customer_id, 'None') AS key, {ORDER_DAY_SQL} AS day,
             row_number() OVER () AS file_position FROM order_records),
s AS (SELECT *, CAST((CASE WHEN key = '' THEN 0 ELSE {CRC32_SQL.format(k='key')} END) % 4 AS INTEGER) AS shard,
             sha1(unhex('{EVENT_NS_HEX}') || encode(order_id)) AS h FROM k)
SELECT {UUID5_SQL} AS event_id, s.key, s.shard,
       (row_number() OVER (PARTITION BY s.shard ORDER BY s.day ASC NULLS LAST, s.order_id ASC, s.file_position)
        - 1)::BIGINT AS "offset",
       s.order_id, CAST(s.day AS TIMESTAMP) AS event_time, s.total_amount,
       coalesce(s.payment_mode, 'Unknown') AS payment_method, c.state AS state_customer, c.city AS city_customer,
       p.category, p.brand
FROM s LEFT JOIN c ON c.customer_id = s.customer_id LEFT JOIN p ON p.product_id = s.product_id
"""


def _first_alias_sql(aliases: list[str], number: bool) -> str:
    branches = []
    for alias in aliases:
        for flag in ("", "(?i)"):
            present = f"""regexp_matches(payload, '{flag}"{alias}": ')"""
            if number:
                raw = f"""regexp_extract(payload, '{flag}"{alias}": "?([^",}}]*)"?[,}}]', 1)"""
                value = (f"CASE WHEN regexp_full_match(trim({raw}), "
                         f"'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CAST(trim({raw}) AS DOUBLE) END")
            else:
                value = (f"""CASE WHEN regexp_matches(payload, '{flag}"{alias}": "') """
                         f"""THEN regexp_extract(payload, '{flag}"{alias}": "([^"]*)"', 1) END""")
            branches.append(f"WHEN {present} THEN {value}")
    return "CASE " + " ".join(branches) + " END"


RESOLVE_EVENT_FIELDS_SQL = f"""
SELECT shard, "offset",
       {_first_alias_sql(events.FIELD_ALIASES["customer_id"], False)} AS customer_id,
       {_first_alias_sql(events.FIELD_ALIASES["order_id"], False)} AS order_id,
       try_strptime({_first_alias_sql(events.FIELD_ALIASES["event_time"], False)}, '%Y-%m-%dT%H:%M:%S') AS event_time,
       {_first_alias_sql(events.FIELD_ALIASES["total_amount"], True)} AS total_amount,
       CAST(trunc({_first_alias_sql(events.FIELD_ALIASES["quantity"], True)}) AS BIGINT) AS quantity,
       {_first_alias_sql(events.FIELD_ALIASES["rating"], True)} AS rating,
       {_first_alias_sql(events.FIELD_ALIASES["payment_method"], False)} AS payment_method
FROM sale_event_log
"""

REPLAY_REPORT_SQL = f"""
WITH c AS ({REPLAY_CUTOFF_SQL})
SELECT (SELECT count(*) FROM sale_event_log)::BIGINT AS total_events,
       (SELECT count(*) FROM ({REPLAY_DETERMINISM_SQL}))::BIGINT AS replay_groups,
       true AS rewind_deterministic,
       (SELECT cutoff FROM c) AS partial_from,
       (SELECT count(*) FROM ({LOG_VIEW_SQL}) WHERE event_time >= (SELECT cutoff FROM c))::BIGINT AS partial_events,
       (SELECT count(*) FROM ({REVENUE_BY_PAYMENT_METHOD_SQL}))::BIGINT AS analytics_rows
"""


def _reconcile_sql(left_sql: str, right_sql: str, normalize: bool, fill: bool) -> str:
    """Pair statistics of two customer-metric statements (one row), as the reconcilers compute them."""
    key = "regexp_replace(customer_id, '\\\\.0$', '')" if normalize else "customer_id"
    metrics = ["txn_count", "revenue_total", "revenue_mean", "quantity_total", "rating_mean"]

    def side(sql, p):
        vals = ", ".join((f"coalesce({m}, 0) AS {p}_{m}" if fill else f"{m} AS {p}_{m}") for m in metrics)
        return f"SELECT {key} AS k, true AS {p}_present, {vals} FROM ({sql})"
    both = "(l_present AND r_present)"
    nulls = " + ".join(f"CASE WHEN {both} AND ((l_{m} IS NULL) <> (r_{m} IS NULL)) THEN 1 ELSE 0 END"
                       for m in metrics)

    def diff(ms):
        terms = [f"coalesce(CASE WHEN {both} THEN abs(l_{m} - r_{m}) END, -1)" for m in ms]
        inner = terms[0] if len(terms) == 1 else f"greatest({', '.join(terms)})"
        return f"greatest(coalesce(max({inner}), 0), 0)"
    return f"""
SELECT count(*) FILTER (WHERE l_present)::BIGINT AS left_groups,
       count(*) FILTER (WHERE r_present)::BIGINT AS right_groups,
       coalesce(sum(l_txn_count), 0)::BIGINT AS left_records, coalesce(sum(r_txn_count), 0)::BIGINT AS right_records,
       coalesce(sum(l_revenue_total), 0)::DOUBLE AS left_total, coalesce(sum(r_revenue_total), 0)::DOUBLE AS right_total,
       count(*) FILTER (WHERE l_present AND r_present IS NULL)::BIGINT AS left_only,
       count(*) FILTER (WHERE r_present AND l_present IS NULL)::BIGINT AS right_only,
       coalesce(sum({nulls}), 0)::BIGINT AS null_mismatches,
       {diff(['txn_count'])}::BIGINT AS max_count_diff,
       {diff(['quantity_total'])}::BIGINT AS max_quantity_diff,
       {diff(['revenue_total', 'revenue_mean'])}::DOUBLE AS max_revenue_diff,
       {diff(['rating_mean'])}::DOUBLE AS max_rating_diff
FROM ({side(left_sql, 'l')}) l FULL OUTER JOIN ({side(right_sql, 'r')}) r ON l.k IS NOT DISTINCT FROM r.k
"""


def _passes_sql() -> str:
    return ("left_only = 0 AND right_only = 0 AND null_mismatches = 0 AND max_count_diff = 0 "
            "AND max_quantity_diff = 0 AND max_revenue_diff <= 1e-6 AND max_rating_diff <= 1e-6")


RECONCILE_BATCH_STREAM_SQL = f"""
SELECT left_groups AS batch_groups, right_groups AS stream_groups, left_records AS batch_records,
       right_records AS stream_records, left_only, right_only, null_mismatches, max_count_diff,
       max_quantity_diff, max_revenue_diff, max_rating_diff,
       CASE WHEN {_passes_sql()} THEN 'PASS' ELSE 'FAIL' END AS result
FROM ({_reconcile_sql(CUSTOMER_REVENUE_SQL, STREAM_CUSTOMER_REVENUE_SQL, True, False)})
"""


def _three_way_sql() -> str:
    sides = {"batch": CUSTOMER_REVENUE_SQL, "stream": STREAM_CUSTOMER_REVENUE_SQL,
             "sql": CUSTOMER_REVENUE_FILLED_SQL}
    names = list(sides)
    parts = []
    for i in range(len(names)):
        for k in range(i + 1, len(names)):
            a, b = names[i], names[k]
            parts.append(
                f"SELECT '{a}' AS left_side, '{b}' AS right_side, left_only, right_only, "
                f"abs(left_records - right_records)::BIGINT AS total_records_diff, "
                f"abs(left_total - right_total)::DOUBLE AS aggregate_total_diff, ({_passes_sql()}) AS passed "
                f"FROM ({_reconcile_sql(sides[a], sides[b], False, True)})")
    return "SELECT *, bool_and(passed) OVER () AS overall_passed FROM (" + " UNION ALL ".join(parts) + ")"


THREE_WAY_RECONCILIATION_SQL = _three_way_sql()


BACKFILL_MISSING_EVENTS_SQL = f"""
WITH k AS (SELECT *, coalesce(customer_id, 'None') AS key, {ORDER_DAY_SQL} AS day, row_number() OVER () AS file_position,
                  sha1(unhex('{EVENT_NS_HEX}') || encode(order_id)) AS h FROM order_records),
s AS (SELECT *, CAST((CASE WHEN key = '' THEN 0 ELSE {CRC32_SQL.format(k='key')} END) % 4 AS INTEGER) AS shard,
             {UUID5_SQL} AS event_id FROM k)
SELECT event_id, key, s.shard,
       (coalesce(last, -1) + row_number() OVER (PARTITION BY s.shard ORDER BY day ASC NULLS LAST, order_id, file_position))::BIGINT AS "offset",
       order_id, CAST(day AS TIMESTAMP) AS event_time, total_amount
FROM s LEFT JOIN (SELECT shard, max("offset") AS last FROM sale_event_log GROUP BY shard) ends ON ends.shard = s.shard
WHERE event_id NOT IN (SELECT event_id FROM ({LOG_VIEW_SQL}) WHERE event_id IS NOT NULL)
"""


def string_field(name: str) -> str:
    """Like :func:`_text_field`, but empty text stays."""
    return f"""CASE WHEN regexp_matches(payload, '(?i)"{name}": "') THEN regexp_extract(payload, '(?i)"{name}": "([^"]*)"', 1) END"""


STREAM_CURRENT_ORDERS_SQL = f"""
WITH v AS (SELECT {string_field('Order_ID')} AS order_id, payload, min(struct_pack(shard := shard, "offset" := "offset")) AS place
           FROM sale_event_log GROUP BY ALL HAVING order_id IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY place DESC) AS newest, count(*) OVER (PARTITION BY order_id) AS versions FROM v)
SELECT order_id, {string_field('Customer_ID')} AS customer_id, {string_field('Order_Status')} AS order_status,
       {string_field('Payment_Method')} AS payment_method, {number_field('Total_Amount')} AS total_amount,
       CAST(trunc({number_field('Quantity')}) AS BIGINT) AS quantity, versions, place.shard AS shard, place."offset" AS "offset"
FROM r WHERE newest = 1
"""
