"""Declared schemas of the source tables and of the encoded messages.

Tables are read with these schemas, never by inference, so a changed export
fails at the scan instead of silently changing a type downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
DATE, TS = T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMER_MASTER = _struct(
    ("customer_id", S), ("customer_name", S), ("gender", S), ("age", L), ("age_group", S),
    ("date_of_birth", DATE), ("email", S), ("phone", S), ("city", S), ("state", S),
    ("pincode", L), ("registration_date", DATE), ("customer_tier", S),
    ("total_orders", L), ("total_spent", D))

PRODUCT_CATALOG = _struct(
    ("product_id", S), ("product_name", S), ("category", S), ("sub_category", S),
    ("brand", S), ("original_price", D), ("discount_percent", L), ("discount_amount", D),
    ("selling_price", D), ("stock_quantity", L), ("weight_kg", D), ("avg_rating", D),
    ("total_reviews", L))

ORDER_RECORDS = _struct(
    ("order_id", S), ("customer_id", S), ("product_id", S), ("order_date", S),
    ("order_time", S), ("delivery_date", S), ("quantity", L), ("unit_price", D),
    ("order_value", D), ("shipping_cost", D), ("coupon_code", S), ("coupon_discount", D),
    ("total_amount", D), ("payment_mode", S), ("order_status", S), ("rating", D),
    ("review_text", S), ("city", S), ("state", S), ("customer_age", L),
    ("customer_age_group", S))

SALE_EVENT_LOG = _struct(
    ("shard", I), ("offset", L), ("key", S), ("payload", S), ("appended_at", TS))

CONSUMER_COMMITS = _struct(
    ("consumer_group", S), ("shard", I), ("next_offset", L), ("committed_at", TS))

AUDIT_TRAIL = _struct(
    ("line_no", L), ("written_at", TS), ("event_id", S), ("order_id", S),
    ("customer_id", S), ("total_amount", D))

CHARGE_REQUESTS = _struct(
    ("received_at", TS), ("customer_id", S), ("amount_cents", L), ("currency", S),
    ("idempotency_key", S), ("delay_ms", L))

LOOKUP_REQUESTS = _struct(
    ("request_id", L), ("requested_at", TS), ("method", S),
    ("customer_ids", T.ArrayType(S, True)))

TABLES: dict[str, T.StructType] = {
    "customer_master": CUSTOMER_MASTER,
    "product_catalog": PRODUCT_CATALOG,
    "order_records": ORDER_RECORDS,
    "sale_event_log": SALE_EVENT_LOG,
    "consumer_commits": CONSUMER_COMMITS,
    "audit_trail": AUDIT_TRAIL,
    "charge_requests": CHARGE_REQUESTS,
    "lookup_requests": LOOKUP_REQUESTS,
}

# Declared primary key of each table that has one.
PRIMARY_KEYS = {
    "customer_master": "customer_id",
    "product_catalog": "product_id",
    "order_records": "order_id",
    "audit_trail": "line_no",
    "lookup_requests": "request_id",
}

# Message contracts: (field name, kind) in field-number order, numbered from 1.
# A kind is a scalar type (string, int64, double, bool), a nested message (a
# list like these) or ("repeated", kind).
TRANSACTION_MESSAGE = [
    ("order_id", "string"), ("customer_id", "string"), ("product_id", "string"),
    ("order_date", "string"), ("quantity", "int64"), ("total_amount", "double"),
    ("rating", "double"), ("payment_mode", "string")]

CHARGE_REQUEST_MESSAGE = [
    ("amount_cents", "int64"), ("customer_id", "string"), ("currency", "string"),
    ("idempotency_key", "string"), ("delay_ms", "int64")]

CUSTOMER_MESSAGE = [
    ("customer_id", "string"), ("customer_name", "string"), ("city", "string"),
    ("state", "string"), ("customer_tier", "string")]

CUSTOMER_REVENUE_MESSAGE = [
    ("customer_id", "string"), ("txn_count", "int64"), ("revenue_total", "double"),
    ("revenue_mean", "double"), ("quantity_total", "int64"), ("rating_mean", "double")]

PROTO_SPARK_TYPES = {"string": S, "int64": L, "double": D, "bool": T.BooleanType()}


def kind_type(kind) -> T.DataType:
    """Spark type of a message field kind."""
    if isinstance(kind, tuple) and kind[0] == "repeated":
        return T.ArrayType(kind_type(kind[1]), True)
    if isinstance(kind, list):
        return message_schema(kind)
    return PROTO_SPARK_TYPES[kind]


def message_schema(message: list) -> T.StructType:
    """Spark struct for a message contract."""
    return T.StructType([T.StructField(n, kind_type(k), True) for n, k in message])

MONETIZATION_CONFIG_MESSAGE = [
    ("currency", "string"), ("high_value_threshold", "double"), ("version", "int64")]

ENTITLEMENT_MESSAGE = [("customer_id", "string"), ("tier", "string"), ("active", "bool")]

CHARGE_RESULT_MESSAGE = [
    ("charge_id", "string"), ("status", "string"), ("amount_cents", "int64"), ("provider", "string")]

CUSTOMER_BATCH_MESSAGE = [("customers", ("repeated", CUSTOMER_MESSAGE))]

TRANSACTION_LIST_MESSAGE = [("transactions", ("repeated", TRANSACTION_MESSAGE))]

CUSTOMER_REVENUE_REPORT_MESSAGE = [
    ("rows", ("repeated", CUSTOMER_REVENUE_MESSAGE)), ("total_records", "int64"),
    ("aggregate_total", "double")]

CUSTOMER_BATCH_REQUEST_MESSAGE = [("customer_ids", ("repeated", "string"))]
