"""Message views and encodings of whole tables: JSON and proto3 bytes, sizes, round trips.

Rows are first conformed to a message contract (a list of ``(field, type)``
in field-number order; see :mod:`kirana.schemas`): missing or null fields
take proto3 defaults.  JSON text and proto3 sizes are plain SQL expressions;
only the proto3 bytes themselves are produced in Python, one Arrow batch at
a time, by the small codec in :mod:`kirana.functions.proto3`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions import proto3
from kirana.functions.ids import charge_id
from kirana.functions.text import float_text_sql
from kirana.session import ship_package
from kirana.operators import joins
from kirana.schemas import (CUSTOMER_BATCH_MESSAGE, CUSTOMER_MESSAGE, PROTO_SPARK_TYPES, TRANSACTION_MESSAGE,
                            kind_type, message_schema)

Message = Sequence[tuple[str, str]]
DEFAULT_LIST_LIMIT = 100
CHARGE_STATUS = "approved"
CHARGE_PROVIDER = "mock-gateway"
_DEFAULTS = {"string": "", "int64": 0, "double": 0.0, "bool": False}


def _default(kind) -> Column:
    if isinstance(kind, tuple) or isinstance(kind, list):
        return F.lit(None).cast(kind_type(kind))
    return F.lit(_DEFAULTS[kind]).cast(PROTO_SPARK_TYPES[kind])


def _conform_value(c: Column, source: T.DataType | None, kind) -> Column:
    """A value conformed to ``kind``; ``source`` is its Spark type (None when absent)."""
    if isinstance(kind, tuple):
        elem_source = source.elementType if isinstance(source, T.ArrayType) else None
        if elem_source is None:
            return F.array().cast(kind_type(kind))
        return F.coalesce(F.transform(c, lambda x: _conform_value(x, elem_source, kind[1])),
                          F.array().cast(kind_type(kind)))
    if isinstance(kind, list):
        fields = {f.name: f.dataType for f in source.fields} if isinstance(source, T.StructType) else {}
        return F.struct(*[_conform_value(c[name] if name in fields else F.lit(None), fields.get(name), k)
                          .alias(name) for name, k in kind])
    if source is None:
        return _default(kind)
    if kind == "int64":
        value = c.cast("long") if isinstance(source, T.IntegralType) else F.coalesce(
            *[c.try_cast("long")] * isinstance(source, T.StringType), c.try_cast("double").try_cast("long"))
    elif kind == "double":
        value = c.try_cast("double")
    elif kind == "bool":
        value = c.try_cast("boolean")
    else:
        value = c.cast("string")
    return F.coalesce(value, _default(kind))


def conform_columns(df: DataFrame, message: Message) -> list[Column]:
    """Column expressions giving exactly the message's fields, in order, with proto3 defaults.

    Nested messages and lists are conformed element by element; a missing or
    null list reads back as empty and a missing nested message as one with
    every field at its default.  Whole numbers keep their value; others are
    truncated, so ``"3.9"`` becomes 3.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    return [_conform_value(F.col(name) if name in types else F.lit(None), types.get(name), kind).alias(name)
            for name, kind in message]


def conform(df: DataFrame, message: Message) -> DataFrame:
    """Rows cast to a message contract; other columns are dropped."""
    return df.select(*conform_columns(df, message))


def transactions(orders: DataFrame) -> DataFrame:
    """The eight-field transaction message of every sale (date as given, as text)."""
    return conform(orders, TRANSACTION_MESSAGE)


def list_transactions(orders: DataFrame, limit: int | None = None, customer_id: str = "") -> DataFrame:
    """The first ``limit`` transactions by order id (null or 0 means 100; negative, none).

    A top-k: each task keeps its first ``limit`` rows before the final merge.
    """
    n = DEFAULT_LIST_LIMIT if not limit else int(limit)
    df = orders.where(F.col("customer_id") == F.lit(customer_id)) if customer_id else orders
    if n < 0:
        return transactions(df.limit(0))
    return transactions(df.orderBy(F.col("order_id").asc_nulls_first()).limit(n))


def iter_transactions(orders: DataFrame, limit: int | None = None, customer_id: str = "") -> Iterator[Row]:
    """The streamed form of :func:`list_transactions`: the same rows, one partition at a time.

    Rows reach the caller as each partition of the (limited, sorted) listing
    is fetched, so the first rows arrive before the last are transferred.
    """
    return list_transactions(orders, limit, customer_id).toLocalIterator(prefetchPartitions=True)


def _charge_name() -> Column:
    """What identifies a charge: the idempotency key, else customer:amount."""
    key = F.col("idempotency_key")
    return F.when(key.isNotNull() & (key != ""), key).otherwise(
        F.concat(F.coalesce("customer_id", F.lit("")), F.lit(":"),
                 F.coalesce("amount_cents", F.lit(0)).cast("long").cast("string")))


def charge_ledger(requests: DataFrame) -> DataFrame:
    """One line per charge, as first requested, with its number of requests.

    Retries fold into their charge's line.  ``conflict`` marks a charge whose
    requests name different amounts or customers: a key used again for
    something else.
    """
    filled = requests.select(
        charge_id(_charge_name()).alias("charge_id"), "received_at",
        F.coalesce("amount_cents", F.lit(0)).cast("long").alias("amount_cents"),
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("customer_id", "currency")])
    lines = filled.groupBy("charge_id").agg(
        F.min(F.struct("received_at", "amount_cents", "customer_id", "currency")).alias("first"),
        F.count(F.lit(1)).alias("requests"),
        ((F.min("amount_cents") != F.max("amount_cents")) | (F.min("customer_id") != F.max("customer_id"))).alias("conflict"))
    return lines.select("charge_id", "first.customer_id", "first.amount_cents", "first.currency", "requests",
                        F.col("first.received_at").cast("timestamp").alias("first_received_at"), "conflict")


def charge_results(requests: DataFrame) -> DataFrame:
    """Idempotent charge id per request: the idempotency key, else customer:amount.

    The amount is echoed (null as 0) and every charge is approved by the one
    configured provider; no state is kept, so a retry gets the same id.
    """
    amount = F.coalesce(F.col("amount_cents"), F.lit(0)).cast("long")
    name = _charge_name()
    return requests.select(
        name.alias("name"), charge_id(name).alias("charge_id"), amount.alias("amount_cents"),
        F.lit(CHARGE_STATUS).alias("status"), F.lit(CHARGE_PROVIDER).alias("provider"))


# ------------------------------------------------------------------- JSON

def _json_sql(expr: str, kind, depth: int = 0) -> str:
    if isinstance(kind, tuple):
        var = f"e{depth}"
        return (f"concat('[', array_join(transform({expr}, {var} -> {_json_sql(var, kind[1], depth + 1)}), ','),"
                f" ']')")
    if isinstance(kind, list):
        parts = []
        for i, (name, k) in enumerate(kind):
            parts.append("'" + ("{" if i == 0 else ",") + f'"{name}":' + "'")
            parts.append(_json_sql(f"{expr}.`{name}`", k, depth))
        return "concat(" + ", ".join(parts) + ", '}')"
    if kind == "string":
        wrapped = f"to_json(named_struct('v', {expr}), map('ignoreNullFields', 'false'))"
        return f"substr({wrapped}, 6, length({wrapped}) - 6)"
    if kind == "double":
        return float_text_sql(expr)
    if kind == "bool":
        return f"(CASE WHEN {expr} THEN 'true' ELSE 'false' END)"
    return f"CAST({expr} AS STRING)"


def json_text(message: Message) -> Column:
    """Compact JSON object of conformed message columns, fields in message order.

    No spaces, non-ASCII unescaped, integers plain and doubles in shortest
    round-trip form with at least one decimal (``5000.0``); nested messages
    and lists are written in place.  Stated as one SQL expression.
    """
    parts = []
    for i, (name, kind) in enumerate(message):
        parts.append("'" + ("{" if i == 0 else ",") + f'"{name}":' + "'")
        parts.append(_json_sql(f"`{name}`", kind))
    return F.expr("concat(" + ", ".join(parts) + ", '}')")


def parse_json_message(payload: Column, message: Message) -> Column:
    """Struct parsed from JSON bytes (an empty payload parses as an empty object)."""
    text = F.decode(payload, "UTF-8")
    return F.from_json(F.when(text == "", F.lit("{}")).otherwise(text), message_schema(list(message)))


def decoded_fields(parsed: Column, message: Message) -> list[Column]:
    """Message values from a parsed struct column; absent fields read back as defaults."""
    return [F.coalesce(parsed[name], _default(kind)).alias(name) for name, kind in message]


def json_records(orders: DataFrame) -> DataFrame:
    """Every transaction as UTF-8 JSON bytes, and whether decoding gives the values back.

    The bytes are parsed once into a struct column of their own; comparing
    field by field on an inline parse would let the optimizer split it into
    one parse per field.
    """
    tx = transactions(orders)
    enc = tx.select("*", F.encode(json_text(TRANSACTION_MESSAGE), "UTF-8").alias("json"))
    parsed = enc.select("*", parse_json_message(F.col("json"), TRANSACTION_MESSAGE).alias("_d"))
    same = F.lit(True)
    for field_col, (name, _) in zip(decoded_fields(F.col("_d"), TRANSACTION_MESSAGE), TRANSACTION_MESSAGE):
        same = same & field_col.eqNullSafe(F.col(name))
    return parsed.select("order_id", "json", same.alias("decoded_equal"))


# ------------------------------------------------------------------ proto3

def _varint_len_sql(v: str) -> str:
    steps = " ".join(f"WHEN {v} < {1 << (7 * k)} THEN {k}" for k in range(1, 9))
    return f"(CASE WHEN {v} < 0 THEN 10 {steps} ELSE 9 END)"


def _sum_sql(array_expr: str, var: str, term: str) -> str:
    return f"aggregate(transform({array_expr}, {var} -> CAST({term} AS BIGINT)), 0L, (a, b) -> a + b)"


def _field_size_sql(expr: str, number: int, kind, depth: int) -> str:
    tag = proto3.varint_size(number << 3)
    if isinstance(kind, tuple):
        elem, var = kind[1], f"e{depth}"
        if isinstance(elem, list) or elem == "string":
            n = _message_size_sql(var, elem, depth + 1) if isinstance(elem, list) else f"octet_length({var})"
            return _sum_sql(expr, var, f"{tag} + {_varint_len_sql(n)} + {n}")
        if elem == "double":
            packed = f"(8 * size({expr}))"
        elif elem == "bool":
            packed = f"size({expr})"
        else:
            packed = _sum_sql(expr, var, _varint_len_sql(var))
        return f"(CASE WHEN size({expr}) > 0 THEN {tag} + {_varint_len_sql(packed)} + {packed} ELSE 0 END)"
    if isinstance(kind, list):
        n = _message_size_sql(expr, kind, depth)
        return f"(CASE WHEN {expr} IS NULL THEN 0 ELSE {tag} + {_varint_len_sql(n)} + {n} END)"
    if kind == "string":
        n = f"octet_length({expr})"
        return f"(CASE WHEN {n} > 0 THEN {tag} + {_varint_len_sql(n)} + {n} ELSE 0 END)"
    if kind == "int64":
        return f"(CASE WHEN {expr} <> 0 THEN {tag} + {_varint_len_sql(expr)} ELSE 0 END)"
    if kind == "double":
        return f"(CASE WHEN {expr} <> 0.0 THEN {tag + 8} ELSE 0 END)"
    return f"(CASE WHEN {expr} THEN {tag + 1} ELSE 0 END)"


def _message_size_sql(expr: str | None, message: Message, depth: int = 0) -> str:
    terms = []
    for number, (name, kind) in enumerate(message, start=1):
        ref = f"`{name}`" if expr is None else f"{expr}.`{name}`"
        terms.append(_field_size_sql(ref, number, kind, depth))
    return "(" + " + ".join(terms) + ")"


def proto_size(message: Message) -> Column:
    """Bytes of the proto3 encoding of conformed message columns, as one SQL expression.

    Per field: tag bytes plus, for a string, its length prefix and UTF-8
    bytes; for an int64, its varint; for a double, 8 bytes; a nested message
    is length-prefixed, repeated numbers are packed, repeated strings and
    messages are written per element; a scalar at its default adds nothing.
    """
    return F.expr(f"CAST({_message_size_sql(None, message)} AS BIGINT)")


def proto_bytes(df: DataFrame, message: Message, keep: Sequence[str] = ()) -> DataFrame:
    """Kept columns, proto3 bytes, decoded values and whether re-encoding gives the same bytes.

    Runs the codec over Arrow batches with ``mapInArrow``; Spark partitions
    the work and everything around it stays in SQL.
    """
    keep_names = [f"_keep_{k}" for k in keep]
    body = df.select(*[F.col(k).alias(n) for k, n in zip(keep, keep_names)],
                     *conform_columns(df, message))
    fields = [T.StructField(n, df.schema[k].dataType, True) for k, n in zip(keep, keep_names)]
    fields.append(T.StructField("proto", T.BinaryType(), True))
    fields += [T.StructField(f"decoded_{n}", kind_type(k), True) for n, k in message]
    fields.append(T.StructField("reencoded_equal", T.BooleanType(), True))
    spec = list(message)

    def encode(batches):
        return proto3.encode_batches(batches, spec, keep_names)

    ship_package(df.sparkSession)
    encoded = body.mapInArrow(encode, T.StructType(fields))
    return encoded.select(*[F.col(n).alias(k) for k, n in zip(keep, keep_names)],
                          *[c for c in encoded.columns if not c.startswith("_keep_")])


def protobuf_records(orders: DataFrame) -> DataFrame:
    """Every transaction as proto3 bytes, with its order id and amount decoded back."""
    enc = proto_bytes(orders, TRANSACTION_MESSAGE, keep=["order_id"])
    return enc.select("order_id", "proto", "decoded_order_id", "decoded_total_amount")


def roundtrip_audit(messages: dict[str, tuple[DataFrame, Message]]) -> DataFrame:
    """Per message type: rows encoded and rows whose encode-decode-encode bytes differ."""
    parts = []
    for label, (df, message) in messages.items():
        enc = proto_bytes(df, message)
        parts.append(enc.agg(F.count(F.lit(1)).cast("long").alias("records"),
                             F.count_if(~F.col("reencoded_equal")).cast("long").alias("mismatches"))
                     .select(F.lit(label).alias("message"), "records", "mismatches"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("mismatches") == 0)


def payload_size_report(messages: dict[str, tuple[DataFrame, Message]]) -> DataFrame:
    """Per message type: field count, total JSON and proto3 bytes, savings and reduction."""
    parts = []
    for label, (df, message) in messages.items():
        conf = conform(df, message)
        sizes = conf.agg(
            F.coalesce(F.sum(F.octet_length(json_text(message))), F.lit(0)).cast("long").alias("json_bytes"),
            F.coalesce(F.sum(proto_size(message)), F.lit(0)).cast("long").alias("protobuf_bytes"))
        parts.append(sizes.select(F.lit(label).alias("message"),
                                  F.lit(len(message)).cast("int").alias("fields"),
                                  "json_bytes", "protobuf_bytes"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    saved = F.col("json_bytes") - F.col("protobuf_bytes")
    return out.select("message", "fields", "json_bytes", "protobuf_bytes", saved.alias("saved_bytes"),
                      F.coalesce(F.bround(F.try_divide(F.lit(100.0) * saved, F.col("json_bytes")), 2),
                                 F.lit(0.0)).alias("reduction_pct"))


def customer_batches(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """The response of every batch lookup request: its found customers in request order.

    One row per ``BatchGetCustomers`` request with a non-empty list:
    ``customers`` holds a Customer record per requested id that exists
    (repeats kept, in list order) and ``unknown_ids`` counts the ids that do
    not.  Each request's list is gathered back from its own exploded
    elements, so a group is never larger than one request row.
    """
    asked = joins.explode_requests(requests, ["BatchGetCustomers"])
    resolved = joins.resolve_customers(asked, customers)
    found = F.col("status") == F.lit(joins.STATUS_OK)
    record = F.struct(*[F.coalesce(F.col(n), F.lit("")).alias(n) for n, _ in CUSTOMER_MESSAGE])
    per = resolved.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.when(found, F.struct(F.col("position"), record.alias("c")))))
        .alias("_found"),
        F.count_if(~found).cast("long").alias("unknown_ids"))
    return per.select("request_id", F.transform("_found", lambda x: x["c"]).alias("customers"),
                      "unknown_ids")


def customer_batch_payloads(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Per batch lookup request: customers returned, unknown ids, and the response's JSON and proto3 bytes."""
    batches = customer_batches(requests, customers)
    conf = batches.select("request_id", "unknown_ids", *conform_columns(batches, CUSTOMER_BATCH_MESSAGE))
    return conf.select(
        "request_id", F.size("customers").cast("int").alias("customers"), "unknown_ids",
        F.octet_length(json_text(CUSTOMER_BATCH_MESSAGE)).cast("long").alias("json_bytes"),
        proto_size(CUSTOMER_BATCH_MESSAGE).alias("protobuf_bytes"))
