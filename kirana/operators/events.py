"""The sale-event log: building events, reading payloads, positions, lag and replay.

The log is a table of ``(shard, offset, key, payload, appended_at)`` rows,
``shard`` being the topic partition.  Payloads are JSON objects whose field
names vary in case between producer versions, so fields are read by exact
name and then ignoring case (:mod:`kirana.functions.payload`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.ids import EVENT_NAMESPACE, crc32_of, event_key, shard_for, uuid5
from kirana.functions.parsing import (date_to_timestamp, parse_date, parse_decimal,
                                      parse_event_time, parse_number)
from kirana.functions.payload import any_field, first_field, payload_fields, payload_map
from kirana.functions.text import first_non_blank
from kirana.operators.joins import first_per_key
from kirana.operators.ordering import row_positions
from kirana.schemas import ORDER_RECORDS

EVENT_TYPE = "sale.recorded"
SHARDS = 4

# Aliases of canonical event columns, tried in order.
FIELD_ALIASES = {
    "customer_id": ["Customer_ID"],
    "order_id": ["Order_ID"],
    "event_time": ["Order_Date"],
    "total_amount": ["Total_Amount", "Sales", "Amount"],
    "quantity": ["Quantity"],
    "rating": ["Rating"],
    "payment_method": ["Payment_Method", "Payment Method", "PaymentMode", "Payment_Mode"],
}
REQUIRED_FIELDS = ["customer_id", "order_id", "event_time", "total_amount", "payment_method"]


# ------------------------------------------------------------- payload views

def with_payload(log: DataFrame, *keep: str) -> DataFrame:
    """``keep`` columns and the payload parsed once into the map column ``_m``.

    Field lookups then read ``_m``; a separate projection keeps the JSON
    parse from being repeated inside every lookup.
    """
    return log.select(*keep, payload_map(F.col("payload")).alias("_m"))


SALE_FIELDS = ["event_id", "Order_ID", "Customer_ID", "Total_Amount", "Quantity", "Rating",
               "Payment_Method", "mechanism", "event_time"]


def sale_event_view(log: DataFrame, keep: Sequence[str] = ("shard", "offset", "payload")) -> DataFrame:
    """Typed consumer view of log rows: ids, amounts, quantity, rating, method, time.

    Numbers are JSON numbers or quoted decimal text; NaN, null, missing
    fields and other text are null.  ``amount_exact`` holds the amount as an
    exact decimal for sums.
    """
    f = payload_fields(log, SALE_FIELDS, keep)
    amount_text = F.col("Total_Amount")
    return f.select(
        *keep,
        F.col("event_id"),
        F.col("Order_ID").alias("order_id"),
        F.col("Customer_ID").alias("customer_id"),
        parse_number(amount_text).alias("total_amount"),
        parse_decimal(amount_text).alias("amount_exact"),
        parse_number(F.col("Quantity")).try_cast("long").alias("quantity"),
        parse_number(F.col("Rating")).alias("rating"),
        first_non_blank(F.col("Payment_Method"), F.col("mechanism")).alias("payment_method"),
        F.col("event_time").alias("event_time_text"),
        parse_event_time(F.col("event_time")).alias("event_time"),
    )


def resolve_event_fields(log: DataFrame) -> DataFrame:
    """Canonical typed columns from each payload, fields found through their aliases."""
    parsed = with_payload(log, "shard", "offset")
    m = F.col("_m")
    return parsed.select(
        "shard", "offset",
        first_field(m, FIELD_ALIASES["customer_id"]).alias("customer_id"),
        first_field(m, FIELD_ALIASES["order_id"]).alias("order_id"),
        parse_event_time(first_field(m, FIELD_ALIASES["event_time"])).cast("timestamp").alias("event_time"),
        parse_number(first_field(m, FIELD_ALIASES["total_amount"])).alias("total_amount"),
        parse_number(first_field(m, FIELD_ALIASES["quantity"])).try_cast("long").alias("quantity"),
        parse_number(first_field(m, FIELD_ALIASES["rating"])).alias("rating"),
        first_field(m, FIELD_ALIASES["payment_method"]).alias("payment_method"),
    )


def check_required_fields(log: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> None:
    """Fail when no payload holds a required field, naming missing and available fields."""
    parsed = with_payload(log)
    present = parsed.agg(*[
        F.max(any_field(F.col("_m"), FIELD_ALIASES[name]).cast("int")).alias(name)
        for name in required]).first()
    missing = [n for n in required if not present[n]]
    if missing:
        names = (parsed.select(F.explode(F.map_keys("_m")).alias("k")).distinct()
                 .orderBy("k").collect())
        raise ValueError(f"event payloads lack required fields {missing}; "
                         f"available fields: {[r.k for r in names]}")


# ------------------------------------------------------------- copies / dedupe

def dedupe_events(log: DataFrame) -> DataFrame:
    """One row per event id: its kept copy (lowest shard, offset), copies and payload variants."""
    view = payload_fields(log, ["event_id"], ["shard", "offset", "payload"])
    # rows without an id form one group, dropped on an aggregate output so the
    # filter is not pushed below the payload parse
    return view.groupBy("event_id").agg(
        F.min(F.struct("shard", "offset")).alias("_k"),
        F.count(F.lit(1)).cast("long").alias("copies"),
        F.count_distinct(F.sha2(F.col("payload"), 256)).cast("long").alias("payload_variants"),
        F.count("event_id").alias("_ids"),
    ).where(F.col("_ids") > 0).select("event_id", F.col("_k.shard").alias("shard"),
                                      F.col("_k.offset").alias("offset"), "copies", "payload_variants")


# --------------------------------------------------------- consumer positions

def committed_positions(commits: DataFrame) -> DataFrame:
    """Each group's position per shard: its latest commit, the larger offset on ties."""
    return commits.groupBy("consumer_group", "shard").agg(
        F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed_offset"))


def event_scan(log: DataFrame, commits: DataFrame, group: str = "audit-writer") -> DataFrame:
    """Log rows a group has not processed: per shard, at or after its position.

    The positions table has at most one row per shard, so it is broadcast.
    """
    pos = committed_positions(commits.where(F.col("consumer_group") == F.lit(group))).select(
        "shard", "committed_offset")
    j = log.join(F.broadcast(pos), "shard", "left")
    return j.where(F.col("offset") >= F.coalesce(F.col("committed_offset"), F.lit(0))).select(
        "shard", "offset", "key", "payload", F.col("appended_at").cast("timestamp").alias("appended_at"))


def consumer_lag(log: DataFrame, commits: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Per group and shard: log end, committed position and unread rows, plus the group total.

    Unread rows are counted against the log itself (offsets need not be
    gap-free).  A shard's committed positions cut it into stretches; every log
    row is counted once, in its stretch, and a group's lag is the sum of the
    stretches from its position on.
    """
    positions = committed_positions(commits)
    # one row per shard
    cuts = positions.groupBy("shard").agg(F.sort_array(F.collect_set("committed_offset")).alias("cuts"))
    passed = F.size(F.filter(F.coalesce("cuts", F.array().cast("array<long>")), lambda c: c <= F.col("offset")))
    counted = (log.select("shard", "offset").join(F.broadcast(cuts), "shard", "left")
               .groupBy("shard", passed.alias("stretch"))
               .agg(F.count(F.lit(1)).alias("rows"), F.max("offset").alias("last")))
    # every position has its stretch, be it without rows
    empty = cuts.select("shard", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("stretch"),
                        F.lit(0).alias("rows"), F.lit(None).cast("long").alias("last"))
    onwards = Window.partitionBy("shard").orderBy(F.desc("stretch"))
    unread = (counted.unionByName(empty).groupBy("shard", "stretch")
              .agg(F.sum("rows").alias("rows"), F.max("last").alias("last"))
              .select("shard", "stretch", F.sum("rows").over(onwards).alias("lag"),
                      (F.max("last").over(Window.partitionBy("shard")) + 1).alias("end_offset")))
    grid = commits.select("consumer_group").distinct().select(
        "consumer_group", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    stretch = F.coalesce(F.array_position("cuts", F.col("committed_offset")), F.lit(0)).cast("int")
    grid = (grid.join(positions, ["consumer_group", "shard"], "left").join(cuts, "shard", "left")
            .select("consumer_group", "shard", "committed_offset", stretch.alias("stretch")))
    out = (grid.join(unread, ["shard", "stretch"], "left")
           .select("consumer_group", "shard", F.col("end_offset").cast("long"),
                   F.col("committed_offset").cast("long"),
                   F.coalesce(F.col("lag"), F.lit(0)).cast("long").alias("lag")))
    per_group = Window.partitionBy("consumer_group")  # four rows per group
    return out.withColumn("group_lag", F.sum("lag").over(per_group).cast("long")) \
        .orderBy("consumer_group", "shard")


def delivery_audit(log: DataFrame, audit: DataFrame) -> DataFrame:
    """Topic events against sink entries: missing, extra (redelivered) and unknown entries.

    Both sides are reduced to counts per event id and full-outer joined, so a
    lost entry cannot cancel out a duplicate one.
    """
    ids = payload_fields(log, ["event_id"])
    topic = (ids.groupBy("event_id").agg(F.count("event_id").alias("_n")).where(F.col("_n") > 0)
             .select("event_id", F.lit(1).alias("_t")))
    sink = audit.groupBy("event_id").agg(F.count(F.lit(1)).alias("_w"))
    j = topic.join(sink, topic["event_id"].eqNullSafe(sink["event_id"]), "full_outer")
    agg = j.agg(
        F.count_if(F.col("_t").isNotNull()).cast("long").alias("events"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("entries_written"),
        F.count_if(F.col("_t").isNotNull() & F.col("_w").isNull()).cast("long").alias("missing_events"),
        F.coalesce(F.sum(F.when(F.col("_w") > 1, F.col("_w") - 1)), F.lit(0)).cast("long")
        .alias("extra_entries"),
        F.coalesce(F.sum(F.when(F.col("_t").isNull(), F.col("_w"))), F.lit(0)).cast("long")
        .alias("unknown_entries"))
    return agg.withColumn("redelivered", F.greatest(F.col("entries_written") - F.col("events"),
                                                     F.lit(0)).cast("long"))


# ------------------------------------------------------------------- replay

def timed_events(log: DataFrame) -> DataFrame:
    """Log rows with their payload event time (null when it does not parse)."""
    f = payload_fields(log, ["event_id", "event_time"], ["shard", "offset"])
    return f.select("shard", "offset", "event_id", parse_event_time(F.col("event_time")).alias("event_time"))


def replay_cutoff(log: DataFrame, fraction: float = 0.8) -> DataFrame:
    """The event time at zero-based position floor(fraction * n) of the sorted parseable times.

    The log is reduced to one count per distinct time; running sums over the
    days, then over the times within each day, find the time that reaches the
    position.  Nothing is sorted but these counts.
    """
    per_time = (timed_events(log).groupBy("event_time").agg(F.count("event_time").alias("n"))
                .where(F.col("n") > 0).withColumn("day", F.to_date("event_time")))
    # one row per day of the calendar
    days = per_time.groupBy("day").agg(F.sum("n").alias("n")).select(
        "day", (F.sum("n").over(Window.orderBy("day")) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy()).alias("total"))
    reached = F.col("before") + F.sum("n").over(Window.partitionBy("day").orderBy("event_time"))
    return per_time.join(F.broadcast(days), "day").select("event_time", "total", reached.alias("reached")).agg(
        F.coalesce(F.max("total"), F.lit(0)).cast("long").alias("timed_events"),
        F.min(F.when(F.col("reached") > F.floor(F.lit(fraction) * F.col("total")), F.col("event_time")))
        .cast("timestamp").alias("cutoff"))


def replay_from_time(log: DataFrame, since: Column | None = None) -> DataFrame:
    """Log rows whose parsed event time is at or after ``since`` (default: the cut-off)."""
    if since is None:
        since = replay_cutoff(log).select("cutoff").scalar()
    t = timed_events(log)
    return t.where(F.col("event_time").isNotNull()
                   & (F.col("event_time") >= since.cast("timestamp_ntz"))).select(
        "shard", "offset", "event_id", F.col("event_time").cast("timestamp").alias("event_time"))


def replay_rebuild(log: DataFrame) -> DataFrame:
    """Event count and revenue per customer from the whole log, without deduplication.

    Revenue is summed exactly from the payload text and rounded half-even to
    2 places, so any two runs give identical rows.
    """
    f = payload_fields(log, ["Customer_ID", "Total_Amount"])
    v = f.select(F.col("Customer_ID").alias("customer_id"),
                 F.coalesce(parse_decimal(F.col("Total_Amount")), F.lit(0).cast("decimal(38,10)")).alias("a"))
    return v.groupBy("customer_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.bround(F.sum("a"), 2).cast("double").alias("revenue"))


def revenue_by_payment_method(log: DataFrame, top: int = 100) -> DataFrame:
    """Events and revenue per payment method (method, else mechanism, else Unknown); top by revenue."""
    f = payload_fields(log, ["Payment_Method", "mechanism", "Total_Amount"])
    v = f.select(
        first_non_blank(F.col("Payment_Method"), F.col("mechanism")).alias("value"),
        F.coalesce(parse_decimal(F.col("Total_Amount")), F.lit(0).cast("decimal(38,10)")).alias("a"))
    g = v.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("events"),
                               F.sum("a").cast("double").alias("revenue"))
    return (g.orderBy(F.col("revenue").desc(), F.col("value").asc()).limit(top)
            .select(F.lit("Payment_Method").alias("dimension"), "value", "events", "revenue"))


# ------------------------------------------------------------- building events

def route_keys(orders: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Distinct customer keys (null as the text None) with their CRC-32 and shard."""
    keys = orders.select(event_key(F.col("customer_id")).alias("customer_id")).distinct()
    return keys.select("customer_id", crc32_of(F.col("customer_id")).cast("long").alias("crc32"),
                       shard_for(F.col("customer_id"), shards).alias("shard"))


def order_event_ids(orders: DataFrame, namespace: str = EVENT_NAMESPACE) -> DataFrame:
    """Deterministic UUIDv5 event id of every distinct, non-null order id."""
    ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    return ids.select("order_id", uuid5(F.col("order_id"), namespace).alias("event_id"))


def chronological_order(orders: DataFrame) -> DataFrame:
    """Replay order: parsed order date (unparseable last), then order id.

    ``position`` counts rows strictly before, so identical keys share it:
    rows are numbered with a distributed sort, and each key takes the
    smallest number among its rows (null dates compare equal in the join).
    """
    base = orders.select("order_id", parse_date(F.col("order_date")).alias("order_date"))
    numbered = row_positions(base, [F.col("order_date").asc_nulls_last(), F.col("order_id").asc()],
                             out="_n")
    firsts = numbered.groupBy("order_date", "order_id").agg(F.min("_n").alias("position")).select(
        F.col("order_date").alias("_d"), F.col("order_id").alias("_o"), "position")
    j = numbered.join(firsts, numbered["order_date"].eqNullSafe(firsts["_d"])
                      & numbered["order_id"].eqNullSafe(firsts["_o"]))
    return j.select("order_id", "order_date", "position")


def _base_offsets(base: dict[int, int] | None) -> Column:
    if not base:
        return F.lit(0).cast("long")
    expr = F.lit(0).cast("long")
    for shard, start in sorted(base.items()):
        expr = F.when(F.col("shard") == F.lit(shard), F.lit(int(start))).otherwise(expr)
    return expr


def number_events(events: DataFrame, base: dict[int, int] | None = None,
                  time_col: str = "event_day") -> DataFrame:
    """Gap-free offsets per shard in (time, order id) order, continuing from ``base``.

    Rows tied on time and order id take consecutive offsets in any order.
    """
    pos = row_positions(events, [F.col(time_col).asc_nulls_last(), F.col("order_id").asc()],
                        groups=["shard"], out="_p")
    return pos.withColumn("offset", (_base_offsets(base) + F.col("_p")).cast("long")).drop("_p")


def assign_offsets(orders: DataFrame, base: dict[int, int] | None = None,
                   shards: int = SHARDS) -> DataFrame:
    """Shard and offset of every order row as the producer would append it."""
    key = event_key(F.col("customer_id"))
    ev = orders.select("order_id", key.alias("key"), shard_for(key, shards).alias("shard"),
                       parse_date(F.col("order_date")).alias("event_day"))
    return number_events(ev, base).select("order_id", "key", "shard", "offset")


def payload_name(column: str) -> str:
    """The name that exports and payloads give an order column, as in ``Order_ID``."""
    return "_".join("ID" if word == "id" else word.capitalize() for word in column.split("_"))


def sale_events(orders: DataFrame, customers: DataFrame, products: DataFrame,
                base: dict[int, int] | None = None, shards: int = SHARDS) -> DataFrame:
    """Every order row as a keyed ``sale.recorded`` event, enriched, routed and numbered.

    Customer state/city come from the customer row with the smallest
    (state, city), category/brand from the product with the smallest
    (category, brand); orphans keep null attributes.  ``payload`` is the JSON
    event body consumers read, with all columns of the order.  Rows are
    numbered before they are enriched.
    """
    cust = first_per_key(customers, "customer_id", ["state", "city"]).select(
        "customer_id", F.col("state").alias("state_customer"), F.col("city").alias("city_customer"))
    prod = first_per_key(products, "product_id", ["category", "brand"]).select(
        "product_id", "category", "brand")
    key = event_key(F.col("customer_id"))
    columns = [c for c in ORDER_RECORDS.names if c in orders.columns]
    o = orders.select(*columns, key.alias("key"), shard_for(key, shards).alias("shard"),
                      parse_date(F.col("order_date")).alias("event_day"))
    numbered = number_events(o, base)
    enriched = numbered.join(cust, "customer_id", "left").join(prod, "product_id", "left").select(
        "*",
        uuid5(F.col("order_id")).alias("event_id"),
        date_to_timestamp(F.col("event_day")).alias("event_time"),
        F.coalesce(F.col("payment_mode"), F.lit("Unknown")).alias("payment_method"))
    payload = F.to_json(F.struct(
        *[F.col(c).alias(payload_name(c)) for c in columns if c != "order_date"],
        F.coalesce(F.concat(F.col("event_day").cast("string"), F.lit("T00:00:00")), F.col("order_date")).alias("Order_Date"),
        F.col("state_customer").alias("State_customer"),
        F.col("city_customer").alias("City_customer"),
        F.col("category").alias("Category"), F.col("brand").alias("Brand"),
        F.col("event_id"), F.lit(EVENT_TYPE).alias("event_type"),
        F.concat(F.col("event_day").cast("string"), F.lit("T00:00:00")).alias("event_time"),
        F.col("payment_method").alias("Payment_Method"), F.col("payment_method").alias("mechanism"),
    ), {"ignoreNullFields": "false"})
    return enriched.select(
        "event_id", "key", "shard", "offset", "order_id", F.col("event_time").cast("timestamp").alias("event_time"),
        "total_amount",
        "payment_method", "state_customer", "city_customer", "category", "brand",
        payload.alias("payload"))


def unpublished_orders(orders: DataFrame, log: DataFrame) -> DataFrame:
    """Order rows whose event id is in no payload of the log; rows without an order id have no event to miss."""
    logged = payload_fields(log, ["event_id"]).distinct()
    return (orders.where(F.col("order_id").isNotNull())
            .join(logged, uuid5(F.col("order_id")) == F.col("event_id"), "left_anti"))
