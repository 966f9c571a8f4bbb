"""What the sale-event log says once its own faults are put right: a repaired audit trail, net revenue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_decimal, parse_event_time, parse_number
from kirana.functions.payload import payload_fields
from kirana.operators.events import committed_positions
from kirana.operators.ordering import row_positions

#: Statuses whose orders bring no revenue, and the statement's column for each.
REVERSED_STATUSES = {"Cancelled": "cancelled", "Returned": "returned"}
STATEMENT_PARTS = ("repeated", "superseded", *REVERSED_STATUSES.values(), "net")


def lost_entries(log: DataFrame, commits: DataFrame, trail: DataFrame, group: str) -> DataFrame:
    """The trail's missing lines: events that ``group`` has passed in the log but that have no entry.

    An event counts at its place, the lowest (shard, offset) of its copies.
    """
    fields = payload_fields(log, ["event_id", "Order_ID", "Customer_ID", "Total_Amount"], ["shard", "offset"])
    amount = parse_number("Total_Amount").alias("total_amount")
    copy = F.struct("shard", "offset", F.col("Order_ID").alias("order_id"), F.col("Customer_ID").alias("customer_id"), amount)
    events = (fields.groupBy("event_id").agg(F.min(copy).alias("at"))
              .select("event_id", "at.*").where(F.col("event_id").isNotNull()))
    # one row per shard
    passed = committed_positions(commits.where(F.col("consumer_group") == group)).select("shard", "committed_offset")
    return (events.join(F.broadcast(passed), "shard").where(F.col("offset") < F.col("committed_offset"))
            .drop("committed_offset").join(trail.select("event_id"), "event_id", "left_anti"))


def repair_trail(log: DataFrame, commits: DataFrame, trail: DataFrame, group: str = "audit-writer") -> DataFrame:
    """The audit trail with one line per event: the first ones written, then the lost ones restored.

    Kept lines stay as they are, even for events that the log lacks.  Restored
    lines are numbered behind the trail's last line in log order and have no
    time of writing.  A repaired trail is its own repair.
    """
    columns = ["line_no", "written_at", "order_id", "customer_id", "total_amount"]
    kept = (trail.groupBy("event_id").agg(F.min(F.struct(*columns)).alias("line"))
            .select("event_id", "line.*", F.lit(False).alias("restored")))
    placed = row_positions(lost_entries(log, commits, trail, group), [F.col("shard"), F.col("offset")], unique=True)
    after = trail.agg(F.coalesce(F.max("line_no") + 1, F.lit(0))).scalar()
    restored = placed.select("event_id", (F.col("position") + after).alias("line_no"),
                             F.lit(None).cast(trail.schema["written_at"].dataType).alias("written_at"),
                             "order_id", "customer_id", "total_amount", F.lit(True).alias("restored"))
    return kept.unionByName(restored)


def net_revenue_statement(log: DataFrame) -> DataFrame:
    """Per month of event time, how the logged amounts divide into what was taken back and what remains.

    A version of an order is one payload text; the version that starts last in
    the log is current.  Deliveries of a version after its first are
    ``repeated``; first deliveries are ``superseded`` unless the version is
    current, then ``cancelled`` or ``returned`` by the order's status, else
    ``net``.  Amounts that are no number count as 0, rows without an order id
    are left out, and rows without a readable time form the month null.
    """
    fields = payload_fields(log, ["Order_ID", "Total_Amount", "Order_Status", "event_time"], ["shard", "offset", "payload"])
    month = F.trunc(parse_event_time("event_time"), "month")
    amount = F.coalesce(parse_decimal("Total_Amount"), F.lit(0).cast("decimal(38,10)"))
    # everything but the place follows from the payload, so equal payloads meet in one group
    versions = (fields.groupBy(
        F.col("Order_ID").alias("order_id"), F.sha2("payload", 256).alias("version"), month.alias("order_month"),
        amount.alias("amount"), F.col("Order_Status").alias("status"))
        .agg(F.min(F.struct("shard", "offset")).alias("place"), F.sum(amount).alias("delivered"))
        .where(F.col("order_id").isNotNull()))
    current = versions.groupBy("order_id").agg(F.max("place").alias("current"))
    part = F.when(F.col("place") != F.col("current"), "superseded")
    for status, name in REVERSED_STATUSES.items():
        part = part.when(F.col("status") == status, name)
    placed = versions.join(current, "order_id").withColumn("part", part.otherwise("net"))

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value).cast("double"), F.lit(0.0))

    sums = [total(F.when(F.col("part") == name, F.col("amount"))).alias(name) for name in STATEMENT_PARTS[1:]]
    return placed.groupBy("order_month").agg(
        total(F.col("delivered")).alias("logged"), total(F.col("delivered") - F.col("amount")).alias("repeated"), *sums)
