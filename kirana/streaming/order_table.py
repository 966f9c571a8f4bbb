"""The current state of every order as a stored table that a stream keeps up to date.

A version of an order is a distinct payload with its id.  Its place is the
lowest (shard, offset) at which it was delivered, so a version that comes again
stays where it was, and the version with the highest place is current.  The
stream's state holds each version's place; the table
(:mod:`kirana.streaming.keyed_table`) has one row per order with its versions,
of which there are as many as the order had corrections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_number
from kirana.functions.payload import payload_fields
from kirana.streaming.keyed_table import current_rows, update_rows

VERSION = ("shard: int, offset: bigint, version: binary, customer_id: string, order_status: string, payment_method: string, "
           "total_amount: double, quantity: bigint")
TABLE = f"order_id string, versions array<struct<{VERSION}>>"
FIELDS = ["customer_id", "order_status", "payment_method", "total_amount", "quantity"]


def order_versions(log: DataFrame) -> DataFrame:
    """``order_id`` and ``version`` (place, digest and fields) of every version, from a table or stream of the log."""
    fields = payload_fields(log, ["Order_ID", "Customer_ID", "Order_Status", "Payment_Method", "Total_Amount", "Quantity"],
                            ["shard", "offset", "payload"])
    view = fields.select(
        "shard", "offset", F.unhex(F.sha2("payload", 256)).alias("version"), F.col("Order_ID").alias("order_id"),
        F.col("Customer_ID").alias("customer_id"), F.col("Order_Status").alias("order_status"),
        F.col("Payment_Method").alias("payment_method"), parse_number(F.col("Total_Amount")).alias("total_amount"),
        parse_number(F.col("Quantity")).try_cast("long").alias("quantity"))
    found = view.groupBy("order_id", "version").agg(
        F.min(F.struct("shard", "offset", "version", *FIELDS)).alias("place"), F.count("order_id").alias("ids"))
    # events without an order are dropped on an aggregate, so that payloads are parsed once
    return found.where("ids > 0").select("order_id", F.col("place").cast(f"struct<{VERSION}>").alias("version"))


def _merged(rows: DataFrame) -> DataFrame:
    """One row per order; of a version that both rows have, the lower place counts."""
    each = rows.select("order_id", F.explode("versions").alias("version"))
    lowest = each.groupBy("order_id", "version.version").agg(F.min("version").alias("place"))
    return lowest.groupBy("order_id").agg(F.collect_list("place").alias("versions"))


def update_orders(versions: DataFrame, sink: str, batch_id: int) -> None:
    """Bring the table up to date with the versions that a micro-batch brought."""
    changes = versions.groupBy("order_id").agg(F.collect_list("version").alias("versions"))
    update_rows(changes, sink, batch_id, _merged)


def current_orders(spark: SparkSession, sink: str) -> DataFrame:
    """The table as it is now: every order's current version, its place and the number of versions."""
    current = F.array_max("versions")  # structs compare by shard, then offset
    rows = current_rows(spark, sink, TABLE).select("order_id", current.alias("now"), F.size("versions").cast("long").alias("versions"))
    return rows.select("order_id", *[f"now.{f}" for f in FIELDS], "versions", "now.shard", "now.offset")
