"""Encoding jobs over whole tables: JSON and proto3 records, round trips and payload sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import serde
from kirana.schemas import CHARGE_REQUEST_MESSAGE, CUSTOMER_MESSAGE, TRANSACTION_MESSAGE
from kirana.sources.tables import read_tables


def json_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction as compact UTF-8 JSON, decoded back and compared."""
    return serde.json_records(read_tables(spark, tables_dir, "order_records")[0])


def protobuf_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transaction as proto3 bytes, decoded back."""
    return serde.protobuf_records(read_tables(spark, tables_dir, "order_records")[0])


def roundtrip_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode, decode and encode again for every transaction and charge request."""
    orders, charges = read_tables(spark, tables_dir, "order_records", "charge_requests")
    return serde.roundtrip_audit({"Transaction": (orders, TRANSACTION_MESSAGE),
                                  "ChargeRequest": (charges, CHARGE_REQUEST_MESSAGE)})


def payload_size_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON against proto3 bytes per message type over whole tables."""
    orders, charges, customers = read_tables(spark, tables_dir, "order_records", "charge_requests",
                                             "customer_master")
    return serde.payload_size_report({"Transaction": (orders, TRANSACTION_MESSAGE),
                                      "ChargeRequest": (charges, CHARGE_REQUEST_MESSAGE),
                                      "Customer": (customers, CUSTOMER_MESSAGE)})


def customer_batch_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON and proto3 size of every batch lookup response (a CustomerBatch message)."""
    requests, customers = read_tables(spark, tables_dir, "lookup_requests", "customer_master")
    return serde.customer_batch_payloads(requests, customers)
