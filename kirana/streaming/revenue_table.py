"""Revenue per customer as a stored table that a stream keeps up to date.

The stream's state holds, of every event id, the copy with the lowest (shard,
offset), and when the first copy and that one arrived.  A new event adds to its
customer and later copies change nothing, so a micro-batch adds up its new
events and touches only the customers they belong to.  Seldom a lower copy
arrives after a higher one: then the old copy is looked up among the events
written before and taken back.

In the sink, ``events/batch_id=N/at=T`` holds the copies that counted from
batch ``N`` on, and ``customers`` is a table with one current row per customer
(:mod:`kirana.streaming.keyed_table`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.money import as_money
from kirana.operators.events import sale_event_view
from kirana.operators.metrics import finish_revenue
from kirana.sources.paths import folder_numbers
from kirana.streaming.keyed_table import current_rows, update_rows

FIELDS = ["customer_id", "total_amount", "quantity", "rating"]
EVENTS = "event_id string, customer_id string, total_amount double, quantity long, rating double, batch_id long"
#: What a customer's row adds up; a null total of no amounts is told from 0 by their number.
SUMS = ["txn_count", "_revenue", "_amounts", "_quantity", "_quantities", "_rating_sum", "_ratings"]
TABLE = ("customer_id string, txn_count long, _revenue decimal(38,10), _amounts long, _quantity long, "
         "_quantities long, _rating_sum decimal(38,10), _ratings long")


def revenue_events(log: DataFrame, since: object = None) -> DataFrame:
    """The copy of every event id that counts, with ``first``, ``placed`` and ``seen``, from a stream of the log.

    These are the times of the micro-batches that brought the first copy, the
    one that counts, and the last.  With ``since``, only events whose payload
    time parses and is at or after it are considered.
    """
    view = sale_event_view(log).withColumn("arrived", F.current_timestamp())
    if since is not None:
        start = F.lit(since.isoformat() if hasattr(since, "isoformat") else str(since))
        view = view.where(F.col("event_time") >= start.cast("timestamp_ntz"))
    counted = view.groupBy("event_id").agg(
        F.min(F.struct("shard", "offset", *FIELDS, "arrived")).alias("copy"), F.min("arrived").alias("first"),
        F.max("arrived").alias("seen"), F.count("event_id").alias("ids"))
    # rows without an id are dropped on an aggregate, so that payloads are parsed once
    return counted.where("ids > 0").select("event_id", *[f"copy.{f}" for f in FIELDS], "first",
                                           F.col("copy.arrived").alias("placed"), "seen")


def _sums(changes: DataFrame) -> DataFrame:
    """The changes added up per customer."""
    def total(value, kind: str = "long"):
        return F.coalesce(F.sum(F.col("change") * value), F.lit(0)).cast(kind)

    def number(column: str):
        return total(F.when(F.col(column).isNotNull(), 1))

    return changes.groupBy("customer_id").agg(
        F.sum("change").cast("long").alias("txn_count"),
        total(as_money(F.col("total_amount")), "decimal(38,10)").alias("_revenue"), number("total_amount").alias("_amounts"),
        total(F.col("quantity")).alias("_quantity"), number("quantity").alias("_quantities"),
        total(as_money(F.col("rating")), "decimal(38,10)").alias("_rating_sum"), number("rating").alias("_ratings"))


def _changes(events: DataFrame, sink: str, batch_id: int) -> DataFrame | None:
    """``change`` (1 or -1) and fields of the copies that start or stop counting; writes the former."""
    spark, folder = events.sparkSession, f"{sink}/events"
    now = events.agg(F.unix_micros(F.max("seen"))).first()[0]
    if now is None:
        return None
    before = sorted(n for n in folder_numbers(spark, folder, "batch_id") if n < batch_id)
    last = max(folder_numbers(spark, f"{folder}/batch_id={before[-1]}", "at")) if before else -1
    # if the clock went back, times can't tell new events from old ones, and all are looked up
    fresh = F.lit(now > last) & (F.col("first") == F.col("seen"))
    placed = events.where(F.lit(now <= last) | (F.col("placed") == F.col("seen")))
    placed.select("event_id", *FIELDS).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}/at={max(now, last)}")
    changes = placed.select(F.lit(1).alias("change"), *FIELDS)
    known = placed.where(~fresh).select("event_id")
    if before and not known.isEmpty():
        paths = [f"{folder}/batch_id={n}" for n in before]
        old = (spark.read.schema(EVENTS).option("basePath", folder).parquet(*paths).join(known, "event_id", "left_semi")
               .groupBy("event_id").agg(F.max_by(F.struct(*FIELDS), "batch_id").alias("copy")))
        changes = changes.unionByName(old.select(F.lit(-1).alias("change"), "copy.*"))
    return changes


def update_revenue(events: DataFrame, sink: str, batch_id: int) -> None:
    """Bring the table up to date with the events of a micro-batch."""
    events.persist()  # used for the batch's time, the written events and the sums
    try:
        changes = _changes(events, sink, batch_id)
        if changes is not None:
            update_rows(_sums(changes), f"{sink}/customers", batch_id,
                        lambda rows: rows.groupBy("customer_id").agg(*[F.sum(c).alias(c) for c in SUMS]))
    finally:
        events.unpersist()


def current_revenue(spark: SparkSession, sink: str) -> DataFrame:
    """The table as it is now: one row of metrics per customer with an event."""
    rows = current_rows(spark, f"{sink}/customers", TABLE)
    return finish_revenue(rows.where("txn_count > 0").withColumn(
        "quantity_total", F.when(F.col("_quantities") > 0, F.col("_quantity")))
        .withColumn("_revenue", F.when(F.col("_amounts") > 0, F.col("_revenue")))
        .withColumn("_rating_sum", F.when(F.col("_ratings") > 0, F.col("_rating_sum"))))
