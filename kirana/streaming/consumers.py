"""Consumers of the sale-event topic as Structured Streaming queries.

Every consumer reads the log as a file stream, parses the payload and keeps,
of each event id, the copy with the lowest (shard, offset): a streaming
aggregation ``min(struct(shard, offset, fields...))`` keyed by ``event_id``.
Its state lives in the query's state store, next to the source position, in
one checkpoint, and the choice does not depend on arrival order or on how
the log is cut into micro-batches.

The aggregation runs in ``update`` mode: each micro-batch's new or changed
kept copies are written to their own ``batch_id=N`` folder of the sink,
overwritten if that batch is re-run, so the sink is idempotent and append
only.  A consumer's current view is the latest row per event id, and the
projections (customer revenue, payment mix, daily revenue, alerts, the audit
trail) are computed from it.

The customer revenue projector keeps a table instead: one current row per
customer, updated by each micro-batch for the customers it changed
(:mod:`kirana.streaming.revenue_table`).

Each consumer keeps only the fields it needs in state.  The audit writer
keeps just the position and source file of each kept copy; its sink writer
reads the payloads of a micro-batch's kept copies back from that batch's own
files, so payload text never enters the state store.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kirana.operators.events import sale_event_view
from kirana.operators.metrics import finish_revenue, revenue_aggregates
from kirana.streaming.order_table import update_orders
from kirana.streaming.revenue_table import update_revenue
from kirana.schemas import SALE_EVENT_LOG

HIGH_VALUE_THRESHOLD = 5000.0

# Fields each consumer keeps of an event's chosen copy.
REVENUE_FIELDS = ["customer_id", "total_amount", "quantity", "rating"]
PAYMENT_FIELDS = ["payment_method", "amount_exact"]
DAILY_FIELDS = ["event_time", "amount_exact"]
ALERT_FIELDS = ["order_id", "customer_id", "total_amount", "event_time_text"]
AUDIT_FIELDS = ["source_file"]


def read_log_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """The event log under ``folder`` as a stream of new files."""
    reader = spark.readStream.schema(SALE_EVENT_LOG)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def kept_events(log: DataFrame, fields: Sequence[str], since: object = None,
                highest: str | None = None) -> DataFrame:
    """Of each event id, the copy with the lowest (shard, offset), with ``fields``.

    With ``since``, only events whose payload time parses and is at or after
    it are considered.  ``highest`` names a field whose largest value over all
    copies is added under that name.  Works on batch and streaming DataFrames alike.
    """
    if "source_file" in fields:
        log = log.withColumn("source_file", F.col("_metadata.file_path"))
        view = sale_event_view(log, keep=("shard", "offset", "payload", "source_file"))
    else:
        view = sale_event_view(log)
    if since is not None:
        start = F.lit(since.isoformat() if hasattr(since, "isoformat") else str(since))
        view = view.where(F.col("event_time").isNotNull()
                          & (F.col("event_time") >= start.cast("timestamp_ntz")))
    # Events without an id are dropped after grouping, on an aggregate output:
    # a filter on the id itself would be pushed below the payload parse and
    # parse every payload twice.
    best = view.groupBy("event_id").agg(F.min(F.struct("shard", "offset", *fields)).alias("_k"),
                                        F.count("event_id").alias("_ids"),
                                        *([F.max(highest).alias("highest")] if highest else []))
    return best.where(F.col("_ids") > 0).select("event_id", "_k.*", *(["highest"] if highest else []))


def alert_events(log: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """The kept copies that alert, and those that withdraw an alert.

    A copy below the threshold is written only if another copy of its event
    reached it: that one may have alerted before the kept copy arrived.
    """
    kept = kept_events(log, ALERT_FIELDS, highest="total_amount")
    return kept.where(F.col("highest") >= F.lit(threshold)).drop("highest")


def _batch_writer(sink: str, fmt: str) -> Callable[[DataFrame, int], None]:
    # A micro-batch re-run after a failure writes the same rows again: its own
    # batch folder is replaced, which is what makes the sink idempotent.
    def write(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").format(fmt).save(f"{sink}/batch_id={batch_id}")
    return write


def _audit_writer(sink: str) -> Callable[[DataFrame, int], None]:
    # The payloads of a batch's kept copies are read back from the files the
    # batch itself read: a new or lower copy is always one the batch brought.
    # The batch is used twice (its file list, then the join), so it is kept
    # for the length of the call rather than run twice.
    def write(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        changed.persist()
        try:
            files = [r.source_file for r in changed.select("source_file").distinct().collect()]
            if files:
                source = (spark.read.schema(SALE_EVENT_LOG).parquet(*files)
                          .select(F.col("shard").alias("file_shard"), "offset", "payload",
                                  F.col("_metadata.file_path").alias("source_file"), F.lit(True).alias("found")))
                # files of a topic partitioned by shard hold one shard and no column for it
                same = (changed["source_file"] == source["source_file"]) & (changed["offset"] == source["offset"]) \
                    & (source["file_shard"].isNull() | (source["file_shard"] == changed["shard"]))
                payload = F.when(F.col("found"), F.col("payload")).otherwise(
                    F.raise_error(F.lit("a kept event is missing from the file it was read from")))
                lines = changed.join(source, same, "left").select(
                    "event_id", changed["shard"], changed["offset"], payload.alias("payload"))
            else:
                lines = changed.select("event_id", "shard", "offset",
                                       F.lit(None).cast("string").alias("payload"))
            lines.write.mode("overwrite").json(f"{sink}/batch_id={batch_id}")
        finally:
            changed.unpersist()
    return write


def _writer_for(kept: DataFrame, sink: str, fmt: str) -> Callable[[DataFrame, int], None]:
    if "source_file" in kept.columns:
        return _audit_writer(sink)
    if "placed" in kept.columns:
        return lambda events, batch_id: update_revenue(events, sink, batch_id)
    if "version" in kept.columns:
        return lambda versions, batch_id: update_orders(versions, sink, batch_id)
    return _batch_writer(sink, fmt)


def start_consumer(kept: DataFrame, sink: str, checkpoint: str, fmt: str = "parquet",
                   name: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Run a kept-copy stream in update mode into per-batch folders of ``sink``.

    A stream keeping ``source_file`` is an audit trail: its sink holds the
    payload of every kept copy as JSON Lines.  A stream of revenue events
    (:func:`kirana.streaming.revenue_table.revenue_events`) updates a table
    with one row per customer, one of order versions
    (:func:`kirana.streaming.order_table.order_versions`) a table of orders.
    """
    w = (kept.writeStream.outputMode("update").foreachBatch(_writer_for(kept, sink, fmt))
         .option("checkpointLocation", checkpoint))
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="0 seconds")
    return w.start()


def current_events(spark: SparkSession, sink: str, schema: str | None = None,
                   fmt: str = "parquet") -> DataFrame:
    """A consumer's current view: the latest written row of every event id."""
    reader = spark.read.format(fmt)
    if schema:
        reader = reader.schema(schema + ", batch_id long")
    written = reader.load(sink)
    values = [c for c in written.columns if c not in ("event_id", "batch_id")]
    latest = written.groupBy("event_id").agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select("event_id", "_v.*")


# ---------------------------------------------------------------- projections

def customer_revenue_of(events: DataFrame) -> DataFrame:
    """Customer metrics over kept events (one row per Customer_ID text)."""
    return finish_revenue(events.groupBy("customer_id").agg(*revenue_aggregates("customer_id")))


def payment_mix_of(events: DataFrame) -> DataFrame:
    """Events and revenue (unreadable amounts as 0) per payment method."""
    return events.groupBy(F.col("payment_method").alias("value")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.sum(F.coalesce(F.col("amount_exact"), F.lit(0).cast("decimal(38,10)"))).cast("double")
        .alias("revenue"))


def daily_revenue_of(events: DataFrame) -> DataFrame:
    """Events and revenue per event day; events without a readable time are left out."""
    dated = events.where(F.col("event_time").isNotNull())
    return dated.groupBy(F.to_date("event_time").alias("event_day")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        F.coalesce(F.sum("amount_exact").cast("double"), F.lit(0.0)).alias("revenue"))


def alerts_of(events: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    """Events whose amount is at least ``threshold`` (exactly 5000.00 alerts)."""
    high: Column = F.col("total_amount").isNotNull() & (F.col("total_amount") >= F.lit(threshold))
    return events.where(high).select("event_id", "order_id", "customer_id", "total_amount",
                                     F.col("event_time_text").alias("event_time"))


def audit_of(events: DataFrame) -> DataFrame:
    """Audit trail lines: id, position of the kept copy and its payload text."""
    return events.select("event_id", "shard", "offset", "payload")


# ------------------------------------------------------------- running

@dataclass
class RunStats:
    """What a consumer did: rows read, distinct events kept, batches and wall time."""
    rows_read: int = 0
    distinct_events: int = 0
    batches: int = 0
    seconds: float = 0.0
    progress: list = field(default_factory=list)


def _as_dict(p) -> dict:
    return p if isinstance(p, dict) else json.loads(p.json)


def stats_of(progress: list, elapsed: float) -> RunStats:
    progress = [_as_dict(p) for p in progress]
    rows = sum(int(p.get("numInputRows", 0)) for p in progress)
    kept = 0
    for p in progress:
        for op in p.get("stateOperators", []):
            kept = max(kept, int(op.get("numRowsTotal", 0)))
    return RunStats(rows_read=rows, distinct_events=kept,
                    batches=sum(1 for p in progress if int(p.get("numInputRows", 0)) > 0),
                    seconds=elapsed, progress=progress)


def await_backlog(query: StreamingQuery, started: float | None = None) -> RunStats:
    """Wait until an ``availableNow`` query has drained its backlog; collect its progress."""
    started = started or time.perf_counter()
    batches: dict[int, dict] = {}  # Spark keeps only the last progress reports, so they are gathered as it runs
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        batches.update({p["batchId"]: p for p in map(_as_dict, query.recentProgress)})
    return stats_of(list(batches.values()), time.perf_counter() - started)
