"""Streaming jobs over the sale-event log and the reconciliations that use them.

Each job runs its consumer with ``availableNow`` until the backlog is empty,
with a new checkpoint and sink below the session's shared folder, and
returns the consumer's current output read back as a batch DataFrame.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.payload import payload_fields
from kirana.operators import metrics, reconcile
from kirana.session import run_dir
from kirana.sources.files import write_json
from kirana.sources.paths import is_folder
from kirana.sources.tables import read_tables, require_tables, table_path
from kirana.streaming import consumers as C
from kirana.streaming.order_table import current_orders, order_versions
from kirana.streaming.revenue_table import current_revenue, revenue_events

LOG_FILE = "sale_event_log.parquet"


#: Files of the log that one micro-batch reads, so that a long backlog is worked off in steps.
FILES_PER_BATCH = 1000


def _log_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log table as a stream: its folder when it is one, else its file within the table folder."""
    require_tables(spark, tables_dir, ["sale_event_log"])
    path = table_path(tables_dir, "sale_event_log")
    if is_folder(spark, path):
        return C.read_log_stream(spark, path, max_files_per_trigger=FILES_PER_BATCH)
    return C.read_log_stream(spark, tables_dir, file_glob=LOG_FILE)


def run_consumer(spark: SparkSession, kept: DataFrame, name: str, fmt: str = "parquet") -> tuple[str, C.RunStats]:
    """Run a stream of kept copies to the end of its backlog in a new folder; return its sink and stats."""
    base = run_dir(spark, name)
    started = time.perf_counter()
    q = C.start_consumer(kept, f"{base}/sink", f"{base}/checkpoint", fmt)
    return f"{base}/sink", C.await_backlog(q, started)


def run_customer_revenue(spark: SparkSession, log: DataFrame, since: object = None,
                         name: str = "customer-revenue-projector") -> tuple[DataFrame, C.RunStats]:
    """Run the customer revenue projector and return its current per-customer view."""
    sink, stats = run_consumer(spark, revenue_events(log, since), name)
    return current_revenue(spark, sink), stats


def stream_customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-customer metrics kept up to date from the event stream, each event once."""
    return run_customer_revenue(spark, _log_stream(spark, tables_dir))[0]


def stream_replay(spark: SparkSession, tables_dir: str, since: object = None) -> DataFrame:
    """A new consumer rebuilds the customer projection from the start, or from ``since``."""
    return run_customer_revenue(spark, _log_stream(spark, tables_dir), since, "replay")[0]


def stream_current_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order's current state: corrections replace earlier versions, repeated deliveries change nothing."""
    sink, _ = run_consumer(spark, order_versions(_log_stream(spark, tables_dir)), "current-orders")
    return current_orders(spark, sink)


def stream_payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue per payment method kept up to date from the stream."""
    sink, _ = run_consumer(spark, C.kept_events(_log_stream(spark, tables_dir), C.PAYMENT_FIELDS), "payment-mix")
    return C.payment_mix_of(C.current_events(spark, sink))


def stream_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and revenue per event day kept up to date, late events included."""
    sink, _ = run_consumer(spark, C.kept_events(_log_stream(spark, tables_dir), C.DAILY_FIELDS), "daily-revenue")
    return C.daily_revenue_of(C.current_events(spark, sink))


AUDIT_SCHEMA = "event_id string, shard int, offset long, payload string"


def stream_audit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct event's payload appended to a JSON Lines audit trail."""
    sink, _ = run_consumer(spark, C.kept_events(_log_stream(spark, tables_dir), C.AUDIT_FIELDS), "audit-writer",
                           fmt="json")
    return C.audit_of(C.current_events(spark, sink, AUDIT_SCHEMA, "json"))


def stream_high_value_alerts(spark: SparkSession, tables_dir: str,
                             threshold: float = C.HIGH_VALUE_THRESHOLD) -> DataFrame:
    """An alert for every distinct event whose amount is at least the threshold."""
    sink, _ = run_consumer(spark, C.alert_events(_log_stream(spark, tables_dir), threshold), "high-value-alerter")
    return C.alerts_of(C.current_events(spark, sink), threshold)


FAN_OUT = {
    "customer-revenue-projector": (revenue_events, "parquet"),
    "audit-writer": (lambda log: C.kept_events(log, C.AUDIT_FIELDS), "json"),
    "high-value-alerter": (C.alert_events, "parquet"),
}


def stream_fan_out(spark: SparkSession, tables_dir: str,
                   consumers: dict[str, tuple[Callable[[DataFrame], DataFrame], str]] | None = None) -> DataFrame:
    """The projector, audit writer and alerter on one topic, each with its own position.

    The consumers run concurrently, each with its own checkpoint and sink;
    the report gives each one's distinct events, duplicates skipped, final
    lag and throughput.  ``consumers`` maps a group name to what
    it keeps of the log stream and its sink format (default ``FAN_OUT``); adding a consumer
    adds a row and changes no other.
    """
    # events without an id are read, but are neither processed events nor copies of one
    log_rows, named = payload_fields(read_tables(spark, tables_dir, "sale_event_log")[0], ["event_id"]).agg(
        F.count(F.lit(1)), F.count("event_id")).first()
    base = run_dir(spark, "fan-out")
    started = time.perf_counter()
    running = {}
    for group, (keep, fmt) in (consumers or FAN_OUT).items():
        kept = keep(_log_stream(spark, tables_dir))
        running[group] = C.start_consumer(kept, f"{base}/{group}/sink", f"{base}/{group}/checkpoint",
                                          fmt, name=f"fan-out-{group}")
    rows = []
    for group, q in running.items():
        st = C.await_backlog(q, started)
        processed = st.distinct_events - (named < log_rows)
        rows.append((group, processed, named - processed,
                     max(log_rows - st.rows_read, 0),
                     float(st.rows_read / st.seconds) if st.seconds > 0 else 0.0))
    return spark.createDataFrame(
        rows, "consumer_group string, processed long, duplicates_skipped long, final_lag long, "
              "events_per_second double")


def reconcile_batch_stream(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                           fail_on_mismatch: bool = False) -> DataFrame:
    """Batch metrics over the orders against the streamed projection over the log.

    Writes the reconciliation report; with ``fail_on_mismatch`` a FAIL
    raises after writing.
    """
    orders = read_tables(spark, tables_dir, "order_records")[0]
    stream, _ = run_customer_revenue(spark, _log_stream(spark, tables_dir))
    report = reconcile.reconcile_batch_stream(metrics.customer_revenue(orders), stream)
    out = output_dir or run_dir(spark, "reconcile-batch-stream")
    write_json(report, f"{out}/report")
    written = spark.read.schema(report.schema).json(f"{out}/report")
    if fail_on_mismatch and written.where(F.col("result") != "PASS").limit(1).count():
        raise AssertionError(f"batch and stream disagree: {written.first().asDict()}")
    return written


def three_way_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch, stream and database-style customer revenue compared pairwise."""
    orders = read_tables(spark, tables_dir, "order_records")[0]
    stream, _ = run_customer_revenue(spark, _log_stream(spark, tables_dir))
    return reconcile.reconcile_three_way({
        "batch": metrics.customer_revenue(orders),
        "stream": stream,
        "sql": metrics.customer_revenue_filled(orders),
    })
