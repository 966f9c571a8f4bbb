"""Stream consumers against the same computation done in batch, across files, duplicates and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from kirana.operators import events
from kirana.schemas import SALE_EVENT_LOG
from kirana.streaming import consumers as C
from kirana.streaming.recovery import resume_customer_revenue
from tests.fixture import customers_df, orders_df, products_df


@pytest.fixture(scope="module")
def log(spark):
    ev = events.sale_events(orders_df(spark), customers_df(spark), products_df(spark))
    return ev.select("shard", "offset", "key", "payload", F.current_timestamp().cast("timestamp_ntz")
                     .alias("appended_at"))


def write_files(df, folder, parts):
    """Write each DataFrame of ``parts`` as its own file, in the given order."""
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(folder)
    return folder


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lowest_copy_wins_whatever_the_arrival_order(spark, log, tmp_path):
    # a corrected copy of every event, appended later (higher offsets), arrives first
    corrected = log.select("shard", (F.col("offset") + 100).alias("offset"), "key",
                           F.regexp_replace("payload", r'"Total_Amount":([0-9.]+)', '"Total_Amount":1.0')
                           .alias("payload"), "appended_at")
    folder = write_files(log, str(tmp_path / "log"), [corrected, log])
    stream = C.read_log_stream(spark, folder, max_files_per_trigger=1)
    q = C.start_consumer(C.kept_events(stream, C.REVENUE_FIELDS), str(tmp_path / "sink"),
                         str(tmp_path / "ck"))
    stats = C.await_backlog(q)
    assert stats.batches == 2
    got = C.customer_revenue_of(C.current_events(spark, str(tmp_path / "sink")))
    batch = spark.read.schema(SALE_EVENT_LOG).parquet(folder)
    expected = C.customer_revenue_of(C.kept_events(batch, C.REVENUE_FIELDS))
    assert sorted_rows(got) == sorted_rows(expected)
    assert {r.customer_id: r.revenue_total for r in got.collect()}["CU2"] == 9000.0


def test_publishing_twice_with_a_restart_counts_each_event_once(spark, log, tmp_path):
    folder = str(tmp_path / "log")
    write_files(log, folder, [log])
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    first = C.await_backlog(C.start_consumer(
        C.kept_events(C.read_log_stream(spark, folder), C.REVENUE_FIELDS), sink, ck))
    again = log.select("shard", (F.col("offset") + 10).alias("offset"), "key", "payload", "appended_at")
    write_files(again, folder, [again])
    second = C.await_backlog(C.start_consumer(
        C.kept_events(C.read_log_stream(spark, folder), C.REVENUE_FIELDS), sink, ck))
    assert (first.rows_read, second.rows_read) == (10, 10)
    assert second.distinct_events == 10
    got = {r.customer_id: r for r in C.customer_revenue_of(C.current_events(spark, sink)).collect()}
    assert (got["CU1"].txn_count, got["CU1"].revenue_total, got["CU1"].rating_mean) == (5, 11000.0, 4.0)


def test_stop_and_resume_loses_and_repeats_nothing(spark, log, tmp_path):
    folder = str(tmp_path / "log")
    parts = [log.where(F.col("offset") % 4 == i) for i in range(4)]
    write_files(log, folder, parts)
    view, report = resume_customer_revenue(spark, folder, str(tmp_path / "sink"), str(tmp_path / "ck"),
                                           stop_after_batches=1)
    assert report.rows_before_stop >= 1
    assert report.rows_before_stop + report.rows_after_restart >= 10
    batch = spark.read.schema(SALE_EVENT_LOG).parquet(folder)
    assert sorted_rows(view) == sorted_rows(C.customer_revenue_of(C.kept_events(batch, C.REVENUE_FIELDS)))


def test_audit_trail_and_alerts(spark, log, tmp_path):
    folder = write_files(log, str(tmp_path / "log"), [log, log])
    audit = C.start_consumer(C.kept_events(C.read_log_stream(spark, folder), C.AUDIT_FIELDS),
                             str(tmp_path / "audit"), str(tmp_path / "ck-audit"))
    alerts = C.start_consumer(C.kept_events(C.read_log_stream(spark, folder), C.ALERT_FIELDS),
                              str(tmp_path / "alerts"), str(tmp_path / "ck-alerts"))
    C.await_backlog(audit)
    C.await_backlog(alerts)
    trail = C.audit_of(C.current_events(spark, str(tmp_path / "audit"),
                                        "event_id string, shard int, offset long, payload string", "json"))
    rows = trail.collect()
    assert len(rows) == 10 and len({r.event_id for r in rows}) == 10
    assert all(r.payload and r.event_id in r.payload for r in rows)
    got = sorted(r.order_id for r in C.alerts_of(C.current_events(spark, str(tmp_path / "alerts"))).collect())
    assert got == ["O01", "O06"]
    assert os.listdir(str(tmp_path / "audit"))


def test_alert_sink_holds_alerts_and_their_withdrawals(spark, log, tmp_path):
    # the later copy of one small sale is high and arrives first; its first copy withdraws the alert
    small = log.where(F.col("payload").contains('"O02"'))
    raised = small.select("shard", (F.col("offset") + 100).alias("offset"), "key",
                          F.regexp_replace("payload", r'"Total_Amount":([0-9.]+)', '"Total_Amount":7000.0')
                          .alias("payload"), "appended_at")
    folder = write_files(log, str(tmp_path / "log"), [raised, log])
    sink = str(tmp_path / "sink")
    C.await_backlog(C.start_consumer(C.alert_events(C.read_log_stream(spark, folder, max_files_per_trigger=1)),
                                     sink, str(tmp_path / "ck")))
    written = sorted((r.order_id, r.total_amount >= 5000) for r in spark.read.parquet(sink).collect())
    assert written == [("O01", True), ("O02", False), ("O02", True), ("O06", True)]
    assert sorted(r.order_id for r in C.alerts_of(C.current_events(spark, sink)).collect()) == ["O01", "O06"]


def test_fan_out_reports_each_consumer_once(spark, log, tmp_path):
    from kirana.plans import streams
    tables = tmp_path / "tables"
    log.unionByName(log.select("shard", (F.col("offset") + 50).alias("offset"), "key", "payload", "appended_at")) \
        .coalesce(1).write.parquet(str(tables / "sale_event_log.parquet"))
    rows = {r.consumer_group: r for r in streams.stream_fan_out(spark, str(tables)).collect()}
    assert set(rows) == {"customer-revenue-projector", "audit-writer", "high-value-alerter"}
    for r in rows.values():
        assert (r.processed, r.duplicates_skipped, r.final_lag) == (10, 10, 0)
