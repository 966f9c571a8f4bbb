"""Paths given as URIs, topics partitioned by shard, and event fields with unusual values. All events are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from kirana.operators import events as E
from kirana.operators import serde
from kirana.plans import events, streams
from kirana.sources.tables import require_tables


def log_of(spark, payloads):
    return spark.createDataFrame([(0, i, "k", p) for i, p in enumerate(payloads)],
                                 "shard int, offset long, key string, payload string")


def test_tables_given_as_file_uri(spark, sf0001):
    require_tables(spark, f"file:{sf0001}", ["order_records"])


def test_append_continues_offsets_and_the_audit_trail_is_complete(spark, sf0001, tmp_path):
    topic = f"file:{tmp_path}/sale_event_log.parquet"
    first, _ = events.publish_events(spark, sf0001, topic, "append")
    n = first.count()
    second, _ = events.publish_events(spark, sf0001, topic, "append")
    assert second.count() == 2 * n == second.select("shard", "offset").distinct().count()
    lines = streams.stream_audit_log(spark, f"file:{tmp_path}")
    assert lines.where("payload IS NOT NULL").count() == first.select("event_id").distinct().count()


def test_field_rules(spark):
    log = log_of(spark, ['{"event_id": "a", "Rating": null, "rating": 4}', '{"event_id": "b", "rating": "4"}',
                         '{"event_id": "c", "Quantity": 1e30}'])
    rows = {r.event_id: r for r in E.sale_event_view(log).collect()}
    assert (rows["a"].rating, rows["b"].rating, rows["c"].quantity) == (None, 4.0, None)


def test_large_integers_keep_their_value(spark):
    df = spark.createDataFrame([(9007199254740993, "9007199254740993", "3.9")], "a long, b string, c string")
    row = serde.conform(df, [("a", "int64"), ("b", "int64"), ("c", "int64")]).first()
    assert tuple(row) == (9007199254740993, 9007199254740993, 3)


def test_published_events_resolve_with_their_times(spark, sf0001):
    published = events.publish_events(spark, sf0001)[0].where(F.col("event_time").isNotNull()).count()
    orders, customers, products = events.read_tables(spark, sf0001, "order_records", "customer_master", "product_catalog")
    log = E.sale_events(orders, customers, products)
    assert E.resolve_event_fields(log).where(F.col("event_time").isNotNull()).count() == published > 0
