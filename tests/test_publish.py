"""Publishing orders to a topic folder: routing, offsets, append and replace."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kirana.plans.events import backfill_missing_events, publish_events
from tests.fixture import customers_df, orders_df, products_df


@pytest.fixture(scope="module")
def tables_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    orders_df(spark).write.parquet(str(folder / "order_records.parquet"))
    customers_df(spark).write.parquet(str(folder / "customer_master.parquet"))
    products_df(spark).write.parquet(str(folder / "product_catalog.parquet"))
    return str(folder)


def test_publish_then_append(spark, tables_dir, tmp_path):
    topic = str(tmp_path / "topic")
    first, summary = publish_events(spark, tables_dir, topic, mode="replace")
    assert first.count() == 10
    s = {r.shard: r for r in summary.collect()}
    assert (s[0].events, s[2].events, s[0].total_events, s[0].skew) == (9, 1, 10, 9.0)
    assert s[0].bytes_written > 0
    again, _ = publish_events(spark, tables_dir, topic, mode="append")
    written = spark.read.json(f"{topic}.summaries")  # one row per shard and run
    assert sorted({r.total_events for r in written.collect()}) == [10, 20] and written.count() == 8
    rows = again.collect()
    assert len(rows) == 20
    per_shard = {}
    for r in rows:
        per_shard.setdefault(r.shard, []).append(r.offset)
    assert sorted(per_shard[0]) == list(range(18)) and sorted(per_shard[2]) == [0, 1]
    assert again.select("event_id").distinct().count() == 10
    payload = spark.read.parquet(topic).where(F.col("offset") == 0).where("shard = 2").first().payload
    assert '"Payment_Method":"Unknown"' in payload and '"event_type":"sale.recorded"' in payload


def test_replace_never_deletes_existing_data(spark, tables_dir, tmp_path):
    topic = str(tmp_path / "topic")
    publish_events(spark, tables_dir, topic, mode="replace")
    with pytest.raises(Exception, match="already exists"):
        publish_events(spark, tables_dir, topic, mode="replace")
    assert spark.read.parquet(topic).count() == 10


def test_missing_events_are_published_once(spark, tables_dir, tmp_path):
    from kirana.schemas import SALE_EVENT_LOG
    complete, _ = publish_events(spark, tables_dir, str(tmp_path / "all"), mode="replace")
    log = spark.read.schema(SALE_EVENT_LOG).parquet(str(tmp_path / "all"))
    # a log without two of the orders
    orders = tmp_path / "tables"
    orders.mkdir()
    for name in ("order_records", "customer_master", "product_catalog"):
        (orders / f"{name}.parquet").symlink_to(f"{tables_dir}/{name}.parquet")
    log.where(~F.col("payload").rlike('"O0[36]"')).select(SALE_EVENT_LOG.names).write.parquet(str(orders / "sale_event_log.parquet"))
    topic = str(tmp_path / "topic")
    added = backfill_missing_events(spark, str(orders), topic).collect()
    assert sorted(r.order_id for r in added) == ["O03", "O06"]
    left = spark.read.parquet(str(orders / "sale_event_log.parquet"))
    for shard in {r.shard for r in added}:
        end = left.where(F.col("shard") == shard).agg(F.max("offset")).first()[0]
        own = sorted(r.offset for r in added if r.shard == shard)
        assert own == list(range(end + 1, end + 1 + len(own))) if end is not None else own == list(range(len(own)))
    assert backfill_missing_events(spark, str(orders), topic).count() == 0
    assert spark.read.parquet(topic).count() == 2
    assert complete.count() == 10
