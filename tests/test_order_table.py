"""The streamed table of current orders, for any order of arrival, repeated deliveries and restarts."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from kirana.streaming import consumers as C
from kirana.streaming.order_table import current_orders, order_versions


def made_up_log(seed: int) -> list[tuple]:
    """Orders with one to three versions, each delivered one to three times at any place."""
    rng, rows = random.Random(seed), []
    offsets = iter(rng.sample(range(10_000), 2000))
    for i in range(30):
        for version in range(rng.choice([1, 1, 2, 3])):
            body = {"Order_ID" if i % 3 else "order_id": f"o{i}" if i else None, "Order_Status": f"v{version}", "Quantity": "2.9", "Total_Amount": version}
            rows += [(rng.randrange(3), next(offsets), "k", json.dumps(body)) for _ in range(rng.choice([1, 2, 3]))]
    rng.shuffle(rows)
    return rows


def expected(rows) -> list[tuple]:
    places: dict[str, dict[str, tuple]] = {}
    for shard, offset, _, payload in rows:
        body = {k.lower(): v for k, v in json.loads(payload).items()}
        if body["order_id"]:
            own = places.setdefault(body["order_id"], {})
            own[payload] = min(own.get(payload, (9, 0)), (shard, offset))
    out = []
    for order, own in places.items():
        payload, place = max(own.items(), key=lambda x: x[1])
        body = json.loads(payload)
        out.append((order, None, body["Order_Status"], None, float(body["Total_Amount"]), 2, len(own), *place))
    return sorted(out)


def test_current_orders_do_not_depend_on_batches_or_restarts(spark, tmp_path):
    rows, folder, sink = made_up_log(2), str(tmp_path / "log"), str(tmp_path / "sink")
    for part in range(2):
        log = spark.createDataFrame(rows[part::2], "shard int, offset long, key string, payload string").withColumn(
            "appended_at", F.lit(None).cast("timestamp_ntz"))
        log.coalesce(1).write.mode("append").parquet(folder)
        C.await_backlog(C.start_consumer(order_versions(C.read_log_stream(spark, folder)), sink, str(tmp_path / "checkpoint")))
        read = [r for p in range(part + 1) for r in rows[p::2]]
        assert sorted(tuple(r) for r in current_orders(spark, sink).collect()) == expected(read)
