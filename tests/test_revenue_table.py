"""The streamed revenue table against a batch computation: duplicates, late lower copies, restarts and many batches."""

from __future__ import annotations

import json
import random

from pyspark.sql import functions as F

from kirana.schemas import SALE_EVENT_LOG
from kirana.streaming import consumers as C
from kirana.streaming import keyed_table, revenue_table
from kirana.streaming.revenue_table import current_revenue, revenue_events


def made_up_log(seed: int, events: int) -> list[tuple]:
    """Events with one to four copies; copies differ in customer and figures, so it matters which one counts."""
    rng, rows = random.Random(seed), []
    offsets = iter(rng.sample(range(100_000), 4 * events))
    for i in range(events):
        for _ in range(rng.choice([1, 1, 2, 4])):
            body = {"event_id": f"e{i}" if i else None, "Customer_ID": rng.choice(["a", "b", "c", None, f"only{i}"]),
                    "Total_Amount": rng.choice([None, "7.25", 0.1, 12]), "Quantity": rng.choice([None, 2]), "Rating": rng.choice([None, 4.5])}
            rows.append((rng.randrange(4), next(offsets), "k", json.dumps(body)))
    rng.shuffle(rows)
    return rows


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def run(spark, folder, sink, checkpoint):
    stream = C.read_log_stream(spark, folder, max_files_per_trigger=1)
    return C.await_backlog(C.start_consumer(revenue_events(stream), sink, checkpoint))


def test_one_current_row_per_customer_after_every_restart(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "BATCHES_PER_WHOLE", 2)
    folder, sink, checkpoint = (str(tmp_path / name) for name in ("log", "sink", "checkpoint"))
    rows = made_up_log(1, 40)
    for part in range(6):
        log = spark.createDataFrame(rows[part::6], "shard int, offset long, key string, payload string").withColumn(
            "appended_at", F.lit(None).cast("timestamp_ntz"))
        log.coalesce(1).write.mode("append").parquet(folder)
        if part % 2:  # two files, so two batches, and a restart each time
            assert run(spark, folder, sink, checkpoint).batches == 2
            batch = spark.read.schema(SALE_EVENT_LOG).parquet(folder)
            expected = C.customer_revenue_of(C.kept_events(batch, C.REVENUE_FIELDS))
            found = current_revenue(spark, sink)
            assert found.columns == expected.columns and rows_of(found) == rows_of(expected)
    assert len(list((tmp_path / "sink" / "customers").glob("whole_at=*"))) == 3  # the table was written whole at batches 0, 2 and 4


def test_a_batch_run_again_and_a_clock_set_back_change_nothing(spark, tmp_path):
    sink = str(tmp_path / "sink")

    def batch(*rows):
        df = spark.createDataFrame(rows, "event_id string, customer_id string, total_amount double, quantity long, rating double, "
                                         "first int, placed int, seen int")
        return df.withColumns({c: F.timestamp_seconds(c) for c in ("first", "placed", "seen")})

    first = batch(("x", "a", 5.0, 1, None, 100, 100, 100), ("y", None, None, None, 3.0, 100, 100, 100))
    lower = batch(("x", "b", 6.0, 1, None, 100, 200, 200), ("y", None, None, None, 3.0, 100, 100, 200))
    early = batch(("x", "b", 6.0, 1, None, 50, 200, 50), ("z", "b", 1.0, 1, None, 50, 50, 50))
    for events, batch_id in ((first, 0), (lower, 1), (lower, 1), (early, 2), (early, 2)):
        revenue_table.update_revenue(events, sink, batch_id)
    assert rows_of(current_revenue(spark, sink)) == [("b", 2, 7.0, 3.5, 2, None), (None, 1, None, None, None, 3.0)]
