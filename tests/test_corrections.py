"""Repaired audit trail, net revenue, CSV exports and evenly cut tables on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kirana.operators import corrections, layout, timeseries
from kirana.schemas import AUDIT_TRAIL, CONSUMER_COMMITS, SALE_EVENT_LOG

NOON = dt.datetime(2024, 6, 1, 12)


def sale(event: str, order: str, amount, status: str = "Delivered", time: str = "2024-06-02T00:00:00") -> str:
    return (f'{{"event_id": "{event}", "Order_ID": "{order}", "Customer_ID": "C", "Total_Amount": {amount}, '
            f'"Order_Status": "{status}", "event_time": "{time}"}}')


def log_of(spark, *rows):
    return spark.createDataFrame([(shard, offset, "C", payload, NOON) for shard, offset, payload in rows], SALE_EVENT_LOG)


def test_a_repaired_trail_is_its_own_repair(spark):
    log = log_of(spark, (0, 0, sale("a", "A", 1)), (0, 1, sale("b", "B", '"2.5"')), (0, 2, sale("b", "B", 9)),
                 (1, 0, sale("c", "X", "NaN")), (1, 7, sale("late", "L", 4)), (2, 0, sale("other", "O", 5)))
    commits = spark.createDataFrame([("audit-writer", 0, 9, NOON), ("audit-writer", 1, 1, NOON), ("projector", 2, 9, NOON)], CONSUMER_COMMITS)
    trail = spark.createDataFrame([(4, NOON, "a", "A", "C", 1.0), (9, NOON, "a", "A", "C", 1.5), (6, NOON, "gone", "G", "C", 3.0)], AUDIT_TRAIL)
    repaired = corrections.repair_trail(log, commits, trail)
    rows = sorted(tuple(r) for r in repaired.select("line_no", "event_id", "total_amount", "restored").collect())
    assert rows == [(4, "a", 1.0, False), (6, "gone", 3.0, False), (10, "b", 2.5, True), (11, "c", None, True)]
    again = corrections.repair_trail(log, commits, repaired.select(AUDIT_TRAIL.names))
    assert sorted(tuple(r)[:1] for r in again.select("line_no").collect()) == [(4,), (6,), (10,), (11,)]
    assert not again.where("restored").count()
    fresh = corrections.repair_trail(log, commits, trail.limit(0))
    assert sorted(r.line_no for r in fresh.collect()) == [0, 1, 2]


def test_delivering_an_event_again_changes_only_logged_and_repeated(spark):
    rows = [(0, 0, sale("1", "A", 10)), (0, 1, sale("1", "A", 12)), (0, 2, sale("1", "A", 10)),
            (1, 0, sale("2", "B", 5, "Cancelled")), (1, 1, sale("3", "D", 7, "Returned")), (1, 2, sale("4", "E", "NaN", time="soon"))]
    june, unknown = dt.date(2024, 6, 1), None
    found = {r.order_month: tuple(r)[1:] for r in corrections.net_revenue_statement(log_of(spark, *rows)).collect()}
    assert found == {june: (44.0, 10.0, 10.0, 5.0, 7.0, 12.0), unknown: (0.0,) * 6}
    more = corrections.net_revenue_statement(log_of(spark, *rows, (3, 0, sale("1", "A", 12)))).where("order_month IS NOT NULL").first()
    assert tuple(more)[1:] == (56.0, 22.0, 10.0, 5.0, 7.0, 12.0)


def test_parts_stay_even_for_a_customer_with_most_orders(spark):
    df = spark.range(1000).select(F.when(F.col("id") < 700, "hot").when(F.col("id") < 720, None).otherwise(F.concat(F.lit("k"), "id")).alias("k"), "id")
    placed = layout.balanced_parts(df, "k", 7).cache()
    report = layout.part_report(placed, "k", 7).orderBy("part").collect()
    assert sum(r.rows for r in report) == 1000 and max(r.rows for r in report) - min(r.rows for r in report) <= 1
    assert (report[0].first_k, report[0].last_k, report[2].first_k, report[2].last_k) == (None, "hot", "hot", "hot")
    assert placed.select("k", "id").exceptAll(df).count() == 0
    few = layout.part_report(layout.balanced_parts(df.limit(2), "k", 4), "k", 4)
    assert sorted(r.rows for r in few.collect()) == [0, 0, 1, 1]
    none = layout.part_report(layout.balanced_parts(df.limit(0), "k", 2), "k", 2)
    assert [r.rows for r in none.collect()] == [0, 0]


def test_orders_count_in_the_home_of_their_day(spark):
    day = dt.date
    homes = spark.createDataFrame([("c", day(2024, 1, 10), "Pune", "MH"), ("c", day(2024, 3, 1), "Surat", "GJ"),
                                   ("c", day(2024, 3, 1), "Agra", "UP"), ("idle", day(2024, 1, 1), None, "KA")],
                                  "customer_id string, registration_date date, city string, state string")
    orders = spark.createDataFrame([("c", "2023-12-31", 1.0), ("c", "2024-02-29", 2.0), ("c", "2024-03-01", None), ("c", "2024-13-01", 8.0),
                                    ("new", "2024-03-01", 8.0), (None, "2024-03-01", 8.0)], "customer_id string, order_date string, total_amount double")
    found = sorted(tuple(r) for r in timeseries.customer_history(homes, orders).collect())
    assert found == [("c", day(2024, 1, 10), day(2024, 2, 29), "Pune", "MH", 2, 3.0), ("c", day(2024, 3, 1), None, "Agra", "UP", 1, 0.0),
                     ("idle", day(2024, 1, 1), None, None, "KA", 0, 0.0)]
