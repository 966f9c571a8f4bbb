"""Operators on the ten-sale fixture and its dirty variants, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_amount, parse_date
from kirana.operators import events, joins, metrics, quality, reconcile
from kirana.operators.serde import list_transactions
from tests.fixture import CUSTOMERS, SALES, customers_df, orders_df, products_df

def by_key(df, key="customer_id"):
    return {r[key]: r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def tables(spark):
    return orders_df(spark), customers_df(spark), products_df(spark)


def test_customer_revenue(tables):
    got = by_key(metrics.customer_revenue(tables[0]))
    assert got["CU1"] == dict(customer_id="CU1", txn_count=5, revenue_total=11000.0, revenue_mean=2200.0,
                              quantity_total=8, rating_mean=4.0)
    assert got["CU2"]["rating_mean"] is None and got["CU2"]["revenue_total"] == 9000.0
    assert (got["CU3"]["txn_count"], got["CU3"]["revenue_total"], got["CU3"]["revenue_mean"],
            got["CU3"]["quantity_total"], got["CU3"]["rating_mean"]) == (4, 1000.0, 250.0, 5, 3.0)


def test_filled_metrics_use_zero(tables):
    rows = metrics.customer_revenue_filled(tables[0]).collect()
    assert [r.customer_id for r in rows] == ["CU1", "CU2", "CU3"]
    assert rows[1].rating_mean == 0.0
    assert metrics.customer_revenue_filled(tables[0], "CU9").count() == 0


def test_result_does_not_depend_on_partitioning(spark, tables):
    base = sorted(metrics.customer_revenue(tables[0]).collect())
    for n in (1, 3, 7):
        shuffled = tables[0].repartition(n).orderBy(F.rand(n))
        assert sorted(metrics.customer_revenue(shuffled, partitions=n).collect()) == base


def test_sales_kpis_and_payment_mix(tables):
    k = metrics.sales_kpis(tables[0]).first()
    assert (k.revenue, k.orders, k.aov, k.customers) == (21000.0, 10, 2100.0, 3)
    mix = metrics.payment_mix(tables[0]).orderBy("rank").collect()
    assert [(r.payment_method, r.orders, round(r.revenue, 2)) for r in mix] == [
        ("Unknown", 1, 9000.0), ("UPI", 5, 6000.01), ("COD", 4, 5999.99)]
    assert mix[1].label == "UPI (Unified Payments Interface)"
    assert abs(sum(r.share_pct for r in mix) - 100.0) < 1e-9


def test_sales_kpis_fail_on_empty_input(tables):
    with pytest.raises(Exception, match="no input rows"):
        metrics.sales_kpis(tables[0].limit(0)).collect()


def test_top_customer_actions(tables):
    got = by_key(metrics.top_customers(tables[0], limit=None))
    assert got["CU1"]["action"].startswith("VIP")
    assert got["CU2"]["action"].startswith("Cross-sell")
    assert got["CU3"]["action"].startswith("Retention")
    assert [got[c]["rank"] for c in ("CU1", "CU2", "CU3")] == [1, 2, 3]
    assert metrics.top_customers(tables[0], limit=2).count() == 2


def test_monetization_summary(tables):
    rows = metrics.monetization_summary(tables[0]).collect()
    assert rows[0].payment_method == "Unknown" and rows[0].figure_value == 9000.0
    assert [r.figure_value for r in rows[1:]] == [3.0, 2100.0, None]


def test_key_skew(tables):
    s = quality.key_skew(tables[0], ["customer_id"]).first()
    assert (s.distinct_keys, s.min_rows, s.median_rows, s.max_rows, s.skew_ratio, s.largest_key) == \
        (3, 1, 4.0, 5, 5.0, "CU1")


def test_null_key_is_a_group_and_largest_key(spark):
    sales = [("A1", None, "P", "2024-06-01", 1, 1.0, "UPI", None)] * 3 + \
            [("A2", "K2", "P", "2024-06-01", 1, 1.0, "UPI", None)] * 2
    s = quality.key_skew(orders_df(spark, sales), ["customer_id"]).first()
    assert (s.distinct_keys, s.largest_key, s.median_rows) == (2, None, 2.5)


def test_shards_offsets_and_balance(tables):
    ev = events.assign_offsets(tables[0])
    shard0 = [r.order_id for r in ev.where("shard = 0").orderBy("offset").collect()]
    assert shard0 == ["O01", "O02", "O03", "O04", "O05", "O07", "O08", "O09", "O10"]
    assert ev.where("shard = 0").agg(F.min("offset"), F.max("offset")).first() == (0, 8)
    o6 = ev.where("order_id = 'O06'").first()
    assert (o6.shard, o6.offset) == (2, 0)
    bal = quality.shard_balance(ev).collect()
    assert [r.events for r in bal] == [9, 0, 1, 0] and bal[0].skew == 9.0


def test_offsets_continue_from_base(tables):
    ev = events.assign_offsets(tables[0], base={0: 100, 2: 7})
    assert ev.where("shard = 0").agg(F.min("offset"), F.max("offset")).first() == (100, 108)
    assert ev.where("order_id = 'O06'").first().offset == 7


def test_offsets_are_gap_free_with_repeats_and_many_partitions(spark):
    sales = [(f"O{i % 37:03d}", f"C{i % 5}", "P", f"2024-06-{1 + i % 9:02d}", 1, 1.0, "UPI", None)
             for i in range(400)]
    ev = events.assign_offsets(orders_df(spark, sales).repartition(13), None)
    for r in ev.groupBy("shard").agg(F.count("*").alias("n"), F.min("offset").alias("lo"),
                                     F.max("offset").alias("hi"),
                                     F.count_distinct("offset").alias("d")).collect():
        assert (r.lo, r.hi, r.d) == (0, r.n - 1, r.n)


def test_chronological_positions_share_ties(spark):
    sales = list(SALES) + [SALES[2]]
    sales[3] = ("O04", "CU1", "PR2", "not-a-date", 1, 200.0, "UPI", None)
    rows = events.chronological_order(orders_df(spark, sales)).collect()
    pos = {}
    for r in rows:
        pos.setdefault(r.order_id, set()).add(r.position)
    assert pos["O01"] == {0} and pos["O03"] == {2}
    assert pos["O05"] == {4}
    assert pos["O04"] == {10}


def test_replay_cutoff_and_partial_replay(spark, tables):
    log = events.sale_events(*tables).select("shard", "offset", "key", "payload")
    cut = events.replay_cutoff(log).first()
    assert (cut.timed_events, cut.cutoff) == (10, dt.datetime(2024, 6, 6))
    ids = {r.event_id for r in events.replay_from_time(log).collect()}
    o9, o10 = (r.event_id for r in events.order_event_ids(tables[0]).where(
        "order_id in ('O09', 'O10')").collect())
    assert ids == {o9, o10}


def test_entitlements_and_lookups(spark, tables):
    req = spark.createDataFrame(
        [(1, "BatchGetCustomers", ["CU3", "CU1", "CU3", "CU9"]), (2, "GetEntitlement", ["CU2", "CU9"]),
         (3, "GetCustomer", None), (4, "GetCustomer", [])],
        "request_id long, method string, customer_ids array<string>")
    got = joins.batch_customer_lookup(req, tables[1]).orderBy("request_id", "position").collect()
    assert [(r.customer_id, r.status) for r in got] == [
        ("CU3", "OK"), ("CU1", "OK"), ("CU3", "OK"), ("CU9", "NOT_FOUND")]
    assert got[3].customer_name == "" and got[0].city == "Kochi"
    ent = joins.customer_entitlements(req, tables[1]).orderBy("position").collect()
    assert [(r.tier, r.active) for r in ent] == [("Standard", True), ("", False)]
    with pytest.raises(Exception, match="unknown customer id"):
        joins.batch_customer_lookup(req, tables[1], strict=True).collect()
    one = joins.customer_lookup(tables[1], "CU9").first()
    assert (one.status, one.city) == ("NOT_FOUND", "")


def test_orphan_sale(spark, tables):
    orders = orders_df(spark, list(SALES) + [("O11", "CU9", "PR1", "2024-06-07", 1, 10.0, "UPI", None)])
    fk = {r.relationship.split(".")[1].split(" ")[0]: r for r in
          joins.foreign_key_orphans(orders, tables[1], tables[2]).collect()}
    assert fk["customer_id"].orphan_rows == 1 and not fk["customer_id"].passed
    audit = {r.step: r for r in joins.join_audit(orders, tables[1], tables[2]).collect()}
    assert not audit["customers"].passed and audit["customers"].orphans == 1
    assert joins.enrich_orders(orders, tables[1], tables[2]).count() == 11


def test_repeated_customer_key(spark, tables):
    customers = customers_df(spark, [("CU1", "Mumbai", "Maharashtra", "Gold")] + CUSTOMERS)
    pk = quality.primary_key_check({"c": customers}, {"c": "customer_id"}).first()
    assert not pk.unique and pk.repeated_keys == 1
    audit = {r.step: r for r in joins.join_audit(tables[0], customers, tables[2]).collect()}
    assert audit["customers"].rows_after == 15 and not audit["customers"].passed
    assert audit["customers"].max_multiplicity == 2
    assert joins.enrich_orders(tables[0], customers, tables[2]).count() == 10
    rel = {r.relationship: r for r in joins.relationship_checks(tables[0], customers, tables[2]).collect()}
    assert rel["customer"].joined_rows == 15 and rel["customer"].duplicate_dimension_keys == 1


def test_repeated_row_is_a_duplicate(spark):
    prof = quality.table_profile({"o": orders_df(spark, list(SALES) + [SALES[2]])}).first()
    assert (prof.rows, prof.duplicate_rows) == (11, 1)


def test_bad_date(spark):
    sales = list(SALES)
    sales[2] = ("O03", "CU1", "PR1", "not-a-date", 1, 100.01, "UPI", 3.0)
    orders = orders_df(spark, sales)
    with pytest.raises(Exception, match="unparseable date"):
        orders.select(parse_date(F.col("order_date"), strict=True)).collect()
    assert quality.date_range(orders).first().unparseable == 1
    last = events.chronological_order(orders).orderBy(F.desc("position")).first()
    assert last.order_id == "O03"


@pytest.mark.parametrize("text,zero,null", [("₹1,234.50", 1234.5, 1234.5), ("abc", 0.0, None),
                                            ("", 0.0, None), (" 12 ", 12.0, 12.0), (None, 0.0, None)])
def test_parse_amount(spark, text, zero, null):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(parse_amount(F.col("t")).alias("a"), parse_amount(F.col("t"), None).alias("b")).first()
    assert (r.a, r.b) == (zero, null)


@pytest.mark.parametrize("text,expected", [
    ("2024-06-01", dt.date(2024, 6, 1)), (" 2024-06-01 ", dt.date(2024, 6, 1)), ("01-06-2024", None),
    ("2024-02-30", None), ("2024-6-1", None), ("", None), ("N/A", None), (None, None)])
def test_parse_date(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_date(F.col("t")).alias("d")).first().d == expected


def test_nan_rating_is_skipped(spark):
    sales = list(SALES)
    sales[1] = ("O02", "CU1", "PR2", "2024-06-01", 2, 4999.99, "COD", float("nan"))
    assert by_key(metrics.customer_revenue(orders_df(spark, sales)))["CU1"]["rating_mean"] == 4.0


def test_listing_limits(tables):
    assert list_transactions(tables[0], 0).count() == 10
    assert list_transactions(tables[0], -1).count() == 0
    assert [r.order_id for r in list_transactions(tables[0], 2, "CU3").collect()] == ["O07", "O08"]


def test_delivery_audit_sees_loss_and_duplicate(spark, tables):
    log = events.sale_events(*tables).select("shard", "offset", "key", "payload")
    ids = {r.order_id: r.event_id for r in events.order_event_ids(tables[0]).collect()}
    entries = [ids[o] for o in ids if o != "O01"] + [ids["O02"]]
    audit = spark.createDataFrame([(e,) for e in entries], "event_id string")
    r = events.delivery_audit(log, audit).first()
    assert (r.events, r.entries_written, r.missing_events, r.extra_entries, r.redelivered) == (10, 10, 1, 1, 0)


def _metrics(spark, rows):
    return spark.createDataFrame(rows, "customer_id string, txn_count long, revenue_total double, "
                                       "revenue_mean double, quantity_total long, rating_mean double")


BASE = [("CU1", 5, 11000.0, 2200.0, 8, 4.0), ("CU2", 1, 9000.0, 9000.0, 1, None),
        ("CU3", 4, 1000.0, 250.0, 5, 3.0)]


@pytest.mark.parametrize("change,passes", [
    (lambda r: r, True),
    (lambda r: ("CU9",) + r[1:] if r[0] == "CU3" else r, False),
    (lambda r: r[:5] + (None,) if r[0] == "CU1" else r, False),
    (lambda r: r[:4] + (9,) + r[5:] if r[0] == "CU1" else r, False),
    (lambda r: (r[0], r[1], r[2] + 1e-7) + r[3:] if r[0] == "CU1" else r, True),
    (lambda r: (r[0], r[1], r[2] + 1e-3) + r[3:] if r[0] == "CU1" else r, False),
])
def test_reconciliation_catches_changes(spark, change, passes):
    base, other = _metrics(spark, BASE), _metrics(spark, [change(r) for r in BASE])
    assert (reconcile.reconcile_batch_stream(base, other).first().result == "PASS") == passes
    assert all(r.passed for r in reconcile.metric_validation(other, base).collect()) == passes


def test_keys_normalise_trailing_zero(spark):
    left = _metrics(spark, [("42.0",) + BASE[0][1:]])
    right = _metrics(spark, [("42",) + BASE[0][1:]])
    assert reconcile.reconcile_batch_stream(left, right).first().result == "PASS"
    diff = reconcile.key_set_diff(left, right, "customer_id", "customer_id").collect()
    assert {r.presence for r in diff} == {"left_only", "right_only"}


def test_listing_streams_the_same_rows(tables):
    from kirana.operators.serde import iter_transactions
    listed = [tuple(r) for r in list_transactions(tables[0], 4).collect()]
    assert [tuple(r) for r in iter_transactions(tables[0], 4)] == listed


def test_row_count_minimum_mode(spark, tables):
    exact = quality.row_count_check(spark, {"o": tables[0]}, expected={"o": 10}).first()
    assert (exact.status, exact.overall) == ("PASS", "PASS")
    low = quality.row_count_check(spark, {"o": tables[0], "c": tables[1]}, minimum=5).collect()
    assert {r.table_name: r.status for r in low} == {"o": "PASS", "c": "CHECK"}
    assert {r.overall for r in low} == {"CHECK"}


def test_customer_batch_payloads_equal_python_encodings(spark, tables):
    import json as _json
    from kirana.functions import proto3
    from kirana.operators import serde
    from kirana.schemas import CUSTOMER_BATCH_MESSAGE
    req = spark.createDataFrame(
        [(1, "BatchGetCustomers", ["CU3", "CU1", "CU3", "CU9"]), (2, "BatchGetCustomers", ["CU9"]),
         (3, "GetCustomer", ["CU1"]), (4, "BatchGetCustomers", None)],
        "request_id long, method string, customer_ids array<string>")
    got = {r.request_id: r for r in serde.customer_batch_payloads(req, tables[1]).collect()}
    assert set(got) == {1, 2}
    assert (got[1].customers, got[1].unknown_ids, got[2].customers, got[2].unknown_ids) == (3, 1, 0, 1)
    cust = {r.customer_id: r.asDict() for r in tables[1].collect()}
    msg = {"customers": [{k: (cust[c][k] or "") for k, _ in CUSTOMER_BATCH_MESSAGE[0][1][1]}
                         for c in ["CU3", "CU1", "CU3"]]}
    assert got[1].json_bytes == len(_json.dumps(msg, separators=(",", ":"), ensure_ascii=False).encode())
    assert got[1].protobuf_bytes == len(proto3.encode(msg, CUSTOMER_BATCH_MESSAGE))
    assert (got[2].json_bytes, got[2].protobuf_bytes) == (len('{"customers":[]}'), 0)


def test_star_schema_checks(spark, tables):
    rows = {r.check: (r.passed, r.measured) for r in quality.star_schema_checks(*tables, min_rows=10).collect()}
    assert len(rows) == 8 and all(passed for passed, _ in rows.values()) and rows["orders"] == (True, 10)
    orphan = orders_df(spark, list(SALES) + [("O11", "CU9", "PR1", "2024-06-07", 1, 10.0, "UPI", None)])
    rows = {r.check: (r.passed, r.measured) for r in quality.star_schema_checks(orphan, tables[1], tables[2]).collect()}
    assert rows["orders without customer"] == (False, 1) and rows["orders without product"] == (True, 0)
    assert rows["orders"] == (False, 11)
