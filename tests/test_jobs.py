"""Writing jobs over a folder of fixture tables: what they write and when they fail."""

from __future__ import annotations

import glob
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kirana.operators import events
from kirana.plans import batch
from tests.fixture import CUSTOMERS, SALES, customers_df, log_df, orders_df, products_df


def _write_tables(spark, folder, sales=SALES, customers=CUSTOMERS):
    orders_df(spark, sales).write.parquet(str(folder / "order_records.parquet"))
    customers_df(spark, customers).write.parquet(str(folder / "customer_master.parquet"))
    products_df(spark).write.parquet(str(folder / "product_catalog.parquet"))
    return str(folder)


def test_working_dataset_written_when_checks_pass(spark, tmp_path):
    tables = _write_tables(spark, tmp_path / "clean")
    report = batch.build_working_dataset(spark, tables, str(tmp_path / "out"))
    assert all(r.passed for r in report.collect())
    ds = spark.read.parquet(str(tmp_path / "out/working_dataset"))
    assert ds.count() == 10
    assert {"city", "customer_master_city", "customer_master_state", "category"} <= set(ds.columns)


def test_working_dataset_refused_when_a_check_fails(spark, tmp_path):
    sales = list(SALES) + [("O11", "CU9", "PR1", "2024-06-07", 1, 10.0, "UPI", None)]
    tables = _write_tables(spark, tmp_path / "dirty", sales)
    with pytest.raises(AssertionError, match="working dataset checks failed"):
        batch.build_working_dataset(spark, tables, str(tmp_path / "out"))
    assert glob.glob(str(tmp_path / "out/report/*.json"))
    assert not glob.glob(str(tmp_path / "out/working_dataset"))
    rel = {r.relationship: r for r in batch.working_dataset_checks(spark, tables).collect()}
    assert rel["customer"].orphan_rows == 1 and not rel["customer"].passed


def test_flagship_writes_result_and_validation(spark, tmp_path):
    sales = list(SALES) + [("O11", "CU9", "PR1", "2024-06-07", 1, 10.0, "UPI", None)]
    tables = _write_tables(spark, tmp_path / "t", sales)
    result = batch.parallel_customer_revenue(spark, tables, str(tmp_path / "out"))
    assert sorted(r.customer_id for r in result.collect()) == ["CU1", "CU2", "CU3"]
    checks = [json.loads(ln) for f in glob.glob(str(tmp_path / "out/validation/*.json")) for ln in open(f)]
    assert {c["metric"] for c in checks} == {"txn_count", "revenue_total", "revenue_mean",
                                              "quantity_total", "rating_mean"}
    assert all(c["passed"] for c in checks)


def test_event_fields_by_alias_and_case(spark):
    # made-up payloads in three producer styles
    rows = [(0, 0, "k", '{"Customer_ID": "C1", "Order_ID": "O1", "Order_Date": "2024-06-01T00:00:00", '
                        '"Total_Amount": 10.5, "Quantity": 2.9, "Rating": NaN, "Payment_Method": "UPI"}'),
            (0, 1, "k", '{"customer_id": "C2", "order_id": "O2", "order_date": "bad", '
                        '"sales": "7.25", "quantity": "1.0", "rating": 4, "payment method": "COD"}'),
            (1, 0, "k", '{"CUSTOMER_ID": "C3", "ORDER_ID": "O3", "Order_Date": "2024-06-02T00:00:00", '
                        '"Amount": "abc", "PaymentMode": "Card"}')]
    got = {r.order_id: r for r in events.resolve_event_fields(log_df(spark, rows)).collect()}
    assert (got["O1"].total_amount, got["O1"].quantity, got["O1"].rating, got["O1"].payment_method) == \
        (10.5, 2, None, "UPI")
    assert (got["O2"].customer_id, got["O2"].total_amount, got["O2"].event_time, got["O2"].rating) == \
        ("C2", 7.25, None, 4.0)
    assert (got["O3"].customer_id, got["O3"].total_amount, got["O3"].payment_method) == ("C3", None, "Card")
    events.check_required_fields(log_df(spark, rows))


def test_missing_required_field_fails_naming_fields(spark):
    rows = [(0, 0, "k", '{"Customer_ID": "C1", "Order_ID": "O1", "Order_Date": "2024-06-01T00:00:00", '
                        '"Total_Amount": 1.0}')]
    with pytest.raises(ValueError, match=r"\['payment_method'\].*Customer_ID"):
        events.check_required_fields(log_df(spark, rows))


def test_rows_that_differ_only_in_where_a_null_stands_are_no_copies(spark):
    from kirana.operators.quality import table_profile
    rows = [(None, "x", [None, "a"], 0.0), ("x", None, ["a"], -0.0), ("x", None, ["a"], 0.0), (None, None, None, None), (None, "x", ["a"], 0.0)]
    profile = table_profile({"t": spark.createDataFrame(rows, "a string, b string, c array<string>, d double")}).first()
    assert (profile.rows, profile.duplicate_rows) == (5, 1)


def test_rows_with_a_known_key_are_kept_once_each(spark):
    from kirana.operators.joins import known_rows
    facts = spark.createDataFrame([("hot", 1)] * 100 + [("new", 2), (None, 3), ("b", 4)], "k string, v int")
    dimension = spark.createDataFrame([("hot",), ("hot",), ("b",), (None,)], "k string")
    assert sorted(known_rows(facts, dimension, "k").groupBy("k").count().collect()) == [("b", 1), ("hot", 100)]


def test_keys_repeated_for_every_part_are_not_broadcast(spark, capsys):
    from kirana.operators.joins import known_rows
    known_rows(spark.range(1000), spark.range(500), "id").explain()
    plan = capsys.readouterr().out
    assert "LeftSemi" in plan and "Broadcast" not in plan


def test_common_buyers_of_a_customer_who_bought_everything(spark):
    from kirana.operators.baskets import common_buyers
    bought = {("all", f"p{i:02}") for i in range(40)} | {(f"c{i}", f"p{j:02}") for i in range(15) for j in range(i, 40, 7)}
    found = common_buyers(spark.createDataFrame(sorted(bought), "customer_id string, product_id string"), basket_part=6)
    expected = Counter((a, b) for c, a in bought for d, b in bought if c == d and a < b)
    assert {(r.one, r.other): r.common_buyers for r in found.collect()} == expected
