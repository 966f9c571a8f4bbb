"""A ten-sale fixture with known answers, and helpers to build its dirty variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kirana.schemas import CUSTOMER_MASTER, ORDER_RECORDS, PRODUCT_CATALOG, SALE_EVENT_LOG

# order_id, customer_id, product_id, order_date, quantity, total_amount, payment_mode, rating
SALES = [
    ("O01", "CU1", "PR1", "2024-06-01", 1, 5000.00, "UPI", 5.0),
    ("O02", "CU1", "PR2", "2024-06-01", 2, 4999.99, "COD", None),
    ("O03", "CU1", "PR1", "2024-06-02", 1, 100.01, "UPI", 3.0),
    ("O04", "CU1", "PR2", "2024-06-03", 1, 200.00, "UPI", None),
    ("O05", "CU1", "PR1", "2024-06-04", 3, 700.00, "COD", None),
    ("O06", "CU2", "PR2", "2024-06-04", 1, 9000.00, None, None),
    ("O07", "CU3", "PR1", "2024-06-05", 2, 300.00, "UPI", 4.0),
    ("O08", "CU3", "PR1", "2024-06-05", 1, 100.00, "COD", 2.0),
    ("O09", "CU3", "PR2", "2024-06-06", 1, 400.00, "UPI", None),
    ("O10", "CU3", "PR2", "2024-06-06", 1, 200.00, "COD", 3.0),
]

# customer_id, city, state, tier
CUSTOMERS = [("CU1", "Pune", "Maharashtra", "Gold"), ("CU2", "Agra", "Uttar Pradesh", None),
             ("CU3", "Kochi", "Kerala", "Silver"), ("CU4", "Pune", "Maharashtra", "Gold")]

# product_id, category, sub_category, brand
PRODUCTS = [("PR1", "Books", "Fiction", "Inkhouse"), ("PR2", "Toys", "Puzzles", "Blokko")]


def orders_df(spark: SparkSession, sales=SALES) -> DataFrame:
    rows = []
    for oid, cid, pid, day, qty, amount, mode, rating in sales:
        row = {f.name: None for f in ORDER_RECORDS.fields}
        row.update(order_id=oid, customer_id=cid, product_id=pid, order_date=day, quantity=qty,
                   total_amount=amount, payment_mode=mode, rating=rating, city="Pune",
                   state="Maharashtra")
        rows.append(tuple(row[f.name] for f in ORDER_RECORDS.fields))
    return spark.createDataFrame(rows, ORDER_RECORDS)


def customers_df(spark: SparkSession, customers=CUSTOMERS) -> DataFrame:
    rows = []
    for cid, city, state, tier in customers:
        row = {f.name: None for f in CUSTOMER_MASTER.fields}
        row.update(customer_id=cid, customer_name=f"Name {cid}", city=city, state=state,
                   customer_tier=tier)
        rows.append(tuple(row[f.name] for f in CUSTOMER_MASTER.fields))
    return spark.createDataFrame(rows, CUSTOMER_MASTER)


def products_df(spark: SparkSession, products=PRODUCTS) -> DataFrame:
    rows = []
    for pid, cat, sub, brand in products:
        row = {f.name: None for f in PRODUCT_CATALOG.fields}
        row.update(product_id=pid, category=cat, sub_category=sub, brand=brand)
        rows.append(tuple(row[f.name] for f in PRODUCT_CATALOG.fields))
    return spark.createDataFrame(rows, PRODUCT_CATALOG)


def log_df(spark: SparkSession, rows) -> DataFrame:
    """Log rows (shard, offset, key, payload) with a fixed append time."""
    import datetime as dt
    stamp = dt.datetime(2024, 7, 1)
    return spark.createDataFrame([(s, o, k, p, stamp) for s, o, k, p in rows], SALE_EVENT_LOG)
