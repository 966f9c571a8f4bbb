"""Revenue metrics: per customer, per payment method, headline KPIs and top customers.

Every sum of money is exact (see :mod:`kirana.functions.money`), so results do
not depend on row order or partition count.  Aggregations run as Spark's
partial + final hash aggregates: the hot customer is combined map-side before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.money import as_money, exact_sum, mean_of
from kirana.functions.text import first_non_blank, payment_label
from kirana.operators.ordering import rank_positions

METRIC_COLUMNS = ["txn_count", "revenue_total", "revenue_mean", "quantity_total", "rating_mean"]

# Recommended actions for top customers.
ACTION_VIP = "VIP loyalty + personalized repeat-purchase offer"
ACTION_CROSS_SELL = "Cross-sell complementary products"
ACTION_RETENTION = "Retention offer to encourage another purchase"
VIP_MIN_ORDERS = 5

# Monetization strategies, in report order.
STRATEGY_PAYMENT = "Payment-method optimization"
STRATEGY_RETENTION = "High-value customer retention"
STRATEGY_ORDER_VALUE = "Increase order value"
STRATEGY_REALTIME = "Real-time high-value conversion"


def one_row(df: DataFrame) -> Column:
    """A one-row DataFrame as a struct value (one scalar subquery, computed once)."""
    return df.select(F.struct(*df.columns).alias("row")).scalar()


def _no_nan(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def revenue_aggregates(key: str = "customer_id", amount: str = "total_amount",
                       quantity: str = "quantity", rating: str = "rating") -> list[Column]:
    """Aggregate buffers shared by the batch and the streaming projections."""
    amt, rat = _no_nan(F.col(amount)), _no_nan(F.col(rating))
    return [
        F.count(F.lit(1)).alias("txn_count"),
        F.sum(as_money(amt)).alias("_revenue"),
        F.count(amt).alias("_amounts"),
        F.sum(F.col(quantity)).cast("long").alias("quantity_total"),
        F.sum(as_money(rat)).alias("_rating_sum"),
        F.count(rat).alias("_ratings"),
    ]


def finish_revenue(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Turn :func:`revenue_aggregates` buffers into the five customer metrics."""
    total = F.col("_revenue").cast("double")
    return df.select(
        F.col(key).alias(key),
        F.col("txn_count").cast("long").alias("txn_count"),
        total.alias("revenue_total"),
        mean_of(total, F.col("_amounts")).alias("revenue_mean"),
        F.col("quantity_total").cast("long").alias("quantity_total"),
        mean_of(F.col("_rating_sum").cast("double"), F.col("_ratings")).alias("rating_mean"),
    )


def customer_revenue(orders: DataFrame, key: str = "customer_id",
                     partitions: int | None = None) -> DataFrame:
    """Per customer: order count, revenue total and mean, quantity total, mean rating.

    A null key is one group.  Null amounts and ratings are skipped, and a
    customer with none gets a null total or mean.  ``partitions`` hash-
    partitions rows by key first (off by default: it shuffles raw rows ahead
    of the partial aggregation).
    """
    df = orders.repartition(partitions, key) if partitions else orders
    return finish_revenue(df.groupBy(key).agg(*revenue_aggregates(key)), key)


def fill_metrics(df: DataFrame) -> DataFrame:
    """Null metrics as 0, the database-service convention."""
    return df.na.fill(0, subset=["txn_count", "quantity_total"]).na.fill(
        0.0, subset=["revenue_total", "revenue_mean", "rating_mean"])


def select_customer(orders: DataFrame, customer_id: str | None, key: str = "customer_id") -> DataFrame:
    """Rows of one customer (exact match), or all rows when the id is empty."""
    if customer_id:
        return orders.where(F.col(key) == F.lit(customer_id))
    return orders


def customer_revenue_filled(orders: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Customer metrics with null results as 0, ordered by customer (null first)."""
    metrics = fill_metrics(customer_revenue(select_customer(orders, customer_id)))
    return metrics.orderBy(F.col("customer_id").asc_nulls_first())


def revenue_totals(orders: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Group count (null one group), total records and aggregate revenue; zeros when empty."""
    df = select_customer(orders, customer_id)
    return df.agg(
        (F.count_distinct("customer_id")
         + F.coalesce(F.max(F.col("customer_id").isNull().cast("long")), F.lit(0))
         ).cast("long").alias("groups"),
        F.count(F.lit(1)).cast("long").alias("total_records"),
        F.coalesce(exact_sum(F.col("total_amount")),
                   F.lit(0.0)).alias("aggregate_total"))


def customer_revenue_report(orders: DataFrame, customer_id: str | None = None) -> DataFrame:
    """Null-filled customer rows, each carrying the totals over the returned rows."""
    rows = fill_metrics(customer_revenue(select_customer(orders, customer_id)))
    totals = one_row(rows.agg(
        F.coalesce(F.sum("txn_count"), F.lit(0)).cast("long").alias("records"),
        F.coalesce(exact_sum(F.col("revenue_total")), F.lit(0.0)).alias("total")))
    return rows.select(
        "*", totals["records"].alias("total_records"), totals["total"].alias("aggregate_total"),
    ).orderBy(F.col("customer_id").asc_nulls_first())


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows, repeated rows included."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("value"))


# ---------------------------------------------------------------- monetization

def sales_frame(orders: DataFrame) -> DataFrame:
    """Orders in report terms: amount null as 0, blank method or customer as Unknown."""
    return orders.select(
        F.coalesce(_no_nan(F.col("total_amount")), F.lit(0.0)).alias("amount"),
        first_non_blank(F.col("payment_mode")).alias("payment_method"),
        first_non_blank(F.col("customer_id")).alias("customer"),
    )


def sales_totals(orders: DataFrame) -> DataFrame:
    """``level, payment_method, customer, orders, revenue``: the orders added up per method, per customer and in all.

    One scan feeds every monetization report; ``revenue`` is an exact decimal.
    """
    methods, customers, everything = 1, 2, 3  # grouping ids: a bit for each column that is not grouped by
    sums = sales_frame(orders).groupingSets([["payment_method"], ["customer"], []], "payment_method", "customer").agg(
        F.grouping_id().alias("id"), F.count(F.lit(1)).cast("long").alias("orders"), F.sum(as_money(F.col("amount"))).alias("revenue"))
    names = F.create_map(*[F.lit(x) for x in (methods, "method", customers, "customer", everything, "all")])
    return sums.select(names[F.col("id").cast("int")].alias("level"), "payment_method", "customer", "orders", "revenue")


def _kpis(revenue: Column, orders: Column, customers: Column) -> list[Column]:
    checked = F.when(F.coalesce(orders, F.lit(0)) == 0, F.raise_error(F.lit("sales report over no input rows"))).otherwise(orders)
    return [revenue.alias("revenue"), checked.cast("long").alias("orders"), (revenue / orders).alias("aov"),
            customers.cast("long").alias("customers")]


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Revenue, orders, average order value and distinct customers; empty input fails."""
    s = sales_frame(orders)
    agg = s.agg(exact_sum(F.col("amount")).alias("revenue"), F.count(F.lit(1)).alias("n"),
                F.count_distinct("customer").alias("distinct_customers"))
    return agg.select(*_kpis(F.col("revenue"), F.col("n"), F.col("distinct_customers")))


def kpis_of(totals: DataFrame) -> DataFrame:
    """:func:`sales_kpis` from :func:`sales_totals`."""
    one = totals.agg(F.max(F.when(F.col("level") == "all", F.col("revenue"))).cast("double").alias("revenue"),
                     F.max(F.when(F.col("level") == "all", F.col("orders"))).alias("n"),
                     F.count_if(F.col("level") == "customer").alias("distinct_customers"))
    return one.select(*_kpis(F.col("revenue"), F.col("n"), F.col("distinct_customers")))


def payment_mix(orders: DataFrame) -> DataFrame:
    """Orders, revenue, revenue share and AOV per payment method, ranked by revenue."""
    return _mix(sales_frame(orders).groupBy("payment_method").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), F.sum(as_money(F.col("amount"))).alias("revenue")))


def payment_mix_of(totals: DataFrame) -> DataFrame:
    """:func:`payment_mix` from :func:`sales_totals`."""
    return _mix(totals.where("level = 'method'").select("payment_method", "orders", "revenue"))


def _mix(methods: DataFrame) -> DataFrame:
    total = methods.agg(F.sum("revenue").cast("double").alias("t")).scalar()
    mix = methods.select(
        "payment_method",
        payment_label(F.col("payment_method")).alias("label"),
        "orders",
        F.col("revenue").cast("double").alias("revenue"),
    ).select(
        "*",
        F.when(F.coalesce(total, F.lit(0.0)) == 0.0, F.lit(0.0))
        .otherwise(F.lit(100.0) * F.col("revenue") / total).alias("share_pct"),
        (F.col("revenue") / F.col("orders")).alias("aov"),
    )
    ranked = rank_positions(mix, [F.col("revenue").desc(), F.col("payment_method").asc()])
    return ranked.select("payment_method", "label", "orders", "revenue", "share_pct", "aov", "rank")


def top_customers(orders: DataFrame, limit: int | None = 25) -> DataFrame:
    """Top customers by revenue with orders, AOV, rank and a recommended action."""
    s = sales_frame(orders)
    overall = s.agg((exact_sum(F.col("amount")) / F.count(F.lit(1))).alias("x")).scalar()
    return _ranked_customers(s.groupBy("customer").agg(
        F.count(F.lit(1)).cast("long").alias("orders"), exact_sum(F.col("amount")).alias("revenue")), overall, limit)


def top_customers_of(totals: DataFrame, limit: int | None = 25) -> DataFrame:
    """:func:`top_customers` from :func:`sales_totals`."""
    overall = totals.where("level = 'all'").select((F.col("revenue").cast("double") / F.col("orders")).alias("x")).scalar()
    customers = totals.where("level = 'customer'").select("customer", "orders", F.col("revenue").cast("double").alias("revenue"))
    return _ranked_customers(customers, overall, limit)


def _ranked_customers(customers: DataFrame, overall: Column, limit: int | None) -> DataFrame:
    per = customers.select(
        F.col("customer").alias("customer_id"), "orders", "revenue",
        (F.col("revenue") / F.col("orders")).alias("aov"))
    per = per.withColumn(
        "action",
        F.when(F.col("orders") >= VIP_MIN_ORDERS, F.lit(ACTION_VIP))
        .when(F.col("aov") >= overall, F.lit(ACTION_CROSS_SELL))
        .otherwise(F.lit(ACTION_RETENTION)))
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    if limit is not None:
        # top-k: each task keeps its best k rows, so at most ``limit`` rows are ranked
        top = per.orderBy(*order).limit(limit)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = rank_positions(per, order)
    return ranked.select("customer_id", "orders", "revenue", "aov", "action", "rank")


def monetization_summary(orders: DataFrame) -> DataFrame:
    """Four strategies with the figure behind each (top method revenue, customers, AOV)."""
    return monetization_summary_of(sales_totals(orders))


def monetization_summary_of(totals: DataFrame) -> DataFrame:
    """:func:`monetization_summary` from :func:`sales_totals`."""
    kpis = one_row(kpis_of(totals))
    by_method = totals.where("level = 'method'").select("payment_method", F.col("revenue").cast("double").alias("revenue"))
    top = one_row(by_method.agg(F.min_by(F.struct("payment_method", "revenue"),
                                         F.struct((-F.col("revenue")).alias("r"),
                                                  F.col("payment_method").alias("m"))).alias("t"))
                  .select("t.*"))
    none = F.lit(None).cast("string")
    rows = F.array(
        F.struct(F.lit(STRATEGY_PAYMENT).alias("strategy"), top["payment_method"].alias("payment_method"),
                 top["revenue"].alias("figure_value")),
        F.struct(F.lit(STRATEGY_RETENTION).alias("strategy"), none.alias("payment_method"),
                 kpis["customers"].cast("double").alias("figure_value")),
        F.struct(F.lit(STRATEGY_ORDER_VALUE).alias("strategy"), none.alias("payment_method"),
                 kpis["aov"].alias("figure_value")),
        F.struct(F.lit(STRATEGY_REALTIME).alias("strategy"), none.alias("payment_method"),
                 F.lit(None).cast("double").alias("figure_value")),
    )
    return totals.sparkSession.range(1).select(F.inline(rows))
