"""Revenue over time: per day, per month, per category and month, and rolling customer windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.money import as_money, exact_sum
from kirana.functions.parsing import parse_date
from kirana.operators.joins import first_per_key


def _dated(orders: DataFrame) -> DataFrame:
    return orders.select("*", parse_date(F.col("order_date")).alias("_day")).where(
        F.col("_day").isNotNull())


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue (0 when no amounts) and distinct customers per parsed order day."""
    d = _dated(orders)
    return d.groupBy(F.col("_day").alias("order_day")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.coalesce(exact_sum(F.col("total_amount")), F.lit(0.0)).alias("revenue"),
        F.count_distinct("customer_id").cast("long").alias("customers"))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Orders, revenue and average order value per calendar month of the order date."""
    d = _dated(orders)
    g = d.groupBy(F.trunc("_day", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum(as_money(F.col("total_amount"))).alias("_rev"),
        F.count(F.nanvl("total_amount", F.lit(None).cast("double"))).alias("_n"))
    revenue = F.coalesce(F.col("_rev").cast("double"), F.lit(0.0))
    return g.select("order_month", "orders", revenue.alias("revenue"),
                    F.try_divide(revenue, F.col("_n").cast("double")).alias("aov"))


def category_revenue_trend(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly revenue per product category and its change from the previous calendar month."""
    prod = first_per_key(products, "product_id", ["category", "sub_category", "brand"]).select(
        "product_id", "category")
    d = _dated(orders).join(prod, "product_id", "left")
    monthly = d.groupBy(F.coalesce(F.col("category"), F.lit("Unknown")).alias("category"),
                        F.trunc("_day", "month").alias("order_month")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        exact_sum(F.col("total_amount")).alias("revenue"))
    prev = monthly.select("category", F.add_months("order_month", 1).alias("order_month"),
                          F.col("revenue").alias("previous_revenue"),
                          F.lit(True).alias("_had_orders"))
    j = monthly.join(prev, ["category", "order_month"], "left")
    change = F.when(F.col("previous_revenue").isNotNull() & (F.col("previous_revenue") != 0),
                    F.lit(100.0) * (F.col("revenue") - F.col("previous_revenue"))
                    / F.col("previous_revenue"))
    return j.select("category", "order_month", "orders", "revenue", "previous_revenue",
                    change.alias("change_pct"))


def customer_spending_windows(orders: DataFrame, days: int = 30) -> DataFrame:
    """For every dated order of a known customer: the customer's orders and spend in the last ``days`` days.

    Rows are first reduced to one per (customer, day), so the range window
    sees at most one row per calendar day even for the hottest customer; the
    window totals are then joined back to the order rows on (customer, day).
    """
    d = _dated(orders).where(F.col("customer_id").isNotNull())
    daily = d.groupBy("customer_id", "_day").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(as_money(F.col("total_amount"))).alias("_s"))
    w = (Window.partitionBy("customer_id").orderBy(F.unix_date("_day"))
         .rangeBetween(-(days - 1), 0))
    windows = daily.select(
        "customer_id", "_day",
        F.sum("_n").over(w).cast("long").alias("window_orders"),
        F.coalesce(F.sum("_s").over(w).cast("double"), F.lit(0.0)).alias("window_revenue"))
    return d.select("order_id", "customer_id", "_day").join(windows, ["customer_id", "_day"]).select(
        "order_id", "customer_id", F.col("_day").alias("order_day"), "window_orders", "window_revenue")


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Retention by month of first purchase: who bought again how many months later, and for how much.

    Orders are reduced to one row per customer and month before anything is
    ranked by customer; every cohort then runs to the last month with orders,
    months in which none of its customers bought included.
    """
    monthly = (_dated(orders).where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", F.trunc("_day", "month").alias("month"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum(as_money(F.col("total_amount"))).alias("revenue")))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = monthly.withColumn("cohort_month", first).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"),
        F.coalesce(F.sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"))
    # from here on there is one row per calendar month, or per pair of them
    cohorts = active.groupBy("cohort_month").agg(F.max("month").alias("last"), F.map_from_entries(
        F.collect_list(F.struct("month", F.struct("customers", "orders", "revenue")))).alias("months"))
    last = F.max("last").over(Window.partitionBy())
    spread = cohorts.withColumn("last", last).select("cohort_month", "months", F.posexplode(
        F.sequence("cohort_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month"))
    then, size = F.col("months")[F.col("month")], F.col("months")[F.col("cohort_month")]["customers"]
    none = F.lit(0).cast("long")
    return spread.select(
        "cohort_month", "months_since", size.alias("cohort_size"),
        F.coalesce(then["customers"], none).alias("active_customers"),
        (F.lit(100.0) * F.coalesce(then["customers"], none) / size).alias("retention_pct"),
        F.coalesce(then["orders"], none).alias("orders"), F.coalesce(then["revenue"], F.lit(0.0)).alias("revenue"))


def customer_history(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's successive homes as dated periods, with the orders and revenue of each.

    A period runs from one registration date to the day before the next; of
    several homes registered on one day the smallest (city, state) counts.
    Orders before the first registration belong to the first period; those
    without a readable day or a known customer are left out.
    """
    homes = (customers.where(F.col("customer_id").isNotNull() & F.col("registration_date").isNotNull())
             .groupBy("customer_id", F.col("registration_date").alias("valid_from"))
             .agg(F.min(F.struct("city", "state")).alias("home")))
    by_customer = Window.partitionBy("customer_id").orderBy("valid_from")  # one row per registration day
    periods = homes.select("customer_id", "valid_from", F.date_sub(F.lead("valid_from").over(by_customer), 1).alias("valid_to"),
                           "home.city", "home.state")
    # a hot customer is one row per day before anything is joined
    days = (_dated(orders).groupBy("customer_id", F.col("_day").alias("order_day"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(as_money(F.col("total_amount"))).alias("amount")))
    starts = homes.groupBy("customer_id").agg(F.sort_array(F.collect_list("valid_from")).alias("starts"))
    begun = F.array_max(F.filter("starts", lambda start: start <= F.col("order_day")))
    credited = (days.join(starts, "customer_id")
                .groupBy("customer_id", F.coalesce(begun, F.col("starts")[0]).alias("valid_from"))
                .agg(F.sum("n").alias("n"), F.sum("amount").cast("double").alias("revenue")))
    return periods.join(credited, ["customer_id", "valid_from"], "left").select(
        "customer_id", "valid_from", "valid_to", "city", "state", F.coalesce("n", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
