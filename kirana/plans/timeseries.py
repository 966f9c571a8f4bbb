"""Revenue-over-time jobs over the orders table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kirana.operators import repurchase, timeseries
from kirana.sources.tables import read_tables


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and distinct customers per order day."""
    return timeseries.daily_revenue(read_tables(spark, tables_dir, "order_records")[0])


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders and average order value per month."""
    return timeseries.monthly_revenue(read_tables(spark, tables_dir, "order_records")[0])


def category_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per category with the change from the previous month."""
    orders, products = read_tables(spark, tables_dir, "order_records", "product_catalog")
    return timeseries.category_revenue_trend(orders, products)


def customer_spending_windows(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Each order's customer spending over the 30 days ending on its day."""
    return timeseries.customer_spending_windows(read_tables(spark, tables_dir, "order_records")[0], days)


def customer_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by month of first purchase, with how many bought again in each later month."""
    return timeseries.customer_cohorts(read_tables(spark, tables_dir, "order_records")[0])


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers' successive homes as dated periods, each with the orders and revenue of its days."""
    customers, orders = read_tables(spark, tables_dir, "customer_master", "order_records")
    return timeseries.customer_history(customers, orders)


def repurchase_scores(spark: SparkSession, tables_dir: str, horizon: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """Each customer's chance to buy again within ``horizon`` days, so that retention offers reach those about to leave."""
    return repurchase.repurchase_scores(read_tables(spark, tables_dir, "order_records")[0], horizon, as_of)


# Reference SQL (DuckDB dialect) of the jobs above, used by the test suite.

ORDER_DAY_SQL = ("CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END")

DAILY_REVENUE_SQL = f"""
SELECT order_day, count(*)::BIGINT AS orders,
       coalesce(sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE, 0) AS revenue,
       count(DISTINCT customer_id)::BIGINT AS customers
FROM (SELECT {ORDER_DAY_SQL} AS order_day, total_amount, customer_id FROM order_records)
WHERE order_day IS NOT NULL GROUP BY order_day
"""

MONTHLY_REVENUE_SQL = f"""
SELECT order_month, count(*)::BIGINT AS orders,
       coalesce(sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE, 0) AS revenue,
       CASE WHEN count(total_amount) = 0 THEN NULL
            ELSE coalesce(sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE, 0) / count(total_amount) END AS aov
FROM (SELECT CAST(date_trunc('month', {ORDER_DAY_SQL}) AS DATE) AS order_month, total_amount
      FROM order_records)
WHERE order_month IS NOT NULL GROUP BY order_month
"""

CATEGORY_REVENUE_TREND_SQL = f"""
WITH p AS (SELECT product_id, category FROM (
             SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY category, sub_category, brand) AS rn
             FROM product_catalog WHERE product_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT coalesce(p.category, 'Unknown') AS category,
             CAST(date_trunc('month', {ORDER_DAY_SQL}) AS DATE) AS order_month, total_amount
      FROM order_records r LEFT JOIN p ON p.product_id = r.product_id),
m AS (SELECT category, order_month, count(*)::BIGINT AS orders,
             sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE AS revenue
      FROM o WHERE order_month IS NOT NULL GROUP BY category, order_month)
SELECT m.category, m.order_month, m.orders, m.revenue, prev.revenue AS previous_revenue,
       CASE WHEN prev.revenue IS NOT NULL AND prev.revenue <> 0
            THEN 100.0 * (m.revenue - prev.revenue) / prev.revenue END AS change_pct
FROM m LEFT JOIN m AS prev
  ON prev.category = m.category AND prev.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)
"""

CUSTOMER_SPENDING_WINDOWS_SQL = f"""
WITH d AS (SELECT order_id, customer_id, {ORDER_DAY_SQL} AS order_day, total_amount FROM order_records)
SELECT order_id, customer_id, order_day,
       count(*) OVER w AS window_orders,
       coalesce(sum(CAST(total_amount AS DECIMAL(38,10))) OVER w, 0)::DOUBLE AS window_revenue
FROM d WHERE customer_id IS NOT NULL AND order_day IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_day
             RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""

CUSTOMER_COHORTS_SQL = f"""
WITH o AS (
  SELECT customer_id, CAST(date_trunc('month', {ORDER_DAY_SQL}) AS DATE) AS m, total_amount
  FROM order_records WHERE customer_id IS NOT NULL AND {ORDER_DAY_SQL} IS NOT NULL),
c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY customer_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month),
a AS (
  SELECT cohort_month, date_diff('month', cohort_month, m) AS k, count(DISTINCT customer_id) AS active,
         count(*) AS orders, sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE AS revenue
  FROM o JOIN c USING (customer_id) GROUP BY 1, 2),
g AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM o)) + 1)) AS k FROM s)
SELECT cohort_month, k::INTEGER AS months_since, cohort_size, coalesce(active, 0)::BIGINT AS active_customers,
       100.0::DOUBLE * coalesce(active, 0) / cohort_size AS retention_pct, coalesce(orders, 0)::BIGINT AS orders,
       coalesce(revenue, 0) AS revenue
FROM g LEFT JOIN a USING (cohort_month, k)
"""

CUSTOMER_HISTORY_SQL = f"""
WITH h AS (SELECT customer_id, registration_date AS valid_from, min(struct_pack(city := city, state := state)) AS home
           FROM customer_master WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lead(valid_from) OVER w - 1 AS valid_to, row_number() OVER w = 1 AS earliest FROM h
      WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from)),
o AS (SELECT customer_id, {ORDER_DAY_SQL} AS day, total_amount FROM order_records)
SELECT p.customer_id, valid_from::DATE AS valid_from, valid_to::DATE AS valid_to, home.city AS city, home.state AS state,
       count(o.day)::BIGINT AS orders, coalesce(sum(CAST(total_amount AS DECIMAL(38,10)))::DOUBLE, 0) AS revenue
FROM p LEFT JOIN o ON o.customer_id = p.customer_id AND o.day IS NOT NULL
                  AND (earliest OR o.day >= valid_from) AND (valid_to IS NULL OR o.day <= valid_to)
GROUP BY ALL
"""
