"""Jobs that store orders and metrics for other tools: sorted CSV exports and evenly cut tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kirana.operators import layout, metrics
from kirana.plans.batch import CUSTOMER_REVENUE_SQL
from kirana.session import run_dir
from kirana.sources.files import read_csv_records, write_csv_sorted
from kirana.sources.tables import read_tables


def export_customer_revenue(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Revenue metrics per customer as header CSV sorted by customer, returned as read back from the files."""
    revenue = metrics.customer_revenue(read_tables(spark, tables_dir, "order_records")[0])
    path = output_dir or f"{run_dir(spark, 'customer-revenue')}/csv"
    write_csv_sorted(revenue.withColumnRenamed("customer_id", "Customer_ID"), path, ["Customer_ID"])
    return read_csv_records(spark, path, T.StructType([T.StructField(f.name, f.dataType) for f in revenue.schema]))


def balanced_order_layout(spark: SparkSession, tables_dir: str, parts: int = 16, output_dir: str | None = None) -> DataFrame:
    """The orders stored in customer order in ``parts`` folders of equal size, however many orders one customer has.

    Returns one row per part with its orders and its first and last customer.
    """
    orders = read_tables(spark, tables_dir, "order_records")[0]
    path = output_dir or f"{run_dir(spark, 'orders-by-customer')}/orders"
    placed = layout.balanced_parts(orders, "customer_id", parts)
    placed.write.partitionBy("part").parquet(path)
    return layout.part_report(spark.read.schema(placed.schema).parquet(path), "customer_id", parts)


# Reference SQL (DuckDB dialect) of the jobs above, used by the test suite.

EXPORT_CUSTOMER_REVENUE_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id ASC NULLS LAST) AS position, * FROM ({CUSTOMER_REVENUE_SQL})
"""

BALANCED_ORDER_LAYOUT_SQL = """
WITH o AS (SELECT customer_id, ((row_number() OVER (ORDER BY customer_id ASC NULLS FIRST) - 1) * 16
                                // count(*) OVER ())::INTEGER AS part FROM order_records),
p AS (SELECT part, count(*)::BIGINT AS rows, CASE WHEN count(customer_id) = count(*) THEN min(customer_id) END AS first_customer_id,
             max(customer_id) AS last_customer_id FROM o GROUP BY part)
SELECT r.range::INTEGER AS part, coalesce(rows, 0)::BIGINT AS rows, first_customer_id, last_customer_id
FROM range(16) r LEFT JOIN p ON p.part = r.range
"""
