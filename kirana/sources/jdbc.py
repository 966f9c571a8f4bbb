"""Relational tables over JDBC, read in parallel slices."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def credentials_from_env(user_var: str = "DB_USER", password_var: str = "DB_PASSWORD") -> dict[str, str]:
    """JDBC properties with the user and password taken from environment variables."""
    props = {}
    if os.environ.get(user_var):
        props["user"] = os.environ[user_var]
    if os.environ.get(password_var):
        props["password"] = os.environ[password_var]
    return props


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    predicates: Sequence[str] | None = None, fetch_size: int = 10000) -> DataFrame:
    """A whole schema-qualified table, read as parallel slices.

    A numeric ``partition_column`` with bounds splits the key range into
    ``num_partitions`` queries; for text keys pass ``predicates``, one
    WHERE clause per slice (for example ranges of a hash of the key).
    Filters and column selections on the result are pushed into the
    slices' queries.
    """
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if predicates:
        return spark.read.jdbc(url, table, predicates=list(predicates), properties=props)
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def hash_slices(key: str, slices: int, hash_sql: str = "(hashtext({key}) % {n} + {n}) % {n}") -> list[str]:
    """WHERE clauses splitting a text key into disjoint slices by a database hash, null keys in one of their own.

    The remainder is made positive after the division: the smallest integer has no absolute value.
    """
    expr = hash_sql.format(key=key, n=slices)
    return [*(f"{expr} = {i}" for i in range(slices)), f"{key} IS NULL"]


# Null-filled customer revenue stated in SQL for the database to run itself
# (standard SQL: COUNT, SUM, AVG, COALESCE).
CUSTOMER_REVENUE_FILLED_DB_SQL = """
SELECT customer_id,
       COUNT(*) AS txn_count,
       COALESCE(SUM(total_amount), 0) AS revenue_total,
       COALESCE(AVG(total_amount), 0) AS revenue_mean,
       COALESCE(SUM(quantity), 0) AS quantity_total,
       COALESCE(AVG(rating), 0) AS rating_mean
FROM {table}
GROUP BY customer_id
"""


def read_jdbc_query(spark: SparkSession, url: str, query: str,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """The result of a query the database runs itself (for aggregates worth pushing down)."""
    reader = spark.read.format("jdbc").option("url", url).option("query", query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
