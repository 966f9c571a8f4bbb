"""Batch jobs over the order, customer and product tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_amount, parse_date
from kirana.functions.text import float_text, payment_label
from kirana.operators import baskets, ingest, joins, metrics, quality, reconcile, serde
from kirana.schemas import CHARGE_REQUEST_MESSAGE, PRIMARY_KEYS, TABLES
from kirana.session import run_dir
from kirana.sources import jdbc
from kirana.sources.files import read_csv_exports, write_json
from kirana.sources.tables import read_table, read_tables, require_tables

DIMENSIONS = ("order_records", "customer_master", "product_catalog")
SOURCE_ROLES = {
    "customer_master": ("Entity", "customer_id"),
    "product_catalog": ("Entity", "product_id"),
    "order_records": ("Event", "order_id"),
}
EXPECTED_ROWS = {"customer_master": 40000, "product_catalog": 2000, "order_records": 250000}


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_tables(spark, tables_dir, "order_records")[0]


def _star(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    o, c, p = read_tables(spark, tables_dir, *DIMENSIONS)
    return o, c, p


# ---------------------------------------------------------------- ingestion

def _ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    checked = ingest.validate_orders(raw)
    checked.write.partitionBy("outcome").parquet(f"{out}/checked")
    written = spark.read.schema(checked.schema).parquet(f"{out}/checked")  # also when no row was written
    counts = {r["outcome"]: r["rows"] for r in
              written.groupBy("outcome").agg(F.count(F.lit(1)).alias("rows")).collect()}
    summary = {"rows_read": sum(counts.values()), "rows_kept": counts.get("kept", 0),
               "rows_quarantined": counts.get("quarantined", 0)}
    spark.createDataFrame([summary]).coalesce(1).write.json(f"{out}/report")
    return ingest.typed_orders(written)


def ingest_order_records(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Type and validate raw orders; write typed orders and a quarantine with reasons.

    A row fails when its order id or customer id is null or blank, its date
    does not parse or its amount is null or NaN.  One pass writes both
    outcomes as partitions of one table (``outcome=kept`` holds the typed
    orders, ``outcome=quarantined`` the failures with their reason); the
    typed orders are read back from it and a JSON report gives rows read,
    kept and quarantined.
    """
    raw = _orders(spark, tables_dir)
    return _ingest(spark, raw, output_dir or run_dir(spark, "ingest_order_records"))


def ingest_order_exports(spark: SparkSession, csv_paths: list[str], output_dir: str | None = None) -> DataFrame:
    """The same ingestion from header CSV exports, each read by the names in its own header."""
    def orders(text: DataFrame) -> DataFrame:
        canon = ingest.resolve_columns(text, ingest.ORDER_ALIASES, ingest.REQUIRED_ORDER_COLUMNS)
        kinds = {name: TABLES["order_records"][name].dataType for name in ingest.TYPED_ORDER_COLUMNS}
        return canon.select(*[
            F.lit(None).cast(kind).alias(name) if name not in canon.columns
            else F.col(name).try_cast("double").cast(kind).alias(name) if name in ("quantity", "total_amount", "rating")
            else F.col(name) for name, kind in kinds.items()])

    parts = [orders(text) for text in read_csv_exports(spark, csv_paths)]
    return _ingest(spark, reduce(DataFrame.unionByName, parts), output_dir or run_dir(spark, "ingest_order_exports"))


def load_sales_exports(spark: SparkSession, csv_paths: list[str], output_dir: str | None = None) -> DataFrame:
    """The shop's sales exports as one typed orders table, every row kept.

    Exports may differ in the names, case and order of their columns.  Missing
    files and exports without an order, customer, date, amount or payment
    column fail the job before anything is written.
    """
    parts = [ingest.exported_orders(text) for text in read_csv_exports(spark, csv_paths)]
    path = f"{output_dir or run_dir(spark, 'sales_exports')}/orders"
    reduce(DataFrame.unionByName, parts).write.parquet(path)
    return spark.read.schema(parts[0].schema).parquet(path)


# ---------------------------------------------------------------- profiling

def profile_source_tables(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Size, duplicates and key health of the three source tables, with companion checks.

    Column profiles, foreign-key orphans, the order-date range and the
    star-schema checks are written beside the table profile
    as JSON.
    """
    o, c, p = _star(spark, tables_dir)
    tables = {"customer_master": c, "product_catalog": p, "order_records": o}
    out = output_dir or run_dir(spark, "profile_source_tables")
    profile = quality.source_table_profile(tables, SOURCE_ROLES)
    write_json(profile, f"{out}/tables")
    write_json(quality.column_profile(tables), f"{out}/columns")
    write_json(joins.foreign_key_orphans(o, c, p), f"{out}/orphans")
    write_json(quality.date_range(o), f"{out}/order_dates")
    write_json(quality.star_schema_checks(o, c, p), f"{out}/star_schema_checks")
    return spark.read.schema(profile.schema).json(f"{out}/tables")


def _all_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    names = list(TABLES)
    require_tables(spark, tables_dir, names)
    return {n: read_table(spark, tables_dir, n) for n in names}


def table_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, columns and duplicate rows of every source table."""
    return quality.table_profile(_all_tables(spark, tables_dir))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type and null count of every column of every source table."""
    return quality.column_profile(_all_tables(spark, tables_dir))


def primary_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness and null count of each table's declared key."""
    names = list(PRIMARY_KEYS)
    require_tables(spark, tables_dir, names)
    return quality.primary_key_check({n: read_table(spark, tables_dir, n) for n in names}, PRIMARY_KEYS)


def order_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest order date and the null or unparseable count."""
    return quality.date_range(_orders(spark, tables_dir))


def database_validation(spark: SparkSession, tables_dir: str,
                        expected: dict[str, int] | None = None) -> DataFrame:
    """Each source table's row count against its expected size, PASS or CHECK."""
    o, c, p = _star(spark, tables_dir)
    tables = {"customer_master": c, "product_catalog": p, "order_records": o}
    return quality.row_count_check(spark, tables, expected or EXPECTED_ROWS)


def partition_strategy_report(spark: SparkSession, tables_dir: str, chosen: str = "customer_id") -> DataFrame:
    """Skew of the candidate partition keys over the orders, marking the configured one."""
    skew = quality.key_skew(_orders(spark, tables_dir), ["customer_id", "product_id", "state"])
    return skew.select("key_name", "distinct_keys", "min_rows", "median_rows", "max_rows", "mean_rows",
                       "skew_ratio", "largest_key", (F.col("key_name") == F.lit(chosen)).alias("chosen"))


def key_skew(spark: SparkSession, tables_dir: str,
             targets: tuple[tuple[str, str], ...] = (("order_records", "customer_id"),
                                                      ("sale_event_log", "key"))) -> DataFrame:
    """Rows-per-key distribution of chosen (table, column) pairs."""
    require_tables(spark, tables_dir, sorted({t for t, _ in targets}))
    parts = []
    for table, column in targets:
        s = quality.key_skew(read_table(spark, tables_dir, table), [column])
        parts.append(s.select(F.lit(table).alias("table_name"), F.col("key_name").alias("key_column"),
                              "distinct_keys", "min_rows", "median_rows", "max_rows", "mean_rows",
                              "skew_ratio", "largest_key"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def partition_size_report(spark: SparkSession, tables_dir: str, partitions: int = 4) -> DataFrame:
    """Rows per hash partition of the orders by customer id."""
    return quality.partition_balance(_orders(spark, tables_dir), "customer_id", partitions)


# ------------------------------------------------------------- star joins

def project_customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer columns for the star join, clashing ones prefixed."""
    return joins.project_customer_dimension(read_tables(spark, tables_dir, "customer_master")[0])


def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders inner-joined to customers and products."""
    return joins.star_join(*_star(spark, tables_dir))


def enrich_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders left-joined to one customer and one product row each."""
    return joins.enrich_orders(*_star(spark, tables_dir))


def join_audit(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Counts, orphans and key multiplicity of both star-join steps; ``strict`` fails on a bad step."""
    report = joins.join_audit(*_star(spark, tables_dir))
    if strict:
        quality.require(report, what="star join audit")
    return report


def foreign_key_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order rows with no customer or product parent."""
    return joins.foreign_key_orphans(*_star(spark, tables_dir))


def build_working_dataset(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                          fail_on_check: bool = True) -> DataFrame:
    """Check the star join's keys and orphans, then write the joined orders if every check passes.

    The report is written first.  When a check fails the joined dataset is
    not written and, with ``fail_on_check``, the job fails after the report.
    """
    o, c, p = _star(spark, tables_dir)
    out = output_dir or run_dir(spark, "build_working_dataset")
    report = joins.relationship_checks(o, c, p)
    write_json(report, f"{out}/report")
    written = spark.read.schema(report.schema).json(f"{out}/report")
    if written.where(~F.col("passed")).limit(1).count() == 0:
        joins.working_dataset(o, c, p).write.parquet(f"{out}/working_dataset")
    elif fail_on_check:
        quality.require(written, what="working dataset checks")
    return written


def working_dataset_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The working-dataset job in report mode: the check report, never failing."""
    return build_working_dataset(spark, tables_dir, fail_on_check=False)


# ------------------------------------------------------------- customer revenue

def joinable_customer_revenue(orders: DataFrame, customers: DataFrame, products: DataFrame,
                              partitions: int | None = None) -> DataFrame:
    """Customer metrics over orders whose customer and product both exist, each counted once.

    The product filter runs before the aggregation and the customer filter
    after it, on one row per customer, so the hot customer is combined
    map-side before any shuffle and no join sees its raw rows.
    """
    with_product = orders.join(products.select("product_id").distinct(), "product_id", "left_semi")
    return (metrics.customer_revenue(with_product, partitions=partitions)
            .join(customers.select("customer_id").distinct(), "customer_id", "left_semi"))


def _baseline_revenue(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Independent route to the same metrics: both filters on the raw orders, plain double sums."""
    j = (joins.known_rows(orders, customers, "customer_id")
         .join(products.select("product_id"), "product_id", "left_semi"))
    return j.groupBy("customer_id").agg(
        F.count("*").cast("long").alias("txn_count"),
        F.sum("total_amount").alias("revenue_total"),
        F.avg("total_amount").alias("revenue_mean"),
        F.sum("quantity").cast("long").alias("quantity_total"),
        F.avg(F.nanvl("rating", F.lit(None).cast("double"))).alias("rating_mean"))


def parallel_customer_revenue(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                              partitions: int | None = None) -> DataFrame:
    """Flagship job: customer metrics over joinable orders, validated and written.

    See :func:`joinable_customer_revenue` for the plan.  The result is validated against an
    independently computed baseline, written sorted by customer as Parquet
    with a JSON validation report, and read back.
    """
    o, c, p = _star(spark, tables_dir)
    out = output_dir or run_dir(spark, "parallel_customer_revenue")
    result = joinable_customer_revenue(o, c, p, partitions)
    result.orderBy("customer_id").write.parquet(f"{out}/customer_revenue")
    written = spark.read.parquet(f"{out}/customer_revenue")
    validation = reconcile.metric_validation(written, _baseline_revenue(o, c, p))
    write_json(validation.coalesce(1), f"{out}/validation")
    return written


def customer_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer metrics over every order row (null customer one group)."""
    return metrics.customer_revenue(_orders(spark, tables_dir))


def customer_revenue_filled(spark: SparkSession, tables_dir: str, customer_id: str = "") -> DataFrame:
    """Null-filled customer metrics, ordered by customer, optionally for one customer."""
    return metrics.customer_revenue_filled(_orders(spark, tables_dir), customer_id)


def customer_revenue_report(spark: SparkSession, tables_dir: str, customer_id: str = "") -> DataFrame:
    """Revenue-service report: null-filled rows with total records and aggregate revenue."""
    return metrics.customer_revenue_report(_orders(spark, tables_dir), customer_id)


def revenue_totals(spark: SparkSession, tables_dir: str, customer_id: str = "") -> DataFrame:
    """Group count, total records and aggregate revenue."""
    return metrics.revenue_totals(_orders(spark, tables_dir), customer_id)


def count_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of the orders table."""
    return metrics.count_rows(_orders(spark, tables_dir))


def validate_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship result over joinable orders against the metrics over all orders."""
    o, c, p = _star(spark, tables_dir)
    return reconcile.metric_validation(joinable_customer_revenue(o, c, p), metrics.customer_revenue(o))


# ----------------------------------------------------------- monetization

def sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, orders, average order value and distinct customers."""
    return metrics.sales_kpis(_orders(spark, tables_dir))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, revenue, share and AOV per payment method."""
    return metrics.payment_mix(_orders(spark, tables_dir))


def top_customers(spark: SparkSession, tables_dir: str, limit: int | None = 25) -> DataFrame:
    """Top customers by revenue with a recommended action."""
    return metrics.top_customers(_orders(spark, tables_dir), limit)


def monetization_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Strategies with their evidence; KPI, payment-mix and top-customer tables written beside."""
    o = _orders(spark, tables_dir)
    out = output_dir or run_dir(spark, "monetization_report")
    metrics.sales_totals(o).write.parquet(f"{out}/totals")  # the only scan of the orders
    totals = spark.read.parquet(f"{out}/totals")
    write_json(metrics.kpis_of(totals), f"{out}/kpis")
    write_json(metrics.payment_mix_of(totals), f"{out}/payment_mix")
    write_json(metrics.top_customers_of(totals, 25), f"{out}/top_customers")
    summary = metrics.monetization_summary_of(totals)
    write_json(summary, f"{out}/strategies")
    return spark.read.schema(summary.schema).json(f"{out}/strategies")


def cross_sell_products(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every product, the other products most of its buyers also bought."""
    return baskets.cross_sell(_orders(spark, tables_dir), k)


def payment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label of every distinct payment method value."""
    modes = _orders(spark, tables_dir).select("payment_mode").distinct()
    return modes.select("payment_mode", payment_label(F.col("payment_mode")).alias("label"))


# ------------------------------------------------------------ parsing views

def parse_order_dates(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Order date text and its parsed date; ``strict`` fails on a bad non-null value."""
    o = _orders(spark, tables_dir)
    return o.select("order_id", F.col("order_date").alias("order_date_text"),
                    parse_date(F.col("order_date"), strict).alias("order_date"))


def parse_amounts(spark: SparkSession, tables_dir: str, default: float | None = 0.0) -> DataFrame:
    """Order amounts written as text and read back as numbers."""
    o = _orders(spark, tables_dir)
    text = float_text("total_amount")
    return o.select("order_id", text.alias("amount_text"), parse_amount(text, default).alias("amount"))


def transaction_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight-field transaction message of every sale."""
    return serde.transactions(_orders(spark, tables_dir))


def list_transactions(spark: SparkSession, tables_dir: str, limit: int | None = None,
                      customer_id: str = "") -> DataFrame:
    """First transactions by order id, optionally for one customer."""
    return serde.list_transactions(_orders(spark, tables_dir), limit, customer_id)


# --------------------------------------------------------------- lookups

def customer_lookup(spark: SparkSession, tables_dir: str, customer_id: str = "CUST00000007") -> DataFrame:
    """One customer by id, or NOT_FOUND."""
    return joins.customer_lookup(read_tables(spark, tables_dir, "customer_master")[0], customer_id)


def batch_customer_lookup(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Customer lookup requests answered in bulk."""
    req, cust = read_tables(spark, tables_dir, "lookup_requests", "customer_master")
    return joins.batch_customer_lookup(req, cust, strict)


def customer_entitlements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entitlement per requested customer."""
    req, cust = read_tables(spark, tables_dir, "lookup_requests", "customer_master")
    return joins.customer_entitlements(req, cust)


# ---------------------------------------------------------------- charges

def charge_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idempotent charge id of every payment request."""
    return serde.charge_results(read_tables(spark, tables_dir, "charge_requests")[0])


def charge_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payment requests as a ledger: one line per charge, retries folded in, reused keys flagged."""
    return serde.charge_ledger(read_tables(spark, tables_dir, "charge_requests")[0])


def conform_charge_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charge requests cast to the charge-request message with proto3 defaults."""
    return serde.conform(read_tables(spark, tables_dir, "charge_requests")[0], CHARGE_REQUEST_MESSAGE)



# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, over views named after the tables) stating
# what the jobs above return; the test suite compares each job with it.

ORDER_DAY_SQL = ("CASE WHEN regexp_full_match(trim(order_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                 "THEN CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) END")
MONEY_SQL = "CAST({} AS DECIMAL(38,10))"

CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS txn_count,
       sum({MONEY_SQL.format('total_amount')})::DOUBLE AS revenue_total,
       sum({MONEY_SQL.format('total_amount')})::DOUBLE / count(total_amount) AS revenue_mean,
       sum(quantity)::BIGINT AS quantity_total,
       sum({MONEY_SQL.format('rating')})::DOUBLE / count(rating) AS rating_mean
FROM order_records GROUP BY customer_id
"""

CUSTOMER_REVENUE_FILLED_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS txn_count,
       coalesce(sum({MONEY_SQL.format('total_amount')})::DOUBLE, 0) AS revenue_total,
       coalesce(sum({MONEY_SQL.format('total_amount')})::DOUBLE / count(total_amount), 0) AS revenue_mean,
       coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
       coalesce(sum({MONEY_SQL.format('rating')})::DOUBLE / count(rating), 0) AS rating_mean
FROM order_records GROUP BY customer_id ORDER BY customer_id NULLS FIRST
"""

CUSTOMER_REVENUE_REPORT_SQL = f"""
WITH r AS ({CUSTOMER_REVENUE_FILLED_SQL})
SELECT r.*, (SELECT coalesce(sum(txn_count), 0) FROM r)::BIGINT AS total_records,
       (SELECT coalesce(sum({MONEY_SQL.format('revenue_total')}), 0) FROM r)::DOUBLE AS aggregate_total
FROM r ORDER BY customer_id NULLS FIRST
"""

REVENUE_TOTALS_SQL = f"""
SELECT (count(DISTINCT customer_id)
        + coalesce(max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END), 0))::BIGINT AS groups,
       count(*)::BIGINT AS total_records,
       coalesce(sum({MONEY_SQL.format('total_amount')})::DOUBLE, 0) AS aggregate_total
FROM order_records
"""

COUNT_TRANSACTIONS_SQL = "SELECT count(*)::BIGINT AS value FROM order_records"

JOINABLE_CUSTOMER_REVENUE_SQL = f"""
SELECT customer_id, count(*)::BIGINT AS txn_count,
       sum({MONEY_SQL.format('total_amount')})::DOUBLE AS revenue_total,
       sum({MONEY_SQL.format('total_amount')})::DOUBLE / count(total_amount) AS revenue_mean,
       sum(quantity)::BIGINT AS quantity_total,
       sum({MONEY_SQL.format('rating')})::DOUBLE / count(rating) AS rating_mean
FROM order_records o
WHERE EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)
  AND EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
GROUP BY customer_id
"""

SALES_FRAME_SQL = """
SELECT coalesce(total_amount, 0) AS amount,
       coalesce(nullif(payment_mode, ''), 'Unknown') AS payment_method,
       coalesce(nullif(customer_id, ''), 'Unknown') AS customer
FROM order_records
"""

SALES_KPIS_SQL = f"""
WITH s AS ({SALES_FRAME_SQL})
SELECT sum({MONEY_SQL.format('amount')})::DOUBLE AS revenue, count(*)::BIGINT AS orders,
       sum({MONEY_SQL.format('amount')})::DOUBLE / count(*) AS aov,
       count(DISTINCT customer)::BIGINT AS customers
FROM s
"""

PAYMENT_LABEL_SQL = ("CASE upper(trim({0})) WHEN 'UPI' THEN 'UPI (Unified Payments Interface)' "
                     "WHEN 'COD' THEN 'COD (Cash on Delivery)' ELSE {0} END")

PAYMENT_MIX_SQL = f"""
WITH s AS ({SALES_FRAME_SQL}),
g AS (SELECT payment_method, count(*)::BIGINT AS orders,
             sum({MONEY_SQL.format('amount')}) AS rev FROM s GROUP BY payment_method),
t AS (SELECT sum(rev)::DOUBLE AS total FROM g)
SELECT payment_method, {PAYMENT_LABEL_SQL.format('payment_method')} AS label, orders,
       rev::DOUBLE AS revenue,
       CASE WHEN total = 0 THEN 0.0 ELSE 100.0 * rev::DOUBLE / total END AS share_pct,
       rev::DOUBLE / orders AS aov,
       row_number() OVER (ORDER BY rev DESC, payment_method ASC)::INTEGER AS rank
FROM g, t
"""

TOP_CUSTOMERS_SQL = f"""
WITH s AS ({SALES_FRAME_SQL}),
o AS (SELECT sum({MONEY_SQL.format('amount')})::DOUBLE / count(*) AS overall FROM s),
g AS (SELECT customer AS customer_id, count(*)::BIGINT AS orders,
             sum({MONEY_SQL.format('amount')})::DOUBLE AS revenue FROM s GROUP BY customer)
SELECT customer_id, orders, revenue, revenue / orders AS aov,
       CASE WHEN orders >= 5 THEN 'VIP loyalty + personalized repeat-purchase offer'
            WHEN revenue / orders >= overall THEN 'Cross-sell complementary products'
            ELSE 'Retention offer to encourage another purchase' END AS action,
       row_number() OVER (ORDER BY revenue DESC, customer_id ASC)::INTEGER AS rank
FROM g, o ORDER BY revenue DESC, customer_id ASC LIMIT 25
"""

MONETIZATION_REPORT_SQL = f"""
WITH s AS ({SALES_FRAME_SQL}),
k AS (SELECT sum({MONEY_SQL.format('amount')})::DOUBLE AS revenue, count(*) AS n,
             count(DISTINCT customer) AS customers FROM s),
m AS (SELECT payment_method, sum({MONEY_SQL.format('amount')})::DOUBLE AS revenue
      FROM s GROUP BY payment_method),
top AS (SELECT payment_method, revenue FROM m ORDER BY revenue DESC, payment_method ASC LIMIT 1)
SELECT 'Payment-method optimization' AS strategy, payment_method, revenue AS figure_value FROM top
UNION ALL SELECT 'High-value customer retention', NULL, customers::DOUBLE FROM k
UNION ALL SELECT 'Increase order value', NULL, revenue / n FROM k
UNION ALL SELECT 'Real-time high-value conversion', NULL, NULL::DOUBLE
"""

PAYMENT_LABELS_SQL = f"""
SELECT payment_mode, {PAYMENT_LABEL_SQL.format('payment_mode')} AS label
FROM (SELECT DISTINCT payment_mode FROM order_records)
"""

ORDER_DATE_RANGE_SQL = f"""
SELECT min({ORDER_DAY_SQL}) AS min_date, max({ORDER_DAY_SQL}) AS max_date,
       count(*) FILTER (WHERE {ORDER_DAY_SQL} IS NULL)::BIGINT AS unparseable
FROM order_records
"""

PARSE_ORDER_DATES_SQL = f"""
SELECT order_id, order_date AS order_date_text, {ORDER_DAY_SQL} AS order_date FROM order_records
"""

TRANSACTION_VIEW_SQL = """
SELECT coalesce(order_id, '') AS order_id, coalesce(customer_id, '') AS customer_id,
       coalesce(product_id, '') AS product_id, coalesce(order_date, '') AS order_date,
       coalesce(quantity, 0)::BIGINT AS quantity, coalesce(total_amount, 0.0) AS total_amount,
       coalesce(rating, 0.0) AS rating, coalesce(payment_mode, '') AS payment_mode
FROM order_records
"""

CONFORM_CHARGE_REQUESTS_SQL = """
SELECT coalesce(amount_cents, 0)::BIGINT AS amount_cents, coalesce(customer_id, '') AS customer_id,
       coalesce(currency, '') AS currency, coalesce(idempotency_key, '') AS idempotency_key,
       coalesce(delay_ms, 0)::BIGINT AS delay_ms
FROM charge_requests
"""

CHARGE_IDS_SQL = """
WITH n AS (
  SELECT CASE WHEN idempotency_key IS NOT NULL AND idempotency_key <> '' THEN idempotency_key
              ELSE coalesce(customer_id, '') || ':' || coalesce(amount_cents, 0)::VARCHAR END AS name,
         coalesce(amount_cents, 0)::BIGINT AS amount_cents
  FROM charge_requests)
SELECT name, 'CHG-' || upper(substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(name)), 1, 12))
       AS charge_id, amount_cents, 'approved' AS status, 'mock-gateway' AS provider
FROM n
"""

CHARGE_LEDGER_SQL = """
WITH n AS (
  SELECT CASE WHEN idempotency_key IS NOT NULL AND idempotency_key <> '' THEN idempotency_key
              ELSE coalesce(customer_id, '') || ':' || coalesce(amount_cents, 0)::VARCHAR END AS name,
         coalesce(customer_id, '') AS customer_id, coalesce(amount_cents, 0)::BIGINT AS amount_cents,
         coalesce(currency, '') AS currency, received_at
  FROM charge_requests),
r AS (
  SELECT *, row_number() OVER (PARTITION BY name ORDER BY received_at, amount_cents, customer_id, currency) AS rn,
         count(*) OVER (PARTITION BY name) AS requests,
         min(amount_cents) OVER (PARTITION BY name) <> max(amount_cents) OVER (PARTITION BY name)
         OR min(customer_id) OVER (PARTITION BY name) <> max(customer_id) OVER (PARTITION BY name) AS conflict
  FROM n)
SELECT 'CHG-' || upper(substr(sha1(unhex('6ba7b8109dad11d180b400c04fd430c8') || encode(name)), 1, 12)) AS charge_id,
       customer_id, amount_cents, currency, requests, received_at AS first_received_at, conflict
FROM r WHERE rn = 1
"""

PROJECT_CUSTOMER_DIMENSION_SQL = """
SELECT customer_id, customer_name, customer_tier, city AS customer_master_city,
       state AS customer_master_state, age AS customer_master_age,
       age_group AS customer_master_age_group, gender AS customer_master_gender,
       registration_date AS customer_master_registration_date
FROM customer_master
"""

STAR_JOIN_SQL = """
SELECT o.order_id, o.customer_id, o.product_id, o.total_amount, o.city, o.state,
       c.customer_name, c.customer_tier, c.city AS customer_master_city, p.category, p.brand
FROM order_records o JOIN customer_master c ON c.customer_id = o.customer_id
JOIN product_catalog p ON p.product_id = o.product_id
"""

ENRICH_ORDERS_SQL = """
WITH c AS (SELECT customer_id, state, city FROM (
             SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY state, city) AS rn
             FROM customer_master WHERE customer_id IS NOT NULL) WHERE rn = 1),
p AS (SELECT product_id, category, sub_category, brand FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY category, sub_category, brand) AS rn
        FROM product_catalog WHERE product_id IS NOT NULL) WHERE rn = 1)
SELECT o.order_id, o.customer_id, o.product_id, o.total_amount, c.state AS state_customer,
       c.city AS city_customer, p.category, p.sub_category, p.brand
FROM order_records o LEFT JOIN c ON c.customer_id = o.customer_id
LEFT JOIN p ON p.product_id = o.product_id
"""

FOREIGN_KEY_ORPHANS_SQL = """
SELECT 'order_records.customer_id -> customer_master.customer_id' AS relationship,
       count(*)::BIGINT AS orphan_rows, count(*) = 0 AS passed
FROM order_records o
WHERE o.customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT 'order_records.product_id -> product_catalog.product_id', count(*)::BIGINT, count(*) = 0
FROM order_records o
WHERE o.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)
"""

JOIN_AUDIT_SQL = """
WITH oc AS (SELECT o.product_id FROM order_records o JOIN customer_master c ON c.customer_id = o.customer_id),
ocp AS (SELECT 1 FROM oc JOIN product_catalog p ON p.product_id = oc.product_id),
cm AS (SELECT coalesce(max(n), 0) AS m FROM (SELECT count(*) AS n FROM customer_master
                                             WHERE customer_id IS NOT NULL GROUP BY customer_id)),
pm AS (SELECT coalesce(max(n), 0) AS m FROM (SELECT count(*) AS n FROM product_catalog
                                             WHERE product_id IS NOT NULL GROUP BY product_id)),
steps AS (
  SELECT 'customers' AS step, (SELECT count(*) FROM order_records) AS rows_before,
         (SELECT count(*) FROM oc) AS rows_after,
         (SELECT count(*) FROM order_records o WHERE o.customer_id IS NULL OR NOT EXISTS (
            SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)) AS orphans,
         (SELECT m FROM cm) AS max_multiplicity
  UNION ALL
  SELECT 'products', (SELECT count(*) FROM oc), (SELECT count(*) FROM ocp),
         (SELECT count(*) FROM oc WHERE oc.product_id IS NULL OR NOT EXISTS (
            SELECT 1 FROM product_catalog p WHERE p.product_id = oc.product_id)),
         (SELECT m FROM pm))
SELECT step, rows_before::BIGINT AS rows_before, rows_after::BIGINT AS rows_after,
       (rows_after - rows_before)::BIGINT AS difference, orphans::BIGINT AS orphans,
       max_multiplicity::BIGINT AS max_multiplicity,
       rows_after = rows_before AND orphans = 0 AND max_multiplicity <= 1 AS passed
FROM steps
"""

WORKING_DATASET_CHECKS_SQL = """
WITH rel AS (
  SELECT 'customer' AS relationship, (SELECT count(*) FROM order_records) AS fact_rows,
         (SELECT count(*) FROM order_records o JOIN customer_master c ON c.customer_id = o.customer_id)
           AS joined_rows,
         (SELECT count(*) FROM order_records o WHERE o.customer_id IS NULL OR NOT EXISTS (
            SELECT 1 FROM customer_master c WHERE c.customer_id = o.customer_id)) AS orphan_rows,
         (SELECT count(*) FROM (SELECT customer_id FROM customer_master WHERE customer_id IS NOT NULL
                                GROUP BY customer_id HAVING count(*) > 1)) AS duplicate_dimension_keys
  UNION ALL
  SELECT 'product', (SELECT count(*) FROM order_records),
         (SELECT count(*) FROM order_records o JOIN product_catalog p ON p.product_id = o.product_id),
         (SELECT count(*) FROM order_records o WHERE o.product_id IS NULL OR NOT EXISTS (
            SELECT 1 FROM product_catalog p WHERE p.product_id = o.product_id)),
         (SELECT count(*) FROM (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL
                                GROUP BY product_id HAVING count(*) > 1)))
SELECT relationship, fact_rows::BIGINT AS fact_rows, joined_rows::BIGINT AS joined_rows,
       orphan_rows::BIGINT AS orphan_rows, duplicate_dimension_keys::BIGINT AS duplicate_dimension_keys,
       joined_rows = fact_rows AND orphan_rows = 0 AND duplicate_dimension_keys = 0 AS passed
FROM rel
"""

LOOKUP_DIMENSION_SQL = """
SELECT customer_id, customer_name, city, state, customer_tier FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id
                               ORDER BY city, state, customer_name, customer_tier) AS rn
  FROM customer_master WHERE customer_id IS NOT NULL) WHERE rn = 1
"""

BATCH_CUSTOMER_LOOKUP_SQL = f"""
WITH c AS ({LOOKUP_DIMENSION_SQL}),
r AS (SELECT request_id, unnest(customer_ids) AS customer_id,
             generate_subscripts(customer_ids, 1) - 1 AS position
      FROM lookup_requests WHERE method IN ('GetCustomer', 'BatchGetCustomers'))
SELECT r.request_id, r.position::INTEGER AS position, r.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       coalesce(c.customer_name, '') AS customer_name, coalesce(c.city, '') AS city,
       coalesce(c.state, '') AS state, coalesce(c.customer_tier, '') AS customer_tier
FROM r LEFT JOIN c ON c.customer_id = r.customer_id
"""

CUSTOMER_ENTITLEMENTS_SQL = f"""
WITH c AS ({LOOKUP_DIMENSION_SQL}),
r AS (SELECT request_id, unnest(customer_ids) AS customer_id,
             generate_subscripts(customer_ids, 1) - 1 AS position
      FROM lookup_requests WHERE method = 'GetEntitlement')
SELECT r.request_id, r.position::INTEGER AS position, r.customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       CASE WHEN c.customer_id IS NULL THEN ''
            WHEN c.customer_tier IS NULL OR c.customer_tier = '' THEN 'Standard'
            ELSE c.customer_tier END AS tier,
       c.customer_id IS NOT NULL AS active
FROM r LEFT JOIN c ON c.customer_id = r.customer_id
"""

CUSTOMER_LOOKUP_SQL = f"""
WITH c AS ({LOOKUP_DIMENSION_SQL})
SELECT 'CUST00000007' AS customer_id,
       CASE WHEN c.customer_id IS NULL THEN 'NOT_FOUND' ELSE 'OK' END AS status,
       coalesce(c.customer_name, '') AS customer_name, coalesce(c.city, '') AS city,
       coalesce(c.state, '') AS state, coalesce(c.customer_tier, '') AS customer_tier
FROM (SELECT 1) LEFT JOIN c ON c.customer_id = 'CUST00000007'
"""

TABLE_COLUMNS = {"customer_master": 15, "product_catalog": 13, "order_records": 21,
                 "sale_event_log": 5, "consumer_commits": 4, "audit_trail": 6,
                 "charge_requests": 6, "lookup_requests": 4}

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*)::BIGINT AS rows, {n}::INTEGER AS columns, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows "
    f"FROM {t}" for t, n in TABLE_COLUMNS.items())

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{k}' AS key_column, "
    f"(SELECT count(DISTINCT {k}) FROM {t})::BIGINT AS distinct_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1))::BIGINT "
    f"AS repeated_keys, (SELECT count(*) FROM {t} WHERE {k} IS NULL)::BIGINT AS null_keys, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) = 0 AS unique"
    for t, k in PRIMARY_KEYS.items())

DATABASE_VALIDATION_SQL = """
WITH c AS (
  SELECT 'customer_master' AS table_name, (SELECT count(*) FROM customer_master) AS rows, 40000 AS expected_rows
  UNION ALL SELECT 'product_catalog', (SELECT count(*) FROM product_catalog), 2000
  UNION ALL SELECT 'order_records', (SELECT count(*) FROM order_records), 250000)
SELECT table_name, rows::BIGINT AS rows, expected_rows::BIGINT AS expected_rows,
       CASE WHEN rows = expected_rows THEN 'PASS' ELSE 'CHECK' END AS status,
       CASE WHEN bool_and(rows = expected_rows) OVER () THEN 'PASS' ELSE 'CHECK' END AS overall
FROM c
"""


def _skew_sql(table: str, column: str, label: str) -> str:
    return f"""
SELECT '{label}' AS key_name, count(*)::BIGINT AS distinct_keys, min(n)::BIGINT AS min_rows,
       median(n)::DOUBLE AS median_rows, max(n)::BIGINT AS max_rows,
       (sum(n) / count(*))::DOUBLE AS mean_rows, (max(n) / min(n))::DOUBLE AS skew_ratio,
       (SELECT k FROM (SELECT CAST({column} AS VARCHAR) AS k, count(*) AS n FROM {table} GROUP BY 1)
        ORDER BY n DESC, k ASC NULLS FIRST LIMIT 1) AS largest_key
FROM (SELECT CAST({column} AS VARCHAR) AS k, count(*) AS n FROM {table} GROUP BY 1)"""


PARTITION_STRATEGY_REPORT_SQL = "SELECT *, key_name = 'customer_id' AS chosen FROM (" + \
    "\nUNION ALL".join(_skew_sql("order_records", c, c)
                       for c in ("customer_id", "product_id", "state")) + ")"

KEY_SKEW_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, * RENAME (key_name AS key_column) FROM ({_skew_sql(t, c, c)})"
    for t, c in (("order_records", "customer_id"), ("sale_event_log", "key")))

VALIDATE_AGGREGATE_SQL = f"""
WITH r AS ({JOINABLE_CUSTOMER_REVENUE_SQL}), b AS ({CUSTOMER_REVENUE_SQL}),
j AS (SELECT r.txn_count AS l1, b.txn_count AS r1, r.revenue_total AS l2, b.revenue_total AS r2,
             r.revenue_mean AS l3, b.revenue_mean AS r3, r.quantity_total AS l4, b.quantity_total AS r4,
             r.rating_mean AS l5, b.rating_mean AS r5
      FROM r FULL OUTER JOIN b ON r.customer_id IS NOT DISTINCT FROM b.customer_id),
s AS (SELECT count(*) FILTER (WHERE l1 IS NULL OR r1 IS NULL) AS one_sided,
             max(abs(r2)) AS scale,
             coalesce(max(abs(l1 - r1)), 0)::DOUBLE AS d1, coalesce(max(abs(l2 - r2)), 0)::DOUBLE AS d2,
             coalesce(max(abs(l3 - r3)), 0)::DOUBLE AS d3, coalesce(max(abs(l4 - r4)), 0)::DOUBLE AS d4,
             coalesce(max(abs(l5 - r5)), 0)::DOUBLE AS d5,
             count(*) FILTER (WHERE l1 IS NOT NULL AND r1 IS NOT NULL AND (l3 IS NULL) <> (r3 IS NULL)) AS n3,
             count(*) FILTER (WHERE l1 IS NOT NULL AND r1 IS NOT NULL AND (l2 IS NULL) <> (r2 IS NULL)) AS n2,
             count(*) FILTER (WHERE l1 IS NOT NULL AND r1 IS NOT NULL AND (l5 IS NULL) <> (r5 IS NULL)) AS n5
      FROM j),
m AS (SELECT 'txn_count' AS metric, d1 AS max_abs_diff, one_sided AS mismatched_keys, 0.0 AS allowed FROM s
      UNION ALL SELECT 'revenue_total', d2, one_sided + n2, greatest(1e-6, 1e-12 * coalesce(scale, 0)) FROM s
      UNION ALL SELECT 'revenue_mean', d3, one_sided + n3, 1e-6 FROM s
      UNION ALL SELECT 'quantity_total', d4, one_sided, 0.0 FROM s
      UNION ALL SELECT 'rating_mean', d5, one_sided + n5, 1e-6 FROM s)
SELECT metric, max_abs_diff, mismatched_keys::BIGINT AS mismatched_keys, allowed::DOUBLE AS allowed,
       mismatched_keys = 0 AND max_abs_diff <= allowed AS passed
FROM m
"""

LIST_TRANSACTIONS_SQL = f"""
SELECT * FROM ({TRANSACTION_VIEW_SQL}) ORDER BY order_id LIMIT 100
"""


def database_revenue_extract(spark: SparkSession, url: str, table: str = "public.order_records",
                             key: str = "customer_id", slices: int = 8, push_down: bool = False,
                             properties: dict[str, str] | None = None) -> DataFrame:
    """Null-filled customer revenue over the sales table of a relational database.

    By default the table is read in ``slices`` parallel JDBC queries (text
    keys split by a database hash of ``key``) and aggregated in Spark; with
    ``push_down`` the database runs the aggregate and only one row per
    customer crosses the wire.  Credentials come from the environment
    (``DB_USER``, ``DB_PASSWORD``) unless ``properties`` are given.
    """
    props = properties if properties is not None else jdbc.credentials_from_env()
    if push_down:
        rows = jdbc.read_jdbc_query(spark, url, jdbc.CUSTOMER_REVENUE_FILLED_DB_SQL.format(table=table), props)
        return rows.select(
            "customer_id", F.col("txn_count").cast("long"), F.col("revenue_total").cast("double"),
            F.col("revenue_mean").cast("double"), F.col("quantity_total").cast("long"),
            F.col("rating_mean").cast("double")).orderBy(F.col("customer_id").asc_nulls_first())
    sales = jdbc.read_jdbc_table(spark, url, table, props, predicates=jdbc.hash_slices(key, slices))
    return metrics.customer_revenue_filled(sales.select(
        "customer_id", F.col("total_amount").cast("double"), F.col("quantity").cast("long"),
        F.col("rating").cast("double")))

INGEST_ORDER_RECORDS_SQL = f"""
SELECT order_id, customer_id, product_id, {ORDER_DAY_SQL} AS order_date, quantity, total_amount,
       payment_mode, rating
FROM order_records
WHERE trim(coalesce(order_id, '')) <> '' AND trim(coalesce(customer_id, '')) <> ''
  AND {ORDER_DAY_SQL} IS NOT NULL AND total_amount IS NOT NULL AND NOT isnan(total_amount)
"""

PARSE_AMOUNTS_SQL = """
SELECT order_id, CAST(total_amount AS VARCHAR) AS amount_text, coalesce(total_amount, 0.0) AS amount
FROM order_records
"""

PROFILE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{role}' AS role, count(*)::BIGINT AS rows, {TABLE_COLUMNS[t]}::INTEGER AS columns, "
    f"(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})))::BIGINT AS duplicate_rows, "
    f"'{k}' AS primary_key, "
    f"(SELECT count(*) FROM (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)) = 0 AS primary_key_unique, "
    f"count(*) FILTER (WHERE {k} IS NULL)::BIGINT AS primary_key_nulls FROM {t}"
    for t, (role, k) in SOURCE_ROLES.items())


def _column_profile_sql() -> str:
    parts = []
    for table, schema in TABLES.items():
        for i, f in enumerate(schema.fields, start=1):
            c = f'"{f.name}"'
            null = f"{c} IS NULL" + (f" OR isnan({c})" if f.dataType.simpleString() == "double" else "")
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, {i}::INTEGER AS ordinal, "
                         f"'{quality.type_name(f.dataType)}' AS data_type, "
                         f"count(*) FILTER (WHERE {null})::BIGINT AS null_count FROM {table}")
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _column_profile_sql()


def source_eligibility(spark: SparkSession, tables_dir: str, min_rows: int = 50000) -> DataFrame:
    """Checks of whether the source tables support the star-schema analyses, with their figures."""
    return quality.star_schema_checks(*_star(spark, tables_dir), min_rows=min_rows)


def _relationship_sql(name: str, key: str, dimension: str) -> str:
    parents = f"(SELECT {key}, count(*) AS copies FROM {dimension} WHERE {key} IS NOT NULL GROUP BY {key})"
    known = f"(SELECT count(*) AS n FROM order_records WHERE {key} IN (SELECT {key} FROM {dimension}) GROUP BY {key})"
    return f"""
SELECT '{name} keys repeated' AS "check", coalesce(sum(copies - 1), 0) = 0 AS passed,
       coalesce(sum(copies - 1), 0)::BIGINT AS measured, '0' AS wanted FROM {parents}
UNION ALL
SELECT 'orders without {name}', count(*) = 0, count(*), '0' FROM order_records o
WHERE NOT EXISTS (SELECT 1 FROM {dimension} d WHERE d.{key} = o.{key})
UNION ALL
SELECT 'orders of the busiest {name}', coalesce(max(n), 0) > 1, coalesce(max(n), 0), 'over 1' FROM {known}"""


SOURCE_ELIGIBILITY_SQL = f"""{_relationship_sql('customer', 'customer_id', 'customer_master')}
UNION ALL {_relationship_sql('product', 'product_id', 'product_catalog')}
UNION ALL
SELECT 'orders with a readable date', count({ORDER_DAY_SQL}) > 0, count({ORDER_DAY_SQL}), 'over 0' FROM order_records
UNION ALL
SELECT 'orders', count(*) >= 50000, count(*), 'at least 50000' FROM order_records
"""


CROSS_SELL_PRODUCTS_SQL = """
WITH p AS (SELECT DISTINCT customer_id, product_id FROM order_records WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
b AS (SELECT product_id, count(*) AS buyers FROM p GROUP BY product_id),
c AS (SELECT x.product_id, y.product_id AS other_product_id, count(*) AS common_buyers
      FROM p x JOIN p y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_buyers DESC, other_product_id) AS rank FROM c)
SELECT r.product_id, other_product_id, rank::INTEGER AS rank, common_buyers, 100.0::DOUBLE * common_buyers / b.buyers AS share_pct,
       common_buyers::DOUBLE * (SELECT count(DISTINCT customer_id) FROM order_records) / (b.buyers::DOUBLE * o.buyers) AS lift
FROM r JOIN b USING (product_id) JOIN b o ON o.product_id = other_product_id WHERE rank <= 10
"""
