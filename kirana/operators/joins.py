"""Star join, enrichment, join checks and customer lookups.

Dimension sides are left to the planner: Spark broadcasts them when its size
estimate is under ``spark.sql.autoBroadcastJoinThreshold`` and adaptive
execution switches at run time; larger dimensions join by sort-merge, where
skew-join splitting covers the hot customer.  Checks count with key-level
aggregates on both sides first, so the fact table is reduced to one row per
key before anything is joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATUS_OK = "OK"
STATUS_NOT_FOUND = "NOT_FOUND"
DEFAULT_TIER = "Standard"

# Customer columns renamed for the star join so the sale's own survive.
CUSTOMER_CLASHES = ["city", "state", "age", "age_group", "gender", "registration_date"]
CUSTOMER_PREFIX = "customer_master_"


def first_per_key(dim: DataFrame, key: str, order: Sequence[str],
                  keep: Sequence[str] = ()) -> DataFrame:
    """One row per key: the one with the smallest ``order`` values (ties by ``keep``).

    The key is taken from the chosen row, not from the grouping, so a join on
    it deals these rows out anew: adaptive execution only splits a hot key's
    partition when the join reads both sides straight from a shuffle.
    """
    cols = [key, *order, *[c for c in keep if c not in order]]
    best = dim.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(*[F.col(c) for c in cols])).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def known_rows(facts: DataFrame, dimension: DataFrame, key: str, parts: int = 32) -> DataFrame:
    """The rows of ``facts`` whose key the dimension has.

    Each key's rows are dealt out to ``parts`` tasks and the dimension's keys
    go to all of them, so a key with very many rows fills no task.  The
    keys are dealt out as well, never broadcast: the planner takes them for
    as few as before they were repeated.
    """
    salted = facts.withColumn("_part", (F.monotonically_increasing_id() % parts).cast("int"))
    keys = dimension.select(key).distinct().select(key, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part"))
    return salted.join(keys.hint("merge"), [key, "_part"], "left_semi").drop("_part")


def project_customer_dimension(customers: DataFrame) -> DataFrame:
    """Customer columns for the star join, the six clashing ones prefixed."""
    return customers.select(
        "customer_id", "customer_name", "customer_tier",
        *[F.col(c).alias(CUSTOMER_PREFIX + c) for c in CUSTOMER_CLASHES])


def star_join(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Orders inner-joined to customers, then products; repeated dimension keys multiply."""
    cust = customers.select("customer_id", "customer_name", "customer_tier",
                            F.col("city").alias(CUSTOMER_PREFIX + "city"))
    prod = products.select("product_id", "category", "brand")
    joined = (orders.select("order_id", "customer_id", "product_id", "total_amount", "city", "state")
              .join(cust, "customer_id").join(prod, "product_id"))
    return joined.select("order_id", "customer_id", "product_id", "total_amount", "city", "state",
                         "customer_name", "customer_tier", CUSTOMER_PREFIX + "city",
                         "category", "brand")


def working_dataset(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order column, the projected customer columns and every product column."""
    return (orders.join(project_customer_dimension(customers), "customer_id")
            .join(products, "product_id"))


def enrich_orders(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Left-join customer state/city and product category/sub-category/brand to every order.

    A repeated dimension key contributes one row (smallest attributes), so no
    order is lost or repeated; unknown and null keys get null attributes.
    """
    cust = first_per_key(customers, "customer_id", ["state", "city"]).select(
        "customer_id", F.col("state").alias("state_customer"), F.col("city").alias("city_customer"))
    prod = first_per_key(products, "product_id", ["category", "sub_category", "brand"])
    return (orders.select("order_id", "customer_id", "product_id", "total_amount")
            .join(cust, "customer_id", "left").join(prod, "product_id", "left")
            .select("order_id", "customer_id", "product_id", "total_amount", "state_customer",
                    "city_customer", "category", "sub_category", "brand"))


def _key_counts(df: DataFrame, key: str, name: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def join_audit(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Row counts, orphans and key multiplicity of both star-join steps.

    Orders are first reduced to counts per (customer, product) pair and each
    dimension to counts per key; the step counts are sums of products of
    those counts.
    """
    pairs = orders.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    mc = _key_counts(customers.where(F.col("customer_id").isNotNull()), "customer_id", "mc")
    mp = _key_counts(products.where(F.col("product_id").isNotNull()), "product_id", "mp")
    j = pairs.join(mc, "customer_id", "left").join(mp, "product_id", "left")
    after_c = F.col("n") * F.coalesce(F.col("mc"), F.lit(0))
    sums = j.agg(
        F.sum("n").alias("c_before"),
        F.sum(after_c).alias("c_after"),
        F.sum(F.when(F.col("mc").isNull(), F.col("n")).otherwise(0)).alias("c_orphans"),
        F.sum(after_c * F.coalesce(F.col("mp"), F.lit(0))).alias("p_after"),
        F.sum(F.when(F.col("mp").isNull(), after_c).otherwise(0)).alias("p_orphans"))
    max_c = mc.agg(F.max("mc")).scalar()
    max_p = mp.agg(F.max("mp")).scalar()
    rows = F.array(
        F.struct(F.lit("customers").alias("step"), F.col("c_before").alias("rows_before"),
                 F.col("c_after").alias("rows_after"), F.col("c_orphans").alias("orphans"),
                 max_c.alias("max_multiplicity")),
        F.struct(F.lit("products").alias("step"), F.col("c_after").alias("rows_before"),
                 F.col("p_after").alias("rows_after"), F.col("p_orphans").alias("orphans"),
                 max_p.alias("max_multiplicity")))
    out = sums.select(F.inline(rows))
    out = out.select(
        "step",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["rows_before", "rows_after"]],
        (F.coalesce(F.col("rows_after"), F.lit(0)) - F.coalesce(F.col("rows_before"), F.lit(0))
         ).cast("long").alias("difference"),
        F.coalesce(F.col("orphans"), F.lit(0)).cast("long").alias("orphans"),
        F.coalesce(F.col("max_multiplicity"), F.lit(0)).cast("long").alias("max_multiplicity"))
    return out.withColumn("passed", (F.col("difference") == 0) & (F.col("orphans") == 0)
                          & (F.col("max_multiplicity") <= 1))


def relationship_checks(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per relationship: fact rows, inner-join rows, orphans and repeated dimension keys."""
    parts = []
    for name, key, dim in (("customer", "customer_id", customers),
                           ("product", "product_id", products)):
        fact = _key_counts(orders, key, "n")
        dk = _key_counts(dim.where(F.col(key).isNotNull()), key, "m")
        stats = fact.join(dk, key, "left").agg(
            F.sum("n").alias("fact_rows"),
            F.sum(F.col("n") * F.coalesce(F.col("m"), F.lit(0))).alias("joined_rows"),
            F.sum(F.when(F.col("m").isNull(), F.col("n")).otherwise(0)).alias("orphan_rows"))
        dups = dk.agg(F.count_if(F.col("m") > 1).alias("d")).scalar()
        parts.append(stats.select(F.lit(name).alias("relationship"), "*",
                                  dups.alias("duplicate_dimension_keys")))
    out = parts[0].unionByName(parts[1])
    out = out.select("relationship", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                                       ["fact_rows", "joined_rows", "orphan_rows",
                                        "duplicate_dimension_keys"]])
    return out.withColumn("passed", (F.col("joined_rows") == F.col("fact_rows"))
                          & (F.col("orphan_rows") == 0) & (F.col("duplicate_dimension_keys") == 0))


def foreign_key_orphans(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per relationship, order rows whose key is null or matches no dimension key."""
    parts = []
    for label, key, dim in (
            ("order_records.customer_id -> customer_master.customer_id", "customer_id", customers),
            ("order_records.product_id -> product_catalog.product_id", "product_id", products)):
        fact = _key_counts(orders, key, "n")
        keys = dim.select(key).where(F.col(key).isNotNull()).distinct()
        orphans = fact.join(keys, key, "left_anti").agg(F.sum("n").alias("o"))
        parts.append(orphans.select(F.lit(label).alias("relationship"),
                                    F.coalesce(F.col("o"), F.lit(0)).cast("long").alias("orphan_rows")))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("passed", F.col("orphan_rows") == 0)


# ------------------------------------------------------------------- lookups

def lookup_dimension(customers: DataFrame) -> DataFrame:
    """Customers for lookups: one row per id, the smallest (city, state) when repeated."""
    return first_per_key(customers, "customer_id", ["city", "state"],
                         ["customer_name", "customer_tier"])


def explode_requests(requests: DataFrame, methods: Sequence[str]) -> DataFrame:
    """One row per requested id, with its position in the request's list."""
    return requests.where(F.col("method").isin(list(methods))).select(
        "request_id", F.posexplode("customer_ids").alias("position", "customer_id"))


def _empty_if_null(name: str):
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def resolve_customers(asked: DataFrame, customers: DataFrame, strict: bool = False) -> DataFrame:
    """Attach name, city, state and tier to requested ids; unknown ids are NOT_FOUND."""
    dim = lookup_dimension(customers).withColumn("_found", F.lit(True))
    j = asked.join(dim, "customer_id", "left")
    status = F.when(F.col("_found"), F.lit(STATUS_OK)).otherwise(F.lit(STATUS_NOT_FOUND))
    if strict:
        status = F.when(F.col("_found"), F.lit(STATUS_OK)).otherwise(F.raise_error(
            F.concat(F.lit("unknown customer id in lookup: '"),
                     F.coalesce(F.col("customer_id"), F.lit("null")), F.lit("'"))))
    return j.withColumn("status", status)


def customer_lookup(customers: DataFrame, customer_id: str) -> DataFrame:
    """One customer by exact id: name, city, state and tier, or NOT_FOUND."""
    asked = customers.sparkSession.range(1).select(F.lit(customer_id).alias("customer_id"))
    j = resolve_customers(asked, customers.where(F.col("customer_id") == F.lit(customer_id)))
    return j.select("customer_id", "status", *[_empty_if_null(c) for c in
                                               ["customer_name", "city", "state", "customer_tier"]])


def batch_customer_lookup(requests: DataFrame, customers: DataFrame,
                          strict: bool = False) -> DataFrame:
    """Bulk lookups keeping request order and repeats; ``strict`` fails on an unknown id."""
    asked = explode_requests(requests, ["GetCustomer", "BatchGetCustomers"])
    j = resolve_customers(asked, customers, strict)
    return j.select("request_id", F.col("position").cast("int").alias("position"), "customer_id",
                    "status", *[_empty_if_null(c) for c in
                                ["customer_name", "city", "state", "customer_tier"]])


def customer_entitlements(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Tier per requested customer (Standard when blank), active unless NOT_FOUND."""
    asked = explode_requests(requests, ["GetEntitlement"])
    j = resolve_customers(asked, customers)
    found = F.col("status") == F.lit(STATUS_OK)
    tier = F.when(~found, F.lit("")).when(
        F.col("customer_tier").isNull() | (F.col("customer_tier") == ""), F.lit(DEFAULT_TIER)
    ).otherwise(F.col("customer_tier"))
    return j.select("request_id", F.col("position").cast("int").alias("position"), "customer_id",
                    "status", tier.alias("tier"), found.alias("active"))
