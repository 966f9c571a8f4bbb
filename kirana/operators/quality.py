"""Profiles and data-quality checks: sizes, duplicates, keys, nulls, dates and skew.

Each check returns a small report DataFrame; :func:`require` turns a failed
report into an error, kept separate so an unused check column can never be
optimised away.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kirana.functions.ids import hash_partition
from kirana.functions.parsing import parse_date


def require(report: DataFrame, passed: str = "passed", what: str = "check") -> DataFrame:
    """Raise when any report row has ``passed`` false; returns the report otherwise."""
    failing = report.where(~F.col(passed)).limit(20).collect()
    if failing:
        raise AssertionError(f"{what} failed: {[r.asDict() for r in failing]}")
    return report


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_fingerprint(df: DataFrame) -> list[Column]:
    """Two 64-bit hashes of a row that take different courses from the first column on.

    A hash leaves nulls out, so each column's null flag is hashed too, and
    nested values are hashed as JSON text.
    """
    nested = (T.ArrayType, T.MapType, T.StructType)
    values = [F.to_json(F.struct(f"`{f.name}`")) if isinstance(f.dataType, nested) else F.col(f"`{f.name}`") for f in df.schema.fields]
    nulls = [F.col(f"`{name}`").isNull() for name in df.columns]
    return [F.xxhash64(F.lit(seed), *values, *nulls).alias(f"_hash{seed}") for seed in (1, 2)]


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, columns and duplicate rows (copies beyond the first) of each table.

    Rows are compared by a 128-bit fingerprint of all columns (nulls equal
    nulls, list columns included), so whole rows are never shuffled.
    """
    parts = []
    for name, df in tables.items():
        g = df.groupBy(*row_fingerprint(df)).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(g.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                           F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long")
                           .alias("duplicate_rows"))
                     .select(F.lit(name).alias("table_name"), "rows",
                             F.lit(len(df.columns)).cast("int").alias("columns"), "duplicate_rows"))
    return _union(parts)


def type_name(data_type: T.DataType) -> str:
    """Spark's simple type name; zone-free timestamps are reported as ``timestamp``."""
    return "timestamp" if isinstance(data_type, T.TimestampNTZType) else data_type.simpleString()


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type and null count (NaN included for doubles) of every column, in one pass per table."""
    parts = []
    for name, df in tables.items():
        counts = []
        for f in df.schema.fields:
            null = F.col(f.name).isNull()
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                null = null | F.isnan(f.name)
            counts.append(F.struct(F.lit(f.name).alias("column_name"),
                                   F.count_if(null).cast("long").alias("null_count")))
        meta = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                                  F.lit(i + 1).alias("ordinal"),
                                  F.lit(type_name(f.dataType)).alias("data_type"))
                         for i, f in enumerate(df.schema.fields)])
        agg = df.agg(F.array(*counts).alias("c"))
        rows = agg.select(F.inline("c")).join(
            df.sparkSession.range(1).select(F.inline(meta)), "column_name")
        parts.append(rows.select(F.lit(name).alias("table_name"), "column_name",
                                 F.col("ordinal").cast("int"), "data_type", "null_count"))
    return _union(parts)


def primary_key_check(tables: dict[str, DataFrame], keys: dict[str, str]) -> DataFrame:
    """Distinct, repeated and null key values of each table's declared key."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        g = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        agg = g.agg(
            F.count_if(F.col(key).isNotNull()).cast("long").alias("distinct_keys"),
            F.count_if(F.col("_n") > 1).cast("long").alias("repeated_keys"),
            F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0))
            .cast("long").alias("null_keys"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                                "distinct_keys", "repeated_keys", "null_keys",
                                (F.col("repeated_keys") == 0).alias("unique")))
    return _union(parts)


def source_table_profile(tables: dict[str, DataFrame], roles: dict[str, tuple[str, str]]) -> DataFrame:
    """Size, duplicates and key health of each source table, with its role and key."""
    sizes = table_profile(tables)
    keys = primary_key_check(tables, {n: roles[n][1] for n in tables})
    role_rows = [(n, roles[n][0]) for n in tables]
    spark = next(iter(tables.values())).sparkSession
    role_df = spark.createDataFrame(role_rows, "table_name string, role string")
    out = sizes.join(keys, "table_name").join(F.broadcast(role_df), "table_name")
    return out.select("table_name", "role", "rows", "columns", "duplicate_rows",
                      F.col("key_column").alias("primary_key"),
                      F.col("unique").alias("primary_key_unique"),
                      F.col("null_keys").alias("primary_key_nulls"))


def date_range(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Earliest and latest parsed date and the count of null or unparseable values."""
    d = parse_date(F.col(column))
    return df.agg(F.min(d).alias("min_date"), F.max(d).alias("max_date"),
                  F.count_if(d.isNull()).cast("long").alias("unparseable"))


def row_count_check(spark: SparkSession, tables: dict[str, DataFrame],
                    expected: dict[str, int] | None = None, minimum: int | None = None) -> DataFrame:
    """Row count of each table against its expected size (PASS or CHECK), and overall.

    With ``expected`` a table passes at exactly its expected rows; with
    ``minimum`` instead, at that many rows or more.  A table that cannot be
    read fails the job rather than giving a row.
    """
    counts = _union([df.agg(F.count(F.lit(1)).cast("long").alias("rows"))
                     .select(F.lit(n).alias("table_name"), "rows") for n, df in tables.items()])
    if expected is not None:
        exp = spark.createDataFrame([(n, int(expected[n])) for n in tables],
                                    "table_name string, expected_rows long")
        j = counts.join(F.broadcast(exp), "table_name")
        ok = F.col("rows") == F.col("expected_rows")
    else:
        j = counts.withColumn("expected_rows", F.lit(int(minimum or 0)).cast("long"))
        ok = F.col("rows") >= F.col("expected_rows")
    j = j.withColumn("status", F.when(ok, F.lit("PASS")).otherwise(F.lit("CHECK")))
    every = Window.partitionBy()  # one row per table
    overall = F.when(F.bool_and(F.col("status") == "PASS").over(every), F.lit("PASS")).otherwise(F.lit("CHECK"))
    return j.select("table_name", "rows", "expected_rows", "status", overall.alias("overall"))


def key_skew(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows-per-key distribution of each candidate key, in one scan.

    Grouping sets give the group sizes of all candidates from one shuffle;
    null is a key value.  Median is exact (mean of the two middle sizes when
    even); ``largest_key`` breaks ties by the smallest key.
    """
    keys = list(keys)
    as_text = df.select(*[F.col(k).cast("string").alias(k) for k in keys])
    sizes = as_text.groupingSets([[k] for k in keys], *keys).agg(
        F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_gid"))
    # grouping_id has a 0 bit for the key being grouped
    width = len(keys)
    which = F.lit(None).cast("string")
    value = F.lit(None).cast("string")
    for i, k in enumerate(keys):
        gid = (1 << width) - 1 - (1 << (width - 1 - i))
        which = F.when(F.col("_gid") == gid, F.lit(k)).otherwise(which)
        value = F.when(F.col("_gid") == gid, F.col(k)).otherwise(value)
    sizes = sizes.select(which.alias("key_name"), value.alias("key"), "n")
    return sizes.groupBy("key_name").agg(
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
        F.min("n").cast("long").alias("min_rows"),
        F.median("n").cast("double").alias("median_rows"),
        F.max("n").cast("long").alias("max_rows"),
        (F.sum("n") / F.count(F.lit(1))).cast("double").alias("mean_rows"),
        (F.max("n") / F.min("n")).cast("double").alias("skew_ratio"),
        F.min_by("key", F.struct((-F.col("n")).alias("n"), F.col("key").alias("k")))
        .alias("largest_key"))


def partition_balance(df: DataFrame, key: str, partitions: int = 4) -> DataFrame:
    """Rows per Spark hash partition of ``key``, empty partitions included."""
    spark = df.sparkSession
    counts = df.groupBy(hash_partition(F.col(key), partitions).alias("partition")).agg(
        F.count(F.lit(1)).alias("rows"))
    slots = spark.range(partitions).select(F.col("id").cast("int").alias("partition"))
    j = slots.join(counts, "partition", "left").select(
        "partition", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))
    every = Window.partitionBy()  # one row per partition slot: bounded by ``partitions``
    even = F.sum("rows").over(every).cast("double") / F.lit(float(partitions))
    return j.select(
        "partition", "rows",
        F.round(even, 2).alias("even_share"),
        F.round(F.try_divide(F.col("rows").cast("double"), even), 4).alias("ratio_to_even"),
    ).orderBy("partition")


def shard_balance(events: DataFrame, shards: int = 4, shard_col: str = "shard") -> DataFrame:
    """Events per shard, percent share, percent off the even share and max/min skew."""
    spark = events.sparkSession
    counts = events.groupBy(F.col(shard_col).alias("shard")).agg(F.count(F.lit(1)).alias("events"))
    slots = spark.range(shards).select(F.col("id").cast("int").alias("shard"))
    j = slots.join(counts, "shard", "left").select(
        "shard", F.coalesce(F.col("events"), F.lit(0)).cast("long").alias("events"))
    every = Window.partitionBy()  # one row per shard slot: bounded by ``shards``
    total = F.sum("events").over(every).cast("double")
    nonempty = F.when(F.col("events") > 0, F.col("events"))
    skew = F.coalesce(F.max(nonempty).over(every) / F.min(nonempty).over(every), F.lit(0.0))
    even = total / F.lit(float(shards))
    return j.select(
        "shard", "events",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("events"), total), F.lit(0.0)).alias("share_pct"),
        F.coalesce(F.try_divide(F.lit(100.0) * (F.col("events") - even), even), F.lit(0.0))
        .alias("off_even_pct"),
        skew.cast("double").alias("skew"),
    ).orderBy("shard")


def star_schema_checks(orders: DataFrame, customers: DataFrame, products: DataFrame,
                       min_rows: int = 50000) -> DataFrame:
    """``check, passed, measured, wanted``: can the tables carry the star-schema analyses?

    One row per check with the figure behind its verdict: rows of a dimension
    beyond the first of their key, orders without a parent, orders of the busiest
    known parent (for the customer and the product relationship), order dates that can be
    read, and orders in all.  Each relationship is read once.
    """
    def row(name: str, measured: Column, passed: Column, wanted: str) -> Column:
        return F.struct(F.lit(name).alias("check"), passed.alias("passed"),
                        measured.cast("long").alias("measured"), F.lit(wanted).alias("wanted"))

    def rows(df: DataFrame, *checks: Column) -> DataFrame:
        return df.select(F.inline(F.array(*checks)))

    parts = []
    for name, key, dimension in (("customer", "customer_id", customers), ("product", "product_id", products)):
        parents = dimension.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
        linked = orders.groupBy(key).agg(F.count(F.lit(1)).alias("orders")).join(parents, key, "full")
        seen = linked.agg(
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
            F.coalesce(F.sum(F.when(F.col("copies").isNull(), F.col("orders"))), F.lit(0)).alias("orphans"),
            F.coalesce(F.max(F.when(F.col("copies").isNotNull(), F.col("orders"))), F.lit(0)).alias("busiest"))
        parts.append(rows(seen, row(f"{name} keys repeated", F.col("repeated"), F.col("repeated") == 0, "0"),
                          row(f"orders without {name}", F.col("orphans"), F.col("orphans") == 0, "0"),
                          row(f"orders of the busiest {name}", F.col("busiest"), F.col("busiest") > 1, "over 1")))
    facts = orders.agg(F.count(parse_date(F.col("order_date"))).alias("dated"), F.count(F.lit(1)).alias("orders"))
    parts.append(rows(facts, row("orders with a readable date", F.col("dated"), F.col("dated") > 0, "over 0"),
                      row("orders", F.col("orders"), F.col("orders") >= min_rows, f"at least {min_rows}")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
