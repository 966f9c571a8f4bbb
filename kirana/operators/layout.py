"""Tables stored in key order in parts of equal size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.operators.ordering import row_positions


def balanced_parts(df: DataFrame, key: str, parts: int) -> DataFrame:
    """Every row with its ``part`` (0 to ``parts`` - 1): parts follow ``key``, null first, and differ by one row at most.

    Rows are dealt by their position in key order, so a key with more rows
    than a part holds goes on in the next ones.
    """
    if parts < 1:
        raise ValueError(f"parts must be positive, not {parts}")
    placed = row_positions(df, [F.col(key).asc_nulls_first()], out="_position")
    rows = df.agg(F.count(F.lit(1))).scalar()
    return placed.withColumn("part", F.floor(F.col("_position") * parts / rows).cast("int")).drop("_position")


def part_report(stored: DataFrame, key: str, parts: int) -> DataFrame:
    """Per part, empty ones included: its rows and its first and last key, null counting as the first."""
    found = stored.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.when(F.count(key) == F.count(F.lit(1)), F.min(key)).alias(f"first_{key}"),
        F.max(key).alias(f"last_{key}"))
    every = stored.sparkSession.range(parts).select(F.col("id").cast("int").alias("part"))
    return every.join(found, "part", "left").select(
        "part", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), f"first_{key}", f"last_{key}")
