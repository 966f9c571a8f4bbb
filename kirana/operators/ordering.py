"""Positions in a global order without funnelling rows through one task.

A window with no partition moves every row to one task.  Instead rows are
range-partitioned on the sort key (Spark samples the key to balance the
ranges) and sorted inside each range; each row gets its range's id and a
running row id.  That layout is checkpointed to the shared folder, which
fixes it (one sampling, one shuffle) and cuts the lineage.  A table with one
row per range (and group) then gives every range its starting position: it
is small enough to broadcast whatever the data size, so the positions are
applied without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kirana.session import shared_dir


def row_positions(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                  out: str = "position", partitions: int | None = None,
                  unique: bool = False) -> DataFrame:
    """Add ``out``: the zero-based row number of each row in ``order`` within its group.

    ``groups`` are few non-null values (such as topic shards).  Rows that tie
    on ``order`` take consecutive numbers in an arbitrary order; pass
    ``unique=True`` when the order has no ties to skip the tie-break column.
    The number of ranges follows ``spark.sql.shuffle.partitions`` and
    adaptive execution may merge small ones, unless ``partitions`` fixes it:
    range ids are stamped after the shuffle and fixed by the checkpoint, so
    any count gives the same positions.
    """
    shared_dir(df.sparkSession)
    keys = [F.col(g).asc() for g in groups] + list(order)
    if not unique:
        df = df.withColumn("_tb", F.monotonically_increasing_id())
        keys.append(F.col("_tb").asc())
    by_range = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (by_range.sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_rn", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    firsts = ranged.groupBy("_pid", *groups).agg(F.min("_rn").alias("_first"),
                                                 F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per (range, group): bounded by partitions x groups, not by data
    starts = firsts.select("_pid", *groups,
                           (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first"))
                           .alias("_shift"))
    positioned = ranged.join(F.broadcast(starts), ["_pid", *groups])
    return (positioned.withColumn(out, (F.col("_rn") + F.col("_shift")).cast("long"))
            .drop("_pid", "_rn", "_shift", "_tb"))


def rank_positions(df: DataFrame, order: Sequence[Column], out: str = "rank",
                   partitions: int | None = None) -> DataFrame:
    """1-based rank of rows whose order key is unique (e.g. grouped results)."""
    ranked = row_positions(df, order, out="_pos", partitions=partitions, unique=True)
    return ranked.withColumn(out, (F.col("_pos") + 1).cast("int")).drop("_pos")
