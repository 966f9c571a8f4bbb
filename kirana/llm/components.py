"""Connected components of a graph given as edges between long ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.shared import stored


def _star(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang each node's neighbours below the smallest of them.

    Two ways round, every node's larger neighbours move to its smallest
    neighbour; one way, its smaller neighbours and the node itself do.
    """
    if both_ways:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    lowest = (edges.groupBy("high").agg(F.min("low").alias("lowest"))
              .select(F.col("high").alias("node"), F.least("lowest", "high").alias("lowest")))
    moved = edges.join(lowest, edges["high"] == lowest["node"])
    if both_ways:
        moved = moved.where("low > high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    else:
        moved = (moved.select(F.col("low").alias("high"), F.col("lowest").alias("low"))
                 .unionByName(lowest.select(F.col("node").alias("high"), F.col("lowest").alias("low"))))
    return stored(moved.where("high <> low").distinct(), "stars")


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node with an edge: the smallest id of its component.

    ``edges`` has ``high > low``.  Alternates the two star steps until nothing
    moves, a number of steps that grows with the logarithm of the longest
    chain.  Each step is a grouping and a join of the edge table; the driver
    only compares two sums.
    """
    def state(df: DataFrame) -> tuple:
        row = df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        return tuple(row)

    edges = stored(edges.select("high", "low").distinct(), "edges")
    before = state(edges)
    while before[0]:
        edges = _star(_star(edges, True), False)
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
    return roots.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct())
