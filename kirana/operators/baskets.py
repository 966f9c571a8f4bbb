"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def common_buyers(purchases: DataFrame, basket_part: int = 500) -> DataFrame:
    """``one, other, common_buyers`` of every two products, ``one`` before ``other``, with a buyer in common.

    ``purchases`` has distinct ``customer_id, product_id``.  The basket of a
    customer with many products is split: a part of it at a time is paired with
    the whole, each in a task of its own.
    """
    size = F.count(F.lit(1)).over(Window.partitionBy("customer_id"))  # one row per product at most
    baskets = purchases.withColumn("parts", F.ceil(size / basket_part).cast("int"))
    ones = baskets.select("customer_id", F.pmod(F.xxhash64("product_id"), "parts").cast("int").alias("part"),
                          F.col("product_id").alias("one"))
    others = baskets.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
                            F.col("product_id").alias("other"))
    return (ones.join(others, ["customer_id", "part"]).where("one < other")
            .groupBy("one", "other").agg(F.count(F.lit(1)).alias("common_buyers")))


def cross_sell(orders: DataFrame, k: int = 10) -> DataFrame:
    """For each product the ``k`` others that most of its buyers also bought.

    Customers count once per product, however often they bought it; orders
    without a customer do not count.  ``lift`` compares the common buyers with
    what they would be if the two products were bought independently.
    """
    purchases = orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL").select("customer_id", "product_id").distinct()
    buyers = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = orders.agg(F.count_distinct("customer_id")).scalar()
    pairs = common_buyers(purchases)
    both = pairs.toDF("product_id", "other_product_id", "common_buyers").unionByName(
        pairs.toDF("other_product_id", "product_id", "common_buyers"))
    rank = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("common_buyers"), "other_product_id"))
    best = both.withColumn("rank", rank).where(F.col("rank") <= k)
    others = buyers.select(F.col("product_id").alias("other_product_id"), F.col("buyers").alias("other_buyers"))
    common = F.col("common_buyers").cast("double")
    return best.join(buyers, "product_id").join(others, "other_product_id").select(
        "product_id", "other_product_id", "rank", "common_buyers", (100 * common / F.col("buyers")).alias("share_pct"),
        (common * everyone / (F.col("buyers").cast("double") * F.col("other_buyers"))).alias("lift"))
