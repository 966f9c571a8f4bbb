"""How likely each customer is to buy again, learned from earlier orders."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kirana.functions.parsing import parse_date

FEATURES = 5


def _history(until: Column, horizon: int, name: str) -> list[Column]:
    """What a customer's orders up to a day say: how many, how many lately, the first and the last one."""
    day = F.col("day")
    return [F.count_if(day <= until).alias(f"{name}_orders"),
            F.count_if((day <= until) & (day > F.date_sub(until, horizon))).alias(f"{name}_lately"),
            F.min(F.when(day <= until, day)).alias(f"{name}_first"), F.max(F.when(day <= until, day)).alias(f"{name}_last"),
            (F.count_if((day > until) & (day <= F.date_add(until, horizon))) > 0).alias(f"{name}_again")]


def _features(until: Column, horizon: int, name: str) -> Column:
    orders, known = F.col(f"{name}_orders"), F.datediff(until, F.col(f"{name}_first"))
    return array_to_vector(F.array(
        F.log1p(orders), F.log1p(f"{name}_lately"), F.log1p(known), F.log1p(F.datediff(until, F.col(f"{name}_last"))),
        F.log(orders / (known + horizon))))


def repurchase_scores(orders: DataFrame, horizon: int = 90, as_of: dt.date | None = None) -> DataFrame:
    """Per customer with an order up to ``as_of``: the chance of another one in the ``horizon`` days after it.

    A logistic regression learns from the customers as they stood ``horizon``
    days before ``as_of`` and from who of them bought until ``as_of``, so no
    later order has a part in a score; ``bought_again`` tells what came true.
    ``as_of`` is by default ``horizon`` days before the latest order.  Orders
    without a readable day or a customer are left out.  Without earlier
    customers to learn from every chance is one half.
    """
    dated = orders.select("customer_id", parse_date("order_date").alias("day")).where(F.col("day").isNotNull() & F.col("customer_id").isNotNull())
    if as_of is None:
        as_of = dated.agg(F.date_sub(F.max("day"), horizon)).first()[0]
    now = F.lit(as_of).cast("date")
    then = F.date_sub(now, horizon)
    customers = dated.groupBy("customer_id").agg(*_history(now, horizon, "now"), *_history(then, horizon, "then"))

    earlier = customers.where("then_orders > 0").select(
        _features(then, horizon, "then").alias("features"), F.col("then_again").cast("double").alias("label"), F.lit(1.0).alias("weight"))
    # one half of a customer for either outcome keeps the model defined when all earlier customers did the same
    either = orders.sparkSession.range(2).select(
        array_to_vector(F.array(*[F.lit(0.0)] * FEATURES)).alias("features"), F.col("id").cast("double").alias("label"), F.lit(0.5).alias("weight"))
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(earlier.unionByName(either))

    known = customers.where("now_orders > 0").withColumn("features", _features(now, horizon, "now"))
    return model.transform(known).select(
        "customer_id", F.col("now_orders").alias("orders"), F.col("now_last").alias("last_order_day"),
        F.col("now_again").alias("bought_again"), vector_to_array("probability")[1].alias("probability"))
