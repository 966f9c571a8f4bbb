"""Reconciling results: key sets, metric-by-metric comparison and verdicts.

One comparison engine serves every check: a null-safe full outer join on
the key, so different key sets of equal size never pass, a null against a
value is a mismatch, and every metric is compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kirana.functions.text import normalize_key
from kirana.operators.metrics import METRIC_COLUMNS, fill_metrics

EXACT_METRICS = ["txn_count", "quantity_total"]
MEAN_TOLERANCE = 1e-6


def key_set_diff(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                 out: str = "customer_id") -> DataFrame:
    """Each distinct key of either side marked both, left_only or right_only."""
    lk = left.select(F.col(left_key).alias("_lk")).distinct().withColumn("_l", F.lit(True))
    rk = right.select(F.col(right_key).alias("_rk")).distinct().withColumn("_r", F.lit(True))
    j = lk.join(rk, lk["_lk"].eqNullSafe(rk["_rk"]), "full_outer")
    presence = (F.when(F.col("_l") & F.col("_r"), F.lit("both"))
                .when(F.col("_l"), F.lit("left_only")).otherwise(F.lit("right_only")))
    marked = j.select(F.coalesce(F.col("_lk"), F.col("_rk")).alias(out), presence.alias("presence"))
    identical = marked.agg(F.coalesce(F.bool_and(F.col("presence") == "both"), F.lit(True))).scalar()
    return marked.select(out, "presence", identical.alias("identical"))


def normalize_customer_keys(sources: Sequence[DataFrame]) -> DataFrame:
    """Distinct raw keys of all sources with their normalised form and how many sources hold them."""
    parts = None
    for i, src in enumerate(sources):
        k = src.select(F.col(src.columns[0]).cast("string").alias("raw_key")).distinct() \
            .withColumn("_src", F.lit(i))
        parts = k if parts is None else parts.unionByName(k)
    g = parts.groupBy("raw_key").agg(F.count_distinct("_src").cast("int").alias("source_count"))
    return g.select("raw_key", normalize_key(F.col("raw_key")).alias("normalized_key"), "source_count")


def _side(df: DataFrame, p: str, key: str, metrics: Sequence[str], normalize: bool = False) -> DataFrame:
    """A result keyed for comparison: ``_kk`` is (key is null, key) and never null itself."""
    k = normalize_key(F.col(key)) if normalize else F.col(key)
    return df.select(F.struct(k.isNull().alias("n"), F.coalesce(k, F.lit("")).alias("v")).alias("_kk"),
                     F.lit(True).alias(f"{p}_present"), *[F.col(m).alias(f"{p}_{m}") for m in metrics])


def _joined(left: DataFrame, right: DataFrame, key: str, metrics: Sequence[str],
            normalize: bool = False) -> DataFrame:
    return _side(left, "l", key, metrics, normalize).join(
        _side(right, "r", key, metrics, normalize), "_kk", "full_outer")


def metric_validation(result: DataFrame, baseline: DataFrame, key: str = "customer_id",
                      metrics: Sequence[str] = METRIC_COLUMNS) -> DataFrame:
    """Per metric: largest absolute difference, mismatched keys, allowed difference, verdict.

    Counts and quantities must match exactly, means within 1e-6 and revenue
    totals within max(1e-6, 1e-12 x the largest absolute baseline total).
    """
    j = _joined(result, baseline, key, metrics)
    both = F.col("l_present") & F.col("r_present")
    one_sided = F.count_if(~F.coalesce(both, F.lit(False)))
    aggs = [one_sided.alias("_one_sided"),
            F.max(F.abs(F.col("r_revenue_total"))).alias("_scale")]
    for m in metrics:
        lv, rv = F.col(f"l_{m}"), F.col(f"r_{m}")
        aggs.append(F.coalesce(F.max(F.when(both, F.abs(lv - rv))), F.lit(0))
                    .cast("double").alias(f"d_{m}"))
        aggs.append(F.count_if(both & (lv.isNull() != rv.isNull())).alias(f"n_{m}"))
    a = j.agg(*aggs)
    rows = []
    for m in metrics:
        if m in EXACT_METRICS:
            allowed = F.lit(0.0)
        elif m == "revenue_total":
            allowed = F.greatest(F.lit(1e-6), F.lit(1e-12) * F.coalesce(F.col("_scale"), F.lit(0.0)))
        else:
            allowed = F.lit(MEAN_TOLERANCE)
        rows.append(F.struct(F.lit(m).alias("metric"), F.col(f"d_{m}").alias("max_abs_diff"),
                             (F.col("_one_sided") + F.col(f"n_{m}")).cast("long").alias("mismatched_keys"),
                             allowed.cast("double").alias("allowed")))
    out = a.select(F.inline(F.array(*rows)))
    return out.withColumn("passed", (F.col("mismatched_keys") == 0)
                          & (F.col("max_abs_diff") <= F.col("allowed")))


def _pair_stats(l: str, r: str) -> list:
    """Aggregates comparing sides ``l`` and ``r`` of a full outer join of prefixed results."""
    lp, rp = F.col(f"{l}_present"), F.col(f"{r}_present")
    both = F.coalesce(lp & rp, F.lit(False))
    null_mismatch = sum((F.when(both & (F.col(f"{l}_{m}").isNull() != F.col(f"{r}_{m}").isNull()), 1)
                         .otherwise(0) for m in METRIC_COLUMNS), F.lit(0))

    def maxdiff(ms: Sequence[str]):
        diffs = [F.when(both, F.abs(F.col(f"{l}_{m}") - F.col(f"{r}_{m}"))) for m in ms]
        return F.coalesce(F.max(F.greatest(*diffs) if len(diffs) > 1 else diffs[0]), F.lit(0))
    return [
        F.count_if(lp).cast("long").alias(f"{l}{r}_left_groups"),
        F.count_if(rp).cast("long").alias(f"{l}{r}_right_groups"),
        F.coalesce(F.sum(F.col(f"{l}_txn_count")), F.lit(0)).cast("long").alias(f"{l}{r}_left_records"),
        F.coalesce(F.sum(F.col(f"{r}_txn_count")), F.lit(0)).cast("long").alias(f"{l}{r}_right_records"),
        F.coalesce(F.sum(F.col(f"{l}_revenue_total")), F.lit(0.0)).cast("double").alias(f"{l}{r}_left_total"),
        F.coalesce(F.sum(F.col(f"{r}_revenue_total")), F.lit(0.0)).cast("double").alias(f"{l}{r}_right_total"),
        F.count_if(lp & rp.isNull()).cast("long").alias(f"{l}{r}_left_only"),
        F.count_if(rp & lp.isNull()).cast("long").alias(f"{l}{r}_right_only"),
        F.sum(null_mismatch).cast("long").alias(f"{l}{r}_null_mismatches"),
        maxdiff(["txn_count"]).cast("long").alias(f"{l}{r}_max_count_diff"),
        maxdiff(["quantity_total"]).cast("long").alias(f"{l}{r}_max_quantity_diff"),
        maxdiff(["revenue_total", "revenue_mean"]).cast("double").alias(f"{l}{r}_max_revenue_diff"),
        maxdiff(["rating_mean"]).cast("double").alias(f"{l}{r}_max_rating_diff"),
    ]


PAIR_FIELDS = ["left_groups", "right_groups", "left_records", "right_records", "left_total", "right_total",
               "left_only", "right_only", "null_mismatches", "max_count_diff", "max_quantity_diff",
               "max_revenue_diff", "max_rating_diff"]


def pair_summary(left: DataFrame, right: DataFrame, key: str = "customer_id",
                 normalize: bool = False) -> DataFrame:
    """One row comparing two customer-metric results on keys and every metric."""
    agg = _joined(left, right, key, METRIC_COLUMNS, normalize).agg(*_pair_stats("l", "r"))
    return agg.select(*[F.col(f"lr_{f}").alias(f) for f in PAIR_FIELDS])


def _pair_passes():
    return ((F.col("left_only") == 0) & (F.col("right_only") == 0)
            & (F.col("null_mismatches") == 0) & (F.col("max_count_diff") == 0)
            & (F.col("max_quantity_diff") == 0) & (F.col("max_revenue_diff") <= MEAN_TOLERANCE)
            & (F.col("max_rating_diff") <= MEAN_TOLERANCE))


def reconcile_batch_stream(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Batch against streamed customer metrics; keys as text without a trailing .0."""
    s = pair_summary(batch, stream, normalize=True)
    return s.select(
        F.col("left_groups").alias("batch_groups"), F.col("right_groups").alias("stream_groups"),
        F.col("left_records").alias("batch_records"), F.col("right_records").alias("stream_records"),
        "left_only", "right_only", "null_mismatches", "max_count_diff", "max_quantity_diff",
        "max_revenue_diff", "max_rating_diff",
        F.when(_pair_passes(), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("result"))


def reconcile_three_way(sides: dict[str, DataFrame], key: str = "customer_id") -> DataFrame:
    """Every pair of the batch, stream and SQL results, null-filled; a verdict per pair and overall.

    All sides are full-outer-joined once on the key, and every pair's
    statistics come from one aggregation over that join.
    """
    names = list(sides)
    prefixes = [f"s{i}" for i in range(len(names))]
    joined = None
    for p, name in zip(prefixes, names):
        side = _side(fill_metrics(sides[name]), p, key, METRIC_COLUMNS)
        joined = side if joined is None else joined.join(side, "_kk", "full_outer")
    pairs = [(i, k) for i in range(len(names)) for k in range(i + 1, len(names))]
    stats = joined.agg(*[a for i, k in pairs for a in _pair_stats(prefixes[i], prefixes[k])])
    rows = []
    for i, k in pairs:
        pre = f"{prefixes[i]}{prefixes[k]}_"
        rows.append(F.struct(
            F.lit(names[i]).alias("left_side"), F.lit(names[k]).alias("right_side"),
            *[F.col(pre + f).alias(f) for f in PAIR_FIELDS]))
    out = stats.select(F.inline(F.array(*rows)))
    out = out.select(
        "left_side", "right_side", "left_only", "right_only",
        F.abs(F.col("left_records") - F.col("right_records")).cast("long").alias("total_records_diff"),
        F.abs(F.col("left_total") - F.col("right_total")).cast("double").alias("aggregate_total_diff"),
        _pair_passes().alias("passed"))
    every = Window.partitionBy()  # one row per pair of sides
    return out.select("*", F.bool_and("passed").over(every).alias("overall_passed"))
