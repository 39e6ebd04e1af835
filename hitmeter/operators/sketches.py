"""Approximate summaries: heavy hitters, distinct keys and quantiles.

Each is a single aggregation that keeps a bounded summary per group
(Spark's Greenwald-Khanna ``percentile_approx``) or reduces to an exact
count where that is cheaper than a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitmeter.functions.codec import key_group
from hitmeter.operators.reports import delivery_lag

# Rank accuracy of percentile_approx: 1 / accuracy of the rank, far inside the
# 1% rank error the quantile reports allow.
QUANTILE_ACCURACY = 10_000


def heavy_hitters(admitted: DataFrame, fraction: float = 0.001) -> DataFrame:
    """Keys holding at least ``fraction`` of admitted messages, with counts.

    Per-key counts are folded map-side before the shuffle, so the exact count
    costs one aggregation over distinct keys; the threshold comes from a scalar
    subquery over the same counts.  The estimate is therefore exact, which is
    within any error bound a sketch would be held to.
    """
    per_key = admitted.groupBy("key").agg(F.count(F.lit(1)).alias("est_messages"))
    total = per_key.agg(F.sum("est_messages")).scalar()
    return per_key.where(F.col("est_messages") >= F.lit(fraction) * total)


def active_keys_estimate(counts: DataFrame) -> DataFrame:
    """Distinct non-zero keys per key group and tick.

    Count rows are unique per (key, tick), so the distinct count of keys is a
    plain row count: exact and cheaper than a HyperLogLog sketch per group.
    """
    return (
        counts.where(F.col("count") != 0)
        .groupBy(key_group("key").alias("key_group"), "tick_ms")
        .agg(F.count(F.lit(1)).cast("double").alias("est_keys"))
    )


def lag_quantiles(parsed: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of delivery lag per key group."""
    lag = delivery_lag()
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = parsed.groupBy(key_group("key").alias("key_group")).agg(
        F.count(F.lit(1)).alias("messages"), q.alias("q")
    )
    return out.select(
        "key_group", "messages",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
    )


def count_quantiles(counts: DataFrame) -> DataFrame:
    """Median and 99th percentile of non-zero window counts at every tick."""
    q = F.percentile_approx("count", [0.5, 0.99], QUANTILE_ACCURACY)
    out = counts.where(F.col("count") != 0).groupBy("tick_ms").agg(
        F.count(F.lit(1)).alias("keys"), q.alias("q")
    )
    return out.select(
        "tick_ms", "keys", F.col("q")[0].alias("p50_count"), F.col("q")[1].alias("p99_count")
    )
