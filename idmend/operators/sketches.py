"""Approximate aggregations using mergeable sketches, for metrics too expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import sender
from idmend.functions.times import seconds_between
from idmend.operators.conversions import fingerprints, drop_null_customers

# 2^15 HyperLogLog buckets: 16 kB per sketch, with a standard error of about 0.6 percent.
HLL_LOG_BUCKETS = 15
# The rank error of a percentile is at most 1 / accuracy.
PERCENTILE_ACCURACY = 1_000
# Table-wide sketches are merged in two stages; the first merges this many at a time.
MERGE_FAN_IN = 512


def _hll_sketch(column_name: str) -> Column:
    # Hash first, because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column_name), HLL_LOG_BUCKETS).alias("sketch")


def daily_conversion_sketches(conversions: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of the distinct fingerprints per load day."""
    return (
        fingerprints(conversions)
        .groupBy("partition_date")
        .agg(_hll_sketch("fingerprint"))
    )


def estimate_conversions(daily_sketches: DataFrame) -> DataFrame:
    """Return `approx_count` per day, plus an overall estimate in a row with a null `partition_date`."""
    overall = daily_sketches.agg(F.hll_union_agg("sketch").alias("sketch"))
    return daily_sketches.unionByName(overall, allowMissingColumns=True).select(
        "partition_date", F.hll_sketch_estimate("sketch").alias("approx_count")
    )


def rolling_identities(purchase_days: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct buyers (`approx_identities`) over the `window_days` ending on each sale date.

    Only the daily sketches are replicated across windows, not the underlying rows.
    """
    purchase_date = F.col("sold")
    return (
        purchase_days.groupBy(F.col("sale_date").alias("sold"))
        .agg(_hll_sketch("identity_id"))
        .withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
        )
        .groupBy(F.date_add(purchase_date, "days_later").alias("sale_date"))
        .agg(
            F.hll_union_agg("sketch").alias("sketch"),
            (F.min("days_later") == 0).alias("has_sales"),
        )
        .filter("has_sales")
        .select("sale_date", F.hll_sketch_estimate("sketch").alias("approx_identities"))
    )


def shipping_lag_quantiles(
    conversions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return approximate percentiles of the demand-to-shipping lag per sender, in seconds."""
    fractions = [percentile / 100 for percentile in percentiles]
    lag = seconds_between("demand_date_utc", "shipped_date_utc")
    return (
        conversions.select(sender().alias("sender"), lag.alias("lag"))
        .filter(F.col("lag").isNotNull())
        .groupBy("sender")
        .agg(
            F.lit(list(percentiles)).alias("pct"),
            F.count("*").alias("n_rows"),
            F.percentile_approx("lag", fractions, PERCENTILE_ACCURACY).alias(
                "lag_seconds"
            ),
        )
        .select("sender", "n_rows", F.inline(F.arrays_zip("pct", "lag_seconds")))
        .select("sender", "pct", "n_rows", "lag_seconds")
    )


def hot_customers(
    conversions: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all customer ids with at least `min_share` of the rows, and none below `min_share - tolerance`.

    Builds a frequent-items sketch in one pass, with a count error of at most
    3.5 * rows / counters. Only sketches are shuffled, not the id rows.
    """
    cutoff = min_share - tolerance / 2
    n_counters = F.lit(math.ceil(8 / tolerance))
    max_hot_ids = F.lit(math.ceil(2 / cutoff))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("customer_id"), n_counters
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), n_counters)
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), max_hot_ids)
    return (
        drop_null_customers(conversions)
        .withColumn("batch", F.floor(F.spark_partition_id() / MERGE_FAN_IN))
        .groupBy("batch")
        .agg(sketch.alias("sketch"), F.count("*").alias("n_total"))
        # Group by a constant, because an ungrouped merge fails on a task that has no sketch.
        .groupBy(F.lit("all"))
        .agg(merged.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(F.inline(top_k).alias("customer_id", "approx_rows"), "n_total")
        .filter(F.col("approx_rows") >= F.col("n_total") * cutoff)
    )
