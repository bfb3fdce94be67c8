"""Diagnostics for identity gaps. Run these before a repair, which hides the root causes."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.contacts import normalize_customer_id
from idmend.functions.conversions import TEST_CONVERSION_IDS, sender
from idmend.functions.spans import has_valid_span, last_valid_day
from idmend.operators.conversions import drop_null_customers
from idmend.operators.coverage import gap_rows
from idmend.operators.joins import HotKeys, lookup
from idmend.operators.timeline import valid_spans

SAMPLE_SIZE = 20


def gap_reasons(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return one row per gap, with the `reason` the identity map doesn't cover it."""
    coverage_bounds = matches.groupBy("customer_id").agg(
        F.lit(True).alias("known"),
        F.min(F.when(has_valid_span(), F.col("effective_start_date"))).alias(
            "first_day"
        ),
        F.max(F.when(has_valid_span(), last_valid_day())).alias("last_day"),
    )
    sale_date = F.col("sale_date")
    reason = (
        F.when(sale_date.isNull(), "undated")
        .when(F.col("known").isNull(), "unknown_customer")
        .when(F.col("first_day").isNull(), "unusable_rows")
        .when(sale_date < F.col("first_day"), "before_first")
        .when(sale_date > F.col("last_day"), "after_last")
        .otherwise("between_spans")
    )
    gaps = gap_rows(conversions, matches, excluded_ids)
    gaps_with_bounds = lookup(
        gaps,
        coverage_bounds,
        "customer_id",
        hot=HotKeys.measure(conversions, "customer_id"),
    )
    return gaps_with_bounds.select(
        "ingest_seq", "customer_id", "sale_date", reason.alias("reason")
    )


def nearest_identity_for_gaps(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return the customer's nearest identity in time for each uncovered customer and sale date."""
    return nearest_identities(gap_rows(conversions, matches, excluded_ids), matches)


def nearest_identities(gaps: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the nearest identity, its `distance_days` and `side` for each `customer_id` and `sale_date` in `gaps`.

    A gap lies outside all spans, so the nearest covered date is the latest span end before it or the
    earliest span start after it. Sorting gaps together with span boundaries finds both without
    joining gaps to spans.
    """
    gap_days = gaps.select("customer_id", F.col("sale_date").alias("day")).dropna()
    boundaries = (
        valid_spans(matches)
        .filter(F.col("og_customer_id").isNotNull())
        .select(
            "customer_id",
            F.explode(F.array("first_day", "last_day")).alias("day"),
            "og_customer_id",
        )
    )
    timeline = (
        boundaries.unionByName(gap_days, allowMissingColumns=True)
        .groupBy("customer_id", "day")
        .agg(F.min("og_customer_id").alias("og_customer_id"))
    )
    boundary = F.when(
        F.col("og_customer_id").isNotNull(), F.struct("day", "og_customer_id")
    )
    customer_window = Window.partitionBy("customer_id")
    gaps_with_boundaries = timeline.withColumns(
        {
            "before": F.last(boundary, ignorenulls=True).over(
                customer_window.orderBy("day")
            ),
            "after": F.last(boundary, ignorenulls=True).over(
                customer_window.orderBy(F.desc("day"))
            ),
        }
    ).filter(F.col("og_customer_id").isNull())

    days_before = F.datediff("day", "before.day")
    days_after = F.datediff("after.day", "day")
    distance = F.least(days_before, days_after)
    return gaps_with_boundaries.select(
        "customer_id",
        F.col("day").alias("sale_date"),
        F.when(distance == days_before, F.col("before"))
        .otherwise(F.col("after"))["og_customer_id"]
        .alias("og_customer_id"),
        distance.cast("long").alias("distance_days"),
        F.when(distance == days_before, "before")
        .when(distance == days_after, "after")
        .alias("side"),
    )


def customer_id_variants(conversions: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair unmatched customer ids with the identity map ids that differ from them only by case or padding."""
    map_ids = drop_null_customers(matches).select("customer_id").distinct()
    unmatched_ids = (
        drop_null_customers(conversions)
        .groupBy("customer_id")
        .agg(F.count("*").alias("n_rows"))
        .join(map_ids, "customer_id", "left_anti")
        .withColumn("plain_form", normalize_customer_id())
    )
    variants = map_ids.select(
        F.col("customer_id").alias("map_customer_id"),
        normalize_customer_id().alias("plain_form"),
    )
    return unmatched_ids.join(variants, "plain_form").select(
        "customer_id", "map_customer_id", "n_rows"
    )


def sample_gaps(
    conversions: DataFrame,
    matches: DataFrame,
    sample_size: int = SAMPLE_SIZE,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return a deterministic sample of up to `sample_size` gaps per sender, with the sender's total `n_gaps`.

    The gaps with the smallest `ingest_seq` digests are selected. They are first ranked within
    buckets keyed by digest suffix, so no single task has to sort all of a large sender's gaps.
    """
    by_bucket = Window.partitionBy("sender", F.right("digest", F.lit(3)))
    by_sender = Window.partitionBy("sender")
    sort_cols = ["digest", "ingest_seq"]
    gaps = gap_rows(conversions.withColumn("sender", sender()), matches, excluded_ids)
    return (
        gaps.withColumn("digest", F.md5(F.col("ingest_seq").cast("string")))
        .withColumns(
            {
                "place": F.row_number().over(by_bucket.orderBy(sort_cols)),
                "n_gaps": F.count("*").over(by_bucket),
            }
        )
        .filter(F.col("place") <= sample_size)
        .withColumn(
            "n_gaps",
            F.sum(F.when(F.col("place") == 1, F.col("n_gaps"))).over(by_sender),
        )
        .withColumn("place", F.row_number().over(by_sender.orderBy(sort_cols)))
        .filter(F.col("place") <= sample_size)
        .select(
            "ingest_seq",
            "sender",
            "customer_id",
            "conversion_id",
            "sale_date",
            "n_gaps",
        )
    )
