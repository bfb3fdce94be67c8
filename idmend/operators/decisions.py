"""Identity decisions: updates that assign or withdraw a customer's identity from an effective date onward."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.functions.keys import surrogate_key
from idmend.operators.joins import HotKeys, lookup, span_join
from idmend.operators.key_filter import prefilter_by_keys
from idmend.operators.timeline import winning_segments

LAST_DATE = "9999-12-31"


def is_valid_update() -> Column:
    return F.col("customer_id").isNotNull() & F.col("effective_date").isNotNull()


def decision_history(updates: DataFrame) -> DataFrame:
    """Return one decision per customer and `effective_date`, with its inclusive end date as `until`.

    The highest `update_id` is kept for each date. `until` is null for a customer's latest decision.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("effective_date")
    return (
        updates.filter(is_valid_update())
        .groupBy("customer_id", "effective_date")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("og_customer_id", "update_id").alias("og_customer_id"),
        )
        .withColumn(
            "until", F.date_sub(F.lead("effective_date").over(customer_window), 1)
        )
    )


def with_effective_update(
    df: DataFrame,
    updates: DataFrame,
    as_of_date: Column,
    how: str = "left",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the `update_id` and `og_customer_id` of the customer's latest decision on or before `as_of_date`."""
    spans = decision_history(updates).select(
        "customer_id",
        F.col("effective_date").alias("first_day"),
        F.coalesce("until", F.lit(LAST_DATE).cast("date")).alias("last_day"),
        "update_id",
        "og_customer_id",
    )
    return span_join(df, spans, as_of_date, how, hot=hot)


def apply_updates(matches: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply `updates` to the identity map, tagging each row with an `action`: "kept", "closed" or "inserted".

    A customer's history is rewritten from their earliest update onward: rows spanning that date are
    closed the day before, and rows starting on or after it are dropped. Reapplying the same updates
    produces the same rows.
    """
    cutoffs = (
        updates.filter(is_valid_update())
        .groupBy("customer_id")
        .agg(F.min("effective_date").alias("cut"))
    )
    start = F.col("effective_start_date")
    end = F.col("effective_end_date")
    cutoff = F.col("cut")
    should_close = (start < cutoff) & (end.isNull() | (end >= cutoff))
    existing_rows = (
        lookup(matches, cutoffs, "customer_id")
        .filter(F.coalesce(start < cutoff, F.lit(True)))
        .withColumns(
            {
                "effective_end_date": F.when(
                    should_close, F.date_sub(cutoff, 1)
                ).otherwise(end),
                "action": F.when(should_close, "closed").otherwise("kept"),
            }
        )
        .drop("cut")
    )
    new_rows = (
        decision_history(updates)
        .filter(F.col("og_customer_id").isNotNull())
        .select(
            "customer_id",
            "og_customer_id",
            surrogate_key("update_id", "customer_id", "effective_date").alias(
                "unique_customer_key"
            ),
            F.col("effective_date").alias("effective_start_date"),
            F.col("until").alias("effective_end_date"),
            F.lit("inserted").alias("action"),
        )
    )
    return existing_rows.unionByName(new_rows)


def restated_conversions(
    conversions: DataFrame, matches: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return published rows whose identity is changed by pending `updates`. Their partitions need a refresh."""
    sales = conversions.select(
        "ingest_seq",
        "partition_date",
        "customer_id",
        fallback_date().alias("sale_date"),
    )
    day = F.col("sale_date")
    hot = HotKeys.for_span_join(conversions)
    sales, matches = (
        prefilter_by_keys(df, updates, "customer_id") for df in (sales, matches)
    )
    updated = with_effective_update(sales, updates, day, "inner", hot=hot)
    return (
        span_join(
            updated.withColumnRenamed("og_customer_id", "new_identity"),
            winning_segments(matches),
            day,
            hot=hot,
        )
        .withColumnRenamed("og_customer_id", "old_identity")
        .filter(~F.col("old_identity").eqNullSafe(F.col("new_identity")))
        .select(
            "ingest_seq",
            "partition_date",
            "customer_id",
            "old_identity",
            "new_identity",
            "update_id",
        )
    )
