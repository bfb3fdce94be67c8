"""Flatten the identity map into non-overlapping spans, so that a lookup matches at most one per day.

Spans have a `customer_id`, a `first_day` and a `last_day`. The map can be heavily skewed by
customer, since every repair adds rows for the most active accounts. Each function therefore reduces
rows by date before sorting within a customer, so task size is bounded by dates, not by row count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.spans import (
    precedence_key,
    has_valid_span,
    last_valid_day,
    is_valid_on,
)


def valid_spans(matches: DataFrame) -> DataFrame:
    """Return the map rows that cover at least one day, with their bounds as `first_day` and `last_day`."""
    return matches.filter(has_valid_span()).withColumns(
        {"first_day": F.col("effective_start_date"), "last_day": last_valid_day()}
    )


def merge_spans(spans: DataFrame, keys: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Merge duplicate, overlapping and adjacent spans with equal `keys`; `n_merged` counts the input spans."""
    by_start = Window.partitionBy(*keys).orderBy("first_day")
    prev_max_end = F.max("last_day").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_run = F.datediff("first_day", prev_max_end) <= 1
    return (
        spans.groupBy(*keys, "first_day")
        .agg(F.max("last_day").alias("last_day"), F.count("*").alias("n_merged"))
        .withColumn(
            "run_start", F.when(continues_run, None).otherwise(F.col("first_day"))
        )
        .withColumn("run_start", F.max("run_start").over(by_start))
        .groupBy(*keys, F.col("run_start").alias("first_day"))
        .agg(F.max("last_day").alias("last_day"), F.sum("n_merged").alias("n_merged"))
    )


def covered_spans(matches: DataFrame) -> DataFrame:
    """Return each customer's maximal spans of consecutive days covered by at least one map row."""
    return merge_spans(valid_spans(matches)).drop("n_merged")


def span_edges(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the day-over-day `change` in the number of covering spans, per `keys` and `day`."""
    edges = F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last_day", 1).alias("day"), F.lit(-1).alias("change")),
    )
    return (
        spans.select(*keys, F.inline(edges))
        .groupBy(*keys, "day")
        .agg(F.sum("change").alias("change"))
    )


def coverage_depth_spans(matches: DataFrame) -> DataFrame:
    """Return spans with `n_covering`, the number of map rows that cover each day of the span."""
    by_day = Window.partitionBy("customer_id").orderBy("day")
    return (
        span_edges(valid_spans(matches), ["customer_id"])
        .filter(F.col("change") != 0)
        .select(
            "customer_id",
            F.col("day").alias("first_day"),
            F.date_sub(F.lead("day").over(by_day), 1).alias("last_day"),
            F.sum("change").over(by_day).alias("n_covering"),
        )
        .filter(F.col("n_covering") > 0)
    )


def winning_identities_on(matches: DataFrame, day: date) -> DataFrame:
    """Return the highest-precedence `og_customer_id` for each customer covered on `day`."""
    return (
        matches.filter(F.col("customer_id").isNotNull() & is_valid_on(F.lit(day)))
        .groupBy("customer_id")
        .agg(
            F.min(precedence_key("effective_start_date", "og_customer_id"))[
                "og_customer_id"
            ].alias("og_customer_id")
        )
    )


def winning_spans(
    matches: DataFrame, value_cols: Sequence[str] = ("og_customer_id",)
) -> DataFrame:
    """Return the maximal spans over which the highest-precedence map row has the same `value_cols`."""
    by_start = Window.partitionBy("customer_id").orderBy("first_day")
    expected_continuation = F.lag(
        F.struct(F.date_add("last_day", 1).alias("first_day"), *value_cols)
    ).over(by_start)
    continues_run = expected_continuation.eqNullSafe(F.struct("first_day", *value_cols))
    return (
        winning_segments(matches, value_cols)
        .withColumn("run_start", F.when(~continues_run, F.col("first_day")))
        .withColumn("first_day", F.max("run_start").over(by_start))
        .groupBy("customer_id", "first_day", *value_cols)
        .agg(F.max("last_day").alias("last_day"))
        .select("customer_id", "first_day", "last_day", *value_cols)
    )


def winning_segments(
    matches: DataFrame, value_cols: Sequence[str] = ("og_customer_id",)
) -> DataFrame:
    """Return spans with the `value_cols` of their highest-precedence map row. Equal adjacent spans aren't merged.

    Precedence is by latest start, then smallest `value_cols`; an older row applies again when a newer
    one ends. Most rows have no overlap and pass through, so only the rest need overlap resolution.
    """
    by_value = Window.partitionBy("customer_id", "first_day", "last_day").orderBy(
        *map(F.asc_nulls_last, value_cols)
    )
    by_start = Window.partitionBy("customer_id").orderBy("first_day", "last_day")
    prev_max_end = F.max("last_day").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    overlaps = (F.col("first_day") <= prev_max_end) | (
        F.col("last_day") >= F.lead("first_day").over(by_start)
    )
    span_keys = ["customer_id", "first_day", "last_day"]
    spans = (
        valid_spans(matches)
        # Spark also applies this window limit before the shuffle, so spans are deduplicated map-side.
        .withColumn("place", F.row_number().over(by_value))
        .filter(F.col("place") == 1)
        .withColumn("contested", overlaps.eqNullSafe(True))
    )
    resolved = _resolve_overlaps(
        spans.filter("contested").withColumn(
            "claim", precedence_key("first_day", *value_cols)
        )
    )
    non_overlapping = spans.filter(~F.col("contested")).select(*span_keys, *value_cols)
    return non_overlapping.union(
        resolved.select(*span_keys, *[f"claim.{name}" for name in value_cols])
    )


def _resolve_overlaps(spans: DataFrame) -> DataFrame:
    """Split overlapping spans at every boundary and give each segment its smallest precedence key (`claim`).

    A naive approach would compare each of a customer's boundaries with all of its spans. Instead,
    spans are assigned to the nodes of a centred interval tree. All spans in a node share its pivot
    day, so a running minimum finds the node's best key (`leader`) on each day. A day falls in at
    most one node per tree level, which leaves about twenty candidates to compare.
    """
    by_customer = Window.partitionBy("customer_id")
    by_node_day_desc = Window.partitionBy("customer_id", "pivot").orderBy(
        F.desc("day"), "claim"
    )
    later_edges = by_node_day_desc.rowsBetween(Window.unboundedPreceding, -1)
    start = F.unix_date("first_day")
    end = F.unix_date("last_day") + 1
    edges = spans.select(
        "customer_id",
        "claim",
        _pivot_day(start, end).alias("pivot"),
        F.explode(F.array(start, end)).alias("day"),
    )
    # Before the pivot, spans only start, so the latest takes precedence. From the pivot onward they
    # only end, so take the smallest key among those still active.
    best_key = F.when(F.col("day") < F.col("pivot"), F.col("claim")).otherwise(
        F.min("claim").over(later_edges)
    )
    last_step = F.coalesce(F.lag("step").over(by_node_day_desc) - 1, "step")
    return (
        edges.withColumn("step", F.dense_rank().over(by_customer.orderBy("day")))
        .withColumns({"leader": best_key, "last_step": last_step})
        # Keep only the first edge per node and day; the others are redundant.
        .filter(F.col("step") <= F.col("last_step"))
        .withColumn("step", F.explode(F.sequence("step", "last_step")))
        .groupBy("customer_id", "step")
        .agg(
            F.date_from_unix_date(F.max("day")).alias("first_day"),
            F.min("leader").alias("claim"),
        )
        .withColumn(
            "last_day",
            F.date_sub(F.lead("first_day").over(by_customer.orderBy("step")), 1),
        )
        .filter(F.col("claim").isNotNull())
        .drop("step")
    )


def _pivot_day(start: Column, end: Column) -> Column:
    """Return the epoch day in (`start`, `end`] that is divisible by the highest power of two."""
    # Add an offset so that days before 1970 aren't negative.
    low = start.cast("long") + 2**31
    high = end.cast("long") + 2**31
    width = F.pow(F.lit(2), F.length(F.bin(low.bitwiseXOR(high))) - 1).cast("long")
    return end - F.pmod(high, width)
