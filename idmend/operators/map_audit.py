"""Audit reports on the identity map: rule violations, overlaps, gaps and changes over time."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.functions.spans import precedence_key, open_end_date, is_valid_on
from idmend.operators.conversions import drop_null_customers
from idmend.operators.dedup import duplicate_keys
from idmend.operators.joins import HotKeys, lookup
from idmend.operators.timeline import covered_spans, span_edges, valid_spans


def find_rule_violations(matches: DataFrame) -> DataFrame:
    """Validate the identity map, returning one row per map row and violated `rule`."""

    def is_blank(col_name: str) -> Column:
        return F.coalesce(col_name, F.lit("")) == ""

    known_ids = matches.groupBy(F.col("customer_id").alias("og_customer_id")).agg(
        F.lit(True).alias("known")
    )
    duplicates = duplicate_keys(matches, ["unique_customer_key"])
    joined = lookup(
        lookup(matches, known_ids, "og_customer_id"),
        duplicates,
        "unique_customer_key",
        hot=HotKeys.measure(matches, "unique_customer_key"),
    )
    rules = {
        "no_customer": is_blank("customer_id"),
        "no_identity": is_blank("og_customer_id"),
        "unknown_identity": ~is_blank("og_customer_id") & F.col("known").isNull(),
        "no_start": F.col("effective_start_date").isNull(),
        "reversed": F.col("effective_end_date") < F.col("effective_start_date"),
        "no_key": F.col("unique_customer_key").isNull(),
        "repeated_key": F.col("n_rows").isNotNull(),
    }
    violations = F.array_compact(
        F.array(*[F.when(is_violated, rule) for rule, is_violated in rules.items()])
    )
    return joined.select(*matches.columns, F.explode(violations).alias("rule"))


def map_overlaps(matches: DataFrame) -> DataFrame:
    """Find the maximal date ranges in which multiple rows cover a customer, and flag conflicting identities.

    Active rows and identities are counted with running sums over span boundaries (a sweep line),
    which avoids pairwise comparisons.
    """
    identity_window = Window.partitionBy("customer_id", "og_customer_id").orderBy("day")
    customer_window = Window.partitionBy("customer_id").orderBy("day")
    change = F.col("change")
    n_identity_rows = F.sum(change).over(identity_window)
    identity_change = (n_identity_rows > 0).cast("int") - (
        n_identity_rows - change > 0
    ).cast("int")
    active_counts = (
        span_edges(valid_spans(matches), ["customer_id", "og_customer_id"])
        .withColumn(
            "identity_change",
            F.when(F.col("og_customer_id").isNull(), 0).otherwise(identity_change),
        )
        .groupBy("customer_id", "day")
        .agg(
            F.sum(change).alias("change"),
            F.sum("identity_change").alias("identity_change"),
        )
        .withColumns(
            {
                "n_rows": F.sum(change).over(customer_window),
                "n_identities": F.sum("identity_change").over(customer_window),
                "last_day": F.date_sub(F.lead("day").over(customer_window), 1),
            }
        )
    )
    is_overlap_start = F.col("n_rows") - change < 2
    return (
        active_counts.filter(F.col("n_rows") >= 2)
        .withColumn(
            "first_day",
            F.max(F.when(is_overlap_start, F.col("day"))).over(customer_window),
        )
        .groupBy("customer_id", "first_day")
        .agg(
            F.nullif(F.max("last_day"), open_end_date()).alias("last_day"),
            F.max("n_rows").alias("max_rows"),
            (F.max("n_identities") >= 2).alias("conflicting"),
        )
    )


def map_gaps(matches: DataFrame, conversions: DataFrame) -> DataFrame:
    """Find the coverage gaps within each customer's history and count the conversion rows in each."""
    span_window = Window.partitionBy("customer_id").orderBy("first_day")
    gaps = (
        covered_spans(matches)
        .select(
            "customer_id",
            F.date_add("last_day", 1).alias("day"),
            F.date_sub(F.lead("first_day").over(span_window), 1).alias("gap_end"),
        )
        .filter(F.col("gap_end").isNotNull())
        .select(
            "customer_id",
            "day",
            F.struct(F.col("day").alias("gap_start"), "gap_end").alias("hole"),
        )
    )
    daily_sales = (
        drop_null_customers(conversions)
        .groupBy("customer_id", fallback_date().alias("day"))
        .count()
    )
    # Sort gaps and sales together, then forward-fill: a sale can only fall in the most recently started gap.
    day_window = Window.partitionBy("customer_id").orderBy("day")
    return (
        gaps.unionByName(daily_sales, allowMissingColumns=True)
        .withColumn("hole", F.last("hole", ignorenulls=True).over(day_window))
        .filter(F.col("day") <= F.col("hole.gap_end"))
        .groupBy("customer_id", "hole.gap_start", "hole.gap_end")
        .agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_rows"))
        .withColumn("n_days", (F.datediff("gap_end", "gap_start") + 1).cast("long"))
        .select("customer_id", "gap_start", "gap_end", "n_days", "n_rows")
    )


def snapshot_diff(matches: DataFrame, before: date, after: date) -> DataFrame:
    """Compare each customer's identity on two dates. `change` is "added", "dropped", "same" or "moved"."""
    covers_before = is_valid_on(F.lit(before))
    covers_after = is_valid_on(F.lit(after))
    precedence = precedence_key("effective_start_date", "og_customer_id")
    identity_before = F.col("before.og_customer_id")
    identity_after = F.col("after.og_customer_id")
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("after").isNull(), "dropped")
        .when(identity_before.eqNullSafe(identity_after), "same")
        .otherwise("moved")
    )
    return (
        drop_null_customers(matches)
        .filter(covers_before | covers_after)
        .groupBy("customer_id")
        .agg(
            F.min(F.when(covers_before, precedence)).alias("before"),
            F.min(F.when(covers_after, precedence)).alias("after"),
        )
        .select(
            "customer_id",
            identity_before.alias("identity_before"),
            identity_after.alias("identity_after"),
            change.alias("change"),
        )
    )
