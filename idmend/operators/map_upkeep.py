"""Compaction and cleanup of the identity map, preserving its date coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.keys import surrogate_key
from idmend.functions.spans import is_repair_row, stored_bounds
from idmend.operators.joins import NO_HOT_KEYS
from idmend.operators.repair import self_matches
from idmend.operators.resolve import with_coverage
from idmend.operators.timeline import merge_spans, valid_spans, winning_spans


def compact_map(matches: DataFrame) -> DataFrame:
    """Merge map rows into one per customer, identity and contiguous date range; `n_merged` counts the source rows."""
    keys = ["customer_id", "og_customer_id"]
    return merge_spans(valid_spans(matches), keys).select(
        *keys,
        surrogate_key(*keys, "first_day").alias("unique_customer_key"),
        *stored_bounds(),
        "n_merged",
    )


def flatten_map(matches: DataFrame) -> DataFrame:
    """Flatten the map into non-overlapping spans, so a date lookup returns the highest-precedence identity."""
    return winning_spans(matches).select(
        "customer_id", "og_customer_id", *stored_bounds()
    )


def find_redundant_patches(matches: DataFrame) -> DataFrame:
    """Return the number of patches to remove, the `reason` and the key to keep, per customer and `patch_date`.

    The reason is "undated", "superseded" by a non-repair row, "repeated", or null for a single required patch.
    """
    patch_groups = (
        matches.filter(is_repair_row())
        .groupBy("customer_id", F.col("effective_start_date").alias("patch_date"))
        .agg(
            F.count("*").alias("n_patches"),
            F.min("unique_customer_key").alias("kept_key"),
        )
    )
    non_repair_rows = matches.filter(
        ~is_repair_row() & F.col("og_customer_id").isNotNull()
    )
    is_undated = F.col("patch_date").isNull()
    n_patches = F.col("n_patches")
    reason = (
        F.when(is_undated, "undated")
        .when(F.col("covered"), "superseded")
        .when(n_patches > 1, "repeated")
    )
    return with_coverage(
        patch_groups, non_repair_rows, F.col("patch_date"), hot=NO_HOT_KEYS
    ).select(
        "customer_id",
        "patch_date",
        reason.alias("reason"),
        "n_patches",
        F.when(is_undated | F.col("covered"), n_patches)
        .otherwise(n_patches - 1)
        .alias("n_removed"),
        "kept_key",
    )


def drop_redundant_patches(matches: DataFrame, patch_report: DataFrame) -> DataFrame:
    """Remove the patches identified by `find_redundant_patches` from the map.

    Patches in a group differ only in their key, so the retained patch is rebuilt from the
    report instead of being looked up in the map.
    """
    retained_patches = patch_report.filter(
        F.col("n_removed") < F.col("n_patches")
    ).withColumnsRenamed(
        {"customer_id": "old_customer_id", "patch_date": "effective_date"}
    )
    return matches.filter(~is_repair_row()).unionByName(
        self_matches(retained_patches, F.col("kept_key"))
    )
