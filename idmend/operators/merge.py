"""Logic for merging late, redelivered and corrected rows into the published table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import load_order
from idmend.functions.keys import surrogate_key
from idmend.operators.dedup import last_row_per_group
from idmend.operators.joins import lookup
from idmend.operators.key_filter import prefilter_by_keys
from idmend.sources import schemas


def _prefixed_unique_key() -> Column:
    return F.concat(F.lit("key:"), "unique_key")


def merge_key() -> Column:
    """Build the merge key from `unique_key`, falling back to a surrogate key over all columns if it is null."""
    content_key = F.concat(F.lit("row:"), surrogate_key(*schemas.CONVERSIONS.names))
    return F.coalesce(_prefixed_unique_key(), content_key).alias("merge_key")


def filter_null_keys(df: DataFrame) -> DataFrame:
    return df.filter(F.col("unique_key").isNull())


def existing_merge_keys(published: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `merge_key`, load day and `ingest_seq` of published rows whose key may appear in `incoming`."""
    candidates = prefilter_by_keys(
        published.dropna(subset="unique_key"), incoming, "unique_key"
    )
    return candidates.select(
        _prefixed_unique_key().alias("merge_key"), "partition_date", "ingest_seq"
    )


def existing_keyless_merge_keys(published: DataFrame) -> DataFrame:
    """Return the same columns as `existing_merge_keys` for published rows with a null key."""
    return filter_null_keys(published).select(
        merge_key(), "partition_date", "ingest_seq"
    )


def not_yet_published(landed: DataFrame, published: DataFrame) -> DataFrame:
    """Return the `landed` rows that have no identical row in `published` for the same load day."""
    same_row = [
        F.col(f"landed.{name}").eqNullSafe(F.col(f"published.{name}"))
        for name in schemas.CONVERSIONS.names
    ]
    return landed.alias("landed").join(
        published.alias("published"), same_row, "left_anti"
    )


def late_row_actions(late: DataFrame, existing_keys: DataFrame) -> DataFrame:
    """Assign each `late` row an `action`: "already_published" if in `existing_keys`, "duplicate" or "inserted"."""
    existing = existing_keys.groupBy("merge_key").agg(F.lit(True).alias("published"))
    keys = (
        late.groupBy(merge_key())
        .agg(F.min(load_order()).alias("first_load"))
        .join(existing, "merge_key", "left")
    )
    action = (
        F.when(F.col("published"), "already_published")
        .when(load_order() > F.col("first_load"), "duplicate")
        .otherwise("inserted")
    )
    return lookup(late.select("*", merge_key()), keys, "merge_key").select(
        *late.columns, action.alias("action")
    )


def upsert_changes(raw: DataFrame, published: DataFrame) -> DataFrame:
    """Build the change set to upsert into `published`: the latest raw row per key, plus all rows with a null key.

    `action` is "inserted" or "updated". `changed_days` lists the partitions to rewrite: the
    new row's load day and those of the rows it replaces.
    """
    existing = (
        existing_merge_keys(published, raw)
        .groupBy("merge_key")
        .agg(F.collect_set("partition_date").alias("old_days"))
    )
    new_days = F.array("partition_date")
    return (
        last_row_per_group(raw.select("*", merge_key()), ["merge_key"], load_order())
        .join(existing, "merge_key", "left")
        .select(
            *raw.columns,
            F.when(F.col("old_days").isNull(), "inserted")
            .otherwise("updated")
            .alias("action"),
            F.coalesce(F.array_union("old_days", new_days), new_days).alias(
                "changed_days"
            ),
        )
    )


def apply_changes(published: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply `upsert_changes` output to `published`, replacing all rows with matching keys. Each row has an `action`."""
    unchanged = lookup(
        published, changes.select("unique_key").dropna(), "unique_key", "left_anti"
    )
    return mark_as_kept(unchanged).unionByName(
        changes.select(*published.columns, "action")
    )


def mark_as_kept(published: DataFrame) -> DataFrame:
    return published.withColumn("action", F.lit("kept"))
