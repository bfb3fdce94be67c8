"""Finding and removing repeated keys. Rows with a null key are never duplicates.

Survivors are picked by aggregation, so the copies of a placeholder key such as "N/A" collapse
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import TIME_COLUMNS, load_order
from idmend.operators.joins import lookup
from idmend.operators.key_filter import prefilter_by_keys
from idmend.sources import scratch

UNIQUE_KEY = ("unique_key",)
CONTENT_COLUMNS = ("conversion_id", "customer_id", *TIME_COLUMNS)


def duplicate_keys(raw: DataFrame, keys: Sequence[str] = UNIQUE_KEY) -> DataFrame:
    """Return each duplicate key with its `n_rows` count. An empty result means the uniqueness check passes."""
    counts = (
        raw.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("n_rows"))
    )
    return counts.filter(F.col("n_rows") > 1)


def duplicate_keys_for_load(batch: DataFrame, other_rows: DataFrame) -> DataFrame:
    """Check uniqueness for one load: return keys in `batch` that are duplicated or also appear in `other_rows`."""

    def count_keys(df: DataFrame, count_col: str) -> DataFrame:
        return (
            df.select("unique_key")
            .dropna()
            .groupBy("unique_key")
            .agg(F.count("*").alias(count_col))
        )

    other_counts = count_keys(
        prefilter_by_keys(other_rows, batch, "unique_key"), "n_elsewhere"
    )
    counts = (
        count_keys(batch, "n_rows").join(other_counts, "unique_key", "left").fillna(0)
    )
    return counts.filter(F.col("n_rows") + F.col("n_elsewhere") > 1)


def first_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the row with the smallest `order_by` value in each `group_cols` group."""
    return _select_row_per_group(
        df, group_cols, lambda payload: F.min_by(payload, order_by)
    )


def last_row_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the row with the largest `order_by` value in each `group_cols` group."""
    return _select_row_per_group(
        df, group_cols, lambda payload: F.max_by(payload, order_by)
    )


def _select_row_per_group(
    df: DataFrame, group_cols: Sequence[str], agg_func: Callable[[Column], Column]
) -> DataFrame:
    payload = F.struct(*[name for name in df.columns if name not in group_cols])
    aggregated = df.groupBy(*group_cols).agg(agg_func(payload).alias("chosen"))
    return aggregated.select(*group_cols, "chosen.*").select(df.columns)


def _earliest_loads(raw: DataFrame, keys: Sequence[str], order_by: Column) -> DataFrame:
    """Return each key's first row by `order_by`, plus all null-key rows, partitioned by `_spread` and `keys`.

    `_spread` is a short hash of the key, which sorts faster than a string. Null-key rows use their
    `ingest_seq` instead, so each forms its own group and nulls cannot cause skew.
    """
    has_null_key = reduce(or_, [F.col(key).isNull() for key in keys])
    shuffle_key = F.when(has_null_key, F.col("ingest_seq")).otherwise(F.hash(*keys))
    return first_row_per_group(
        raw.withColumn("_spread", shuffle_key), ["_spread", *keys], order_by
    )


def new_rows(
    raw: DataFrame, published: DataFrame, keys: Sequence[str] = UNIQUE_KEY
) -> DataFrame:
    """Return the earliest loaded row for each key not in `published`, plus all null-key rows.

    Published keys are unioned in and ordered before all raw rows, so a single shuffle both
    deduplicates the input and excludes published keys.
    """
    existing = (
        prefilter_by_keys(published, raw, keys[0])
        .select(*keys)
        .dropna()
        .withColumn("_is_new", F.lit(False))
    )
    candidates = raw.withColumn("_is_new", F.lit(True)).unionByName(
        existing, allowMissingColumns=True
    )
    published_first = F.struct("_is_new", F.when(F.col("_is_new"), load_order()))
    return (
        _earliest_loads(candidates, keys, published_first)
        .filter("_is_new")
        .select(raw.columns)
    )


def deduplicate(
    raw: DataFrame, keys: Sequence[str] = UNIQUE_KEY, days: Iterable[date] | None = None
) -> DataFrame:
    """Keep the earliest loaded row for each key.

    With `days`, rows are removed only from those partitions, and a key in any other partition,
    even a later one, takes precedence.
    """
    if days is None:
        return _earliest_loads(raw, keys, load_order()).drop("_spread")
    is_target_day = F.col("partition_date").isin(list(days))
    other_rows = raw.filter(~is_target_day)
    return other_rows.unionByName(new_rows(raw.filter(is_target_day), other_rows, keys))


def deduplicated_rows_for_days(raw: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the rows in the `days` partitions that a full deduplication of `raw` would keep.

    The earliest loaded row is kept, so later partitions are skipped and only the key and
    load-order columns are read from earlier ones.
    """
    is_target_day = F.col("partition_date").isin(list(days))
    batch = raw.filter(is_target_day)
    earlier_rows = raw.filter(~is_target_day & (F.col("partition_date") < max(days)))
    earlier_keys = earlier_rows.select("unique_key", "partition_date", "ingest_seq")
    candidate_keys = prefilter_by_keys(
        earlier_keys, batch, "unique_key", filtered=True
    ).dropna()
    return deduplicate(
        batch.unionByName(candidate_keys, allowMissingColumns=True)
    ).filter(is_target_day)


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Return the rows dropped by deduplication whose content differs from the retained row."""
    duplicates = scratch.stage(
        lookup(
            raw.dropna(subset="unique_key"),
            duplicate_keys(raw),
            "unique_key",
            "left_semi",
        )
    )
    version = F.struct("ingest_seq", "partition_date", *CONTENT_COLUMNS)
    retained_rows = duplicates.groupBy("unique_key").agg(
        F.min_by(version, load_order()).alias("kept")
    )
    changed_cols = [
        F.when(~F.col(name).eqNullSafe(F.col(f"kept.{name}")), name)
        for name in CONTENT_COLUMNS
    ]
    return (
        lookup(duplicates, retained_rows, "unique_key", "inner")
        .select(
            "ingest_seq",
            "unique_key",
            F.col("kept.ingest_seq").alias("kept_ingest_seq"),
            (F.col("partition_date") == F.col("kept.partition_date")).alias("same_day"),
            F.concat_ws(",", *changed_cols).alias("changed_columns"),
        )
        .filter(F.col("changed_columns") != "")
    )


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Return files with the same key set as an earlier file, along with that original file.

    Each key set is summarized by its size and a 192-bit order-independent hash, which avoids
    collecting a file's keys in one place or comparing files pairwise.
    """
    file_key = ["partition_date", "source_file_name"]
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "unique_key")) for seed in range(3)]
    files = scratch.stage(
        raw.select(*file_key, "unique_key")
        .dropna()
        .distinct()
        .groupBy(file_key)
        .agg(F.count("*").alias("n_keys"), F.array(*hashes).alias("content"))
    )
    originals = files.groupBy("n_keys", "content").agg(
        F.min(F.struct(*file_key)).alias("original")
    )
    return lookup(
        files,
        originals,
        ["n_keys", "content"],
        "inner",
        where=F.struct(*file_key) != F.col("original"),
    ).select(
        *file_key,
        F.col("original.partition_date").alias("original_date"),
        F.col("original.source_file_name").alias("original_file_name"),
        "n_keys",
    )
