"""Jobs that modify stored conversions. Each is idempotent and rewrites as few partitions as possible."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.operators.dedup import (
    new_rows,
    duplicate_keys_for_load,
    deduplicated_rows_for_days,
)
from idmend.operators.merge import (
    apply_changes,
    mark_as_kept,
    existing_merge_keys,
    filter_null_keys,
    existing_keyless_merge_keys,
    late_row_actions,
    merge_key,
    not_yet_published,
    upsert_changes,
)
from idmend.plans.data_tests import DataTest
from idmend.sources import schemas, scratch
from idmend.sources.frames import load_days
from idmend.sources.key_index import KeyIndex
from idmend.sources.tables import DatePartitionedTable, list_day_partitions
from idmend.sources.warehouse import Warehouse


def read_other_days(table: DatePartitionedTable, days: Sequence[date]) -> DataFrame:
    """Read all partitions except `days` by path, since a filter would leave their files in Spark's size estimate."""
    return table.read_days(
        list_day_partitions(table.spark, table.path).keys() - set(days)
    )


def publish_days(
    raw: DataFrame, conversions: DatePartitionedTable, days: Sequence[date]
) -> None:
    """Replace `days` with their `raw` rows, less repeated keys and keys published on other days."""
    conversions.replace_days(new_rows(raw, read_other_days(conversions, days)), days)


def fix_duplicate_keys(raw: DatePartitionedTable, day: date) -> None:
    """Delete rows of `day` whose key occurs earlier in that partition or in any other, then verify uniqueness."""
    other_partitions = read_other_days(raw, [day])
    with scratch.ScratchWorkspace(raw.spark, "fixed-day") as workspace:
        raw.replace_days(
            workspace.stage(new_rows(raw.read_days([day]), other_partitions)), [day]
        )
    DataTest(
        f"keys of {day} are unique",
        duplicate_keys_for_load(raw.read_days([day]), other_partitions),
    ).require()


def rebuild_partitions(
    raw: DataFrame, conversions: DatePartitionedTable, days: Sequence[date]
) -> None:
    """Overwrite `days` with their `raw` rows that remain after deduplicating the entire raw table."""
    if days:
        conversions.replace_days(deduplicated_rows_for_days(raw, days), days)


def merge_late_rows(
    raw: DataFrame, conversions: DatePartitionedTable, log: DataFrame
) -> DataFrame:
    """Append late-arriving `raw` rows with new or null keys to committed partitions, without rewriting any files.

    Returns each late row's `action` and `n_day_rows`, its partition's row count after the merge.
    """
    committed_days = load_days(log)
    key_index = KeyIndex.of_conversions(conversions)
    with scratch.ScratchWorkspace(conversions.spark, "late-rows") as workspace:
        late_rows = workspace.stage(
            raw.filter(F.col("partition_date").isin(committed_days))
        )
        existing_keys = (
            existing_merge_keys(key_index.holders(late_rows), late_rows)
            .select("merge_key")
            .union(_previously_merged_keys(late_rows, conversions))
        )
        row_actions = scratch.stage(late_row_actions(late_rows, existing_keys))
    conversions.append(row_actions.filter(F.col("action") == "inserted"))
    key_index.refresh()
    merged = conversions.read_days(load_days(row_actions))
    # Small enough to broadcast: one row per partition date.
    partition_counts = F.broadcast(
        merged.groupBy("partition_date").agg(F.count("*").alias("n_day_rows"))
    )
    report = row_actions.join(partition_counts, "partition_date", "left").fillna(
        {"n_day_rows": 0}
    )
    return report.select(
        "ingest_seq", "partition_date", "unique_key", "action", "n_day_rows"
    )


def merge_landed_rows(warehouse: Warehouse, days: Sequence[date]) -> DataFrame:
    """Run `merge_late_rows` on the landing zone, excluding the already published rows that it retains."""
    late_rows = not_yet_published(
        warehouse.landing.read_days(days), warehouse.conversions.read_days(days)
    )
    return merge_late_rows(late_rows, warehouse.conversions, warehouse.log.read())


def upsert_conversions(raw: DataFrame, conversions: DatePartitionedTable) -> DataFrame:
    """Upsert the latest `raw` row per key, replacing all published rows with that key in any partition.

    Rows with a null key are inserted only once. Returns the merged table with each row's `action`.
    """
    with scratch.ScratchWorkspace(conversions.spark, "changes") as workspace:
        new_null_key_rows = (
            filter_null_keys(raw)
            .select("*", merge_key())
            .join(_previously_merged_keys(raw, conversions), "merge_key", "left_anti")
        )
        source_rows = raw.dropna(subset="unique_key").unionByName(
            new_null_key_rows.drop("merge_key")
        )
        changes = workspace.stage(upsert_changes(source_rows, conversions.read()))
        days = load_days(
            changes.select(F.explode("changed_days").alias("partition_date"))
        )
        merged = scratch.stage(apply_changes(conversions.read_days(days), changes))
        conversions.replace_days(merged, days)
    return mark_as_kept(read_other_days(conversions, days)).unionByName(merged)


def _previously_merged_keys(
    raw: DataFrame, conversions: DatePartitionedTable
) -> DataFrame:
    """Return the `merge_key` of each null-key `raw` row inserted by an earlier merge.

    An identical published row may predate the merge. So before a row is first merged, the number of identical
    published rows is recorded in `PATH.keyless`. The row counts as merged once that baseline is exceeded.
    """
    baseline_table = DatePartitionedTable(
        conversions.spark,
        f"{conversions.path.rstrip('/')}.keyless",
        schemas.KEYLESS_MERGES,
    )
    days = load_days(filter_null_keys(raw))
    published_counts = (
        existing_keyless_merge_keys(conversions.read_days(days))
        .groupBy("merge_key")
        .agg(F.count("*").alias("n_now"))
    )
    key_counts = scratch.stage(
        existing_keyless_merge_keys(raw)
        .join(published_counts, "merge_key", "left")
        .join(
            baseline_table.read_days(days).drop("partition_date"), "merge_key", "left"
        )
        .fillna({"n_now": 0})
    )
    baseline_table.append(
        key_counts.filter(F.col("n_before").isNull()).withColumn(
            "n_before", F.col("n_now")
        )
    )
    return key_counts.filter(F.col("n_now") > F.col("n_before")).select("merge_key")
