"""Roll back bad loads so that a backfill can reprocess their partitions."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.functions.spans import is_repair_row
from idmend.operators.joins import lookup
from idmend.operators.key_filter import prefilter_by_keys
from idmend.plans.publish import read_other_days
from idmend.sources import scratch
from idmend.sources.tables import day_range
from idmend.sources.warehouse import FOLDER_NAMES, Warehouse

_PATCH_KEY_COLUMNS = ["customer_id", "effective_start_date"]


def roll_back_days(
    warehouse: Warehouse, start: date, end: date, archive_dir: str
) -> DataFrame:
    """Delete a date range from the commit log and conversions, along with any map patches this orphans.

    The full rows are first archived to a warehouse at `archive_dir`. Log entries are deleted next, so a
    partially rolled back partition never appears committed. Conversions are deleted last, because a
    restarted job uses them to find the patches to delete. Returns one record per row deleted by this run.
    """
    days = day_range(start, end)
    archive = Warehouse.under(warehouse.spark, archive_dir)
    in_range = F.col("partition_date").between(start, end)
    conversions = scratch.stage(warehouse.conversions.read_days(days))
    log_entries = scratch.stage(warehouse.log.read().filter(in_range))
    remaining = prefilter_by_keys(
        read_other_days(warehouse.conversions, days), conversions, "customer_id"
    )
    orphaned_keys = scratch.stage(
        _sale_days(conversions).subtract(_sale_days(remaining))
    )

    def join_map_to_orphaned_keys(how: str) -> DataFrame:
        return lookup(
            warehouse.matches.read(),
            orphaned_keys,
            _PATCH_KEY_COLUMNS,
            how,
            where=is_repair_row(),
            nulls_match=True,
        )

    patches = scratch.stage(join_map_to_orphaned_keys("left_semi"))
    archive.conversions.append_new(conversions)
    archive.log.table.append_new(log_entries)
    archive.matches.append_new(patches)
    if not log_entries.isEmpty():
        warehouse.log.table.replace(warehouse.log.read().filter(~in_range))
    if not patches.isEmpty():
        warehouse.matches.replace(join_map_to_orphaned_keys("left_anti"))
    if not conversions.isEmpty():
        warehouse.conversions.replace_days(warehouse.conversions.empty(), days)
    return _build_rollback_report(conversions, log_entries, patches)


def _sale_days(conversions: DataFrame) -> DataFrame:
    return (
        conversions.select("customer_id", fallback_date())
        .toDF(*_PATCH_KEY_COLUMNS)
        .distinct()
    )


def _build_rollback_report(
    conversions: DataFrame, log_entries: DataFrame, patches: DataFrame
) -> DataFrame:
    sale_date = fallback_date().alias("sale_date")
    patch_date = F.col("effective_start_date").alias("sale_date")
    deleted_by_table = {
        "conversions": conversions.select(
            F.col("ingest_seq").alias("row_no"),
            "partition_date",
            "customer_id",
            sale_date,
        ),
        "log": log_entries.withColumnRenamed("line_no", "row_no"),
        "matches": patches.select("customer_id", patch_date, "unique_customer_key"),
    }
    table_reports = [
        df.select(F.lit(FOLDER_NAMES[table]).alias("table_name"), "*")
        for table, df in deleted_by_table.items()
    ]
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_reports
    )
