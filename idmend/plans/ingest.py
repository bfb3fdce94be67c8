"""Ingest delivered lines into the typed raw table. Reloading a partition overwrites it."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import TEST_CONVERSION_IDS
from idmend.operators.joins import lookup
from idmend.operators.scrub import (
    accepted_rows,
    as_raw_conversions,
    day_outcomes,
    rejected_lines,
    scrub_lines,
)
from idmend.plans.backfill import BackfillRun
from idmend.plans.publish import merge_landed_rows
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame, load_days, count_rows_by_day
from idmend.sources.tables import DatePartitionedTable
from idmend.sources.warehouse import Warehouse

_DELIVERY_COUNTS = schemas.build_schema(
    partition_date=schemas.DATE, n_rejected=schemas.LONG, n_late=schemas.LONG
)


def _to_raw_rows(raw: DatePartitionedTable, scrubbed: DataFrame) -> DataFrame:
    """Return accepted rows keyed to match `raw`: by file and line, or by `ingest_seq` as in the landing zone."""
    accepted = accepted_rows(scrubbed)
    return (
        as_raw_conversions(accepted) if "ingest_seq" in raw.schema.names else accepted
    )


def ingest_lines(
    lines: DataFrame, raw: DatePartitionedTable, quarantine: DatePartitionedTable
) -> None:
    """Overwrite the partitions in `lines`, writing valid rows to `raw` and rejected lines to `quarantine`."""
    with scratch.ScratchWorkspace(lines.sparkSession, "scrubbed") as workspace:
        scrubbed = workspace.stage(scrub_lines(lines))
        days = load_days(scrubbed)
        quarantine.replace_days(rejected_lines(scrubbed), days)
        raw.replace_days(_to_raw_rows(raw, scrubbed), days)


def quarantine_lines(lines: DataFrame, quarantine: DatePartitionedTable) -> None:
    """Quarantine invalid lines for their senders to correct, without loading the valid ones."""
    quarantine.replace_days(rejected_lines(scrub_lines(lines)), load_days(lines))


def ingest_clean_days(lines: DataFrame, raw: DatePartitionedTable) -> DataFrame:
    """Publish only the days without rejected lines or repeated keys, and return every day's outcome."""
    with scratch.ScratchWorkspace(lines.sparkSession, "scrubbed") as workspace:
        scrubbed = workspace.stage(scrub_lines(lines))
        outcomes = scratch.stage(day_outcomes(scrubbed))
        raw.replace_days(
            _to_raw_rows(raw, scrubbed),
            load_days(outcomes.filter(F.col("outcome") == "ok")),
        )
    return outcomes


def load_deliveries(
    lines: DataFrame,
    warehouse: Warehouse,
    quarantine: DatePartitionedTable,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Process `lines` end to end: clean and write them to the landing zone, then publish, repair and commit.

    Pending partitions are fully loaded and backfilled; those with no accepted lines stay pending. For
    committed partitions, only files not yet in the landing zone are added. Returns, per partition,
    `n_rejected`, the backfill counts and `n_late`, the rows this run added to a committed partition.
    """
    delivered_days = load_days(lines)
    pending_days = warehouse.log.unfinished(delivered_days)
    committed_days = [day for day in delivered_days if day not in pending_days]
    late_counts = (
        _load_late_files(lines, committed_days, warehouse, quarantine, excluded_ids)
        if committed_days
        else Counter()
    )
    ingest_lines(
        lines.filter(F.col("partition_date").isin(pending_days)),
        warehouse.landing.as_table(),
        quarantine,
    )
    report = BackfillRun.of_days(warehouse, pending_days, excluded_ids).finish()
    rejected_counts = count_rows_by_day(quarantine.read_days(delivered_days))
    daily_counts = [
        (day, rejected_counts[day], late_counts[day]) for day in delivered_days
    ]
    counts = literal_frame(warehouse.spark, daily_counts, _DELIVERY_COUNTS)
    joined = counts.join(report, "partition_date", "left").fillna(0)
    return joined.select("partition_date", "n_rejected", *report.columns[1:], "n_late")


def _load_late_files(
    lines: DataFrame,
    days: list[date],
    warehouse: Warehouse,
    quarantine: DatePartitionedTable,
    excluded_ids: Collection[str],
) -> Counter[date]:
    """Load late-arriving files. Each step reads the stored tables, so a rerun recovers from an interruption."""
    file_key_cols = ["partition_date", "source_file_name"]
    landed = warehouse.landing.read_days(days)
    existing_files = landed.select(file_key_cols).distinct()
    new_lines = lookup(
        lines.filter(F.col("partition_date").isin(days)),
        existing_files,
        file_key_cols,
        "left_anti",
    )
    with scratch.ScratchWorkspace(warehouse.spark, "late-files") as workspace:
        scrubbed = workspace.stage(scrub_lines(new_lines))
        quarantine.append_new(rejected_lines(scrubbed))
        warehouse.landing.append(as_raw_conversions(accepted_rows(scrubbed), landed))
    late_counts = count_rows_by_day(
        merge_landed_rows(warehouse, days).filter(F.col("action") == "inserted")
    )
    BackfillRun.of_days(warehouse, days, excluded_ids).repair()
    return late_counts
