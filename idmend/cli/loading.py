"""Commands for ingestion, backfills, deduplication and updates to published partitions."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.cli.commands import JobRegistry, read_published, read_raw, show, show_counts
from idmend.errors import DataTestError
from idmend.operators.sketches import estimate_conversions
from idmend.plans import (
    backfill,
    cure,
    daily_models,
    data_tests,
    finish,
    ingest,
    publish,
    rollback,
    summaries,
)
from idmend.sources import schemas
from idmend.sources.deliveries import read_delivered_lines
from idmend.sources.frames import load_days
from idmend.sources.tables import (
    DatePartitionedTable,
    Table,
    list_day_partitions,
    day_range,
)
from idmend.sources.warehouse import Warehouse

jobs = JobRegistry()


def _read_deliveries(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if not list_day_partitions(warehouse.spark, args.deliveries):
        raise FileNotFoundError(f"No day folders in {args.deliveries}")
    return read_delivered_lines(
        warehouse.spark, args.deliveries, day_range(args.start, args.end)
    )


def _quarantine_table(warehouse: Warehouse, args: Namespace) -> DatePartitionedTable:
    return DatePartitionedTable(
        warehouse.spark, args.quarantine, schemas.QUARANTINED_LINES
    )


def _report_load_result(report: backfill.DayReport | None) -> None:
    if not report:
        print(
            "The log is empty, so there is no next day. Start with a backfill of a range."
        )
        return
    print(", ".join(f"{name}={value}" for name, value in report._asdict().items()))
    if not report.committed:
        raise DataTestError(
            f"{report.n_failing_after} conversions still have no identity."
        )


@jobs.add("load", "deliveries", "start", "end", "quarantine", "exclude")
def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Load the delivered files for pending partitions end to end: clean, publish, repair and commit."""
    lines_df = _read_deliveries(warehouse, args)
    quarantine_table = _quarantine_table(warehouse, args)
    show(
        ingest.load_deliveries(
            lines_df, warehouse, quarantine_table, args.exclude
        ).orderBy("partition_date")
    )


@jobs.add("ingest", "deliveries", "start", "end", "quarantine")
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Clean delivered files, write them to the landing zone and quarantine invalid lines."""
    ingest.ingest_lines(
        _read_deliveries(warehouse, args),
        warehouse.landing.as_table(),
        _quarantine_table(warehouse, args),
    )


@jobs.add("ingest-clean", "deliveries", "start", "end")
def _ingest_clean(warehouse: Warehouse, args: Namespace) -> None:
    """Scrub delivered files, but let only days without bad lines or repeated keys into the landing folders."""
    outcomes_df = ingest.ingest_clean_days(
        _read_deliveries(warehouse, args), warehouse.landing.as_table()
    )
    show(outcomes_df.orderBy("partition_date"))
    data_tests.DataTest(
        "delivered days are clean", outcomes_df.filter(F.col("outcome") != "ok")
    ).require()


@jobs.add("backfill", "start", "end", "exclude")
def _backfill(warehouse: Warehouse, args: Namespace) -> None:
    """Load, deduplicate, publish, repair and commit every pending partition in a date range."""
    show(backfill.backfill(warehouse, args.start, args.end, args.exclude))


@jobs.add("finish", "models", "output", "threshold", "exclude")
def _process_pending_days(warehouse: Warehouse, args: Namespace) -> None:
    """Load pending partitions, impute timestamps, model, repair, resolve and commit those within the warning threshold."""
    resolved_table = DatePartitionedTable(
        warehouse.spark, args.output, schemas.RESOLVED_CONVERSIONS
    )
    threshold = finish.FAILING_SHARE if args.threshold is None else args.threshold
    report_df = finish.finish_days(
        warehouse, args.models, resolved_table, threshold, args.exclude
    )
    show(report_df)
    data_tests.DataTest(
        "pending days are finished", report_df.filter(~F.col("logged"))
    ).require()


@jobs.add("next-day", "exclude")
def _load_next_day(warehouse: Warehouse, args: Namespace) -> None:
    """Load the day after the last commit log entry, and commit it if the coverage test then passes."""
    _report_load_result(backfill.backfill_next_day(warehouse, args.exclude))


@jobs.add("daily-loop", "end", "exclude")
def _run_daily_loop(warehouse: Warehouse, args: Namespace) -> None:
    """Repeat next-day through the end date, stopping at the first partition that is missing or fails coverage."""
    for report in backfill.daily_loop(warehouse, args.end, args.exclude):
        _report_load_result(report)
    print(f"The last finished day is {warehouse.log.last_day()}.")


@jobs.add("day-by-day", "exclude")
def _process_day_by_day(warehouse: Warehouse, args: Namespace) -> None:
    """Backfill all pending partitions as if they were repaired sequentially at conversion grain."""
    show_counts(backfill.backfill_day_by_day(warehouse, args.exclude), "partition_date")


@jobs.add("test-keys")
def _test_keys(warehouse: Warehouse, args: Namespace) -> None:
    """Test that keys in the landing zone are unique."""
    data_tests.check_unique_keys(read_raw(warehouse)).require()


@jobs.add("fix-keys", "day")
def _deduplicate_keys(warehouse: Warehouse, args: Namespace) -> None:
    """Remove one day's duplicate keys from a Parquet landing zone."""
    publish.fix_duplicate_keys(warehouse.landing.as_table(), args.day)


@jobs.add("rebuild", "start", "end")
def _rebuild(warehouse: Warehouse, args: Namespace) -> None:
    """Rebuild a range of published partitions from the deduplicated landing rows."""
    publish.rebuild_partitions(
        read_raw(warehouse), warehouse.conversions, day_range(args.start, args.end)
    )


@jobs.add("merge-late")
def _merge_late(warehouse: Warehouse, args: Namespace) -> None:
    """Merge late-arriving landing rows into committed partitions, skipping keys that are already published."""
    show_counts(
        publish.merge_landed_rows(warehouse, load_days(read_raw(warehouse))), "action"
    )


@jobs.add("upsert", "start", "end")
def _upsert(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert the latest landing row per key in a date range into the published conversions."""
    publish.upsert_conversions(
        warehouse.landing.read_days(day_range(args.start, args.end)),
        warehouse.conversions,
    )


@jobs.add("cure-times", "origins", "quarantine")
def _impute_demand_times(warehouse: Warehouse, args: Namespace) -> None:
    """Impute missing UTC demand timestamps in published rows, and quarantine rows with no timestamp at all."""
    lineage_table = DatePartitionedTable(
        warehouse.spark, args.origins, schemas.DERIVED_TIMESTAMPS
    )
    quarantine_table = DatePartitionedTable(
        warehouse.spark, args.quarantine, schemas.CONVERSIONS
    )
    show_counts(
        cure.impute_demand_times(
            warehouse.conversions, lineage_table, quarantine_table
        ),
        "origin",
    )


@jobs.add("roll-back", "start", "end", "archive")
def _roll_back(warehouse: Warehouse, args: Namespace) -> None:
    """Archive and delete a range of partitions, along with the self-matches that only they needed."""
    show_counts(
        rollback.roll_back_days(warehouse, args.start, args.end, args.archive),
        "table_name",
    )


@jobs.add("build-models", "day", "output")
def _build_models(warehouse: Warehouse, args: Namespace) -> None:
    """Build and test one daily partition of the order, customer and sender tables."""
    raw_df = warehouse.landing.read_days([args.day])
    show(
        daily_models.build_daily_models(
            raw_df, warehouse.conversions.read(), args.day, args.output
        )
    )


@jobs.add("sketch-days", "start", "end", "output")
def _sketch_days(warehouse: Warehouse, args: Namespace) -> None:
    """Store a sketch per published partition in a range, and estimate distinct conversions from all stored sketches."""
    sketch_table = DatePartitionedTable(
        warehouse.spark, args.output, schemas.DAILY_SKETCHES
    )
    summaries.update_daily_sketches(
        warehouse.conversions.read_days(day_range(args.start, args.end)), sketch_table
    )
    show(estimate_conversions(sketch_table.read()).orderBy("partition_date"))


@jobs.add("store-key-filter", "output")
def _store_key_filter(warehouse: Warehouse, args: Namespace) -> None:
    """Write a Bloom filter of all published keys, for screening later loads."""
    summaries.store_key_filter(
        read_published(warehouse),
        Table(warehouse.spark, args.output, schemas.KEY_BLOOM_FILTER),
    )
