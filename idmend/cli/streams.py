"""Streaming commands that process all data available since the last checkpoint and then stop."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from idmend.cli.commands import JobRegistry, read_identity_map, show_counts
from idmend.plans.data_tests import DataTest
from idmend.sources import schemas
from idmend.sources.tables import Table
from idmend.sources.warehouse import Warehouse
from idmend.streaming import identity, loading

STREAM_OPTIONS = ("checkpoint", "batch-files")

jobs = JobRegistry()


def _read_updates_stream(warehouse: Warehouse, args: Namespace) -> DataFrame:
    return Table(warehouse.spark, args.updates, schemas.MATCH_UPDATES).read_stream(
        args.batch_files
    )


@jobs.add("incremental", "checkpoint", "exclude")
def _load_incremental(warehouse: Warehouse, args: Namespace) -> None:
    """Publish, repair and commit the landing files that have arrived since the last run."""
    loading.incremental_backfill(warehouse, args.checkpoint, args.exclude)


@jobs.add("stream-ingest", "lines", "output", *STREAM_OPTIONS)
def _ingest(warehouse: Warehouse, args: Namespace) -> None:
    """Clean new lines, write valid ones to a raw table and quarantine the rest."""
    lines_stream = Table(
        warehouse.spark, args.lines, schemas.LANDING_LINES
    ).read_stream(args.batch_files)
    loading.ingest_lines(lines_stream, args.output, args.checkpoint)


@jobs.add("stream-keys", "output", *STREAM_OPTIONS)
def _keys(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain a table of duplicate keys in the landing zone, and test that it is empty."""
    raw_stream = warehouse.landing.read_stream(args.batch_files)
    duplicates_df = loading.monitor_duplicate_keys(
        raw_stream, args.output, args.checkpoint
    )
    DataTest("keys are unique", duplicates_df).require()


@jobs.add("stream-resolve", "output", *STREAM_OPTIONS)
def _resolve(warehouse: Warehouse, args: Namespace) -> None:
    """Resolve the identity of each new landing row and append it to the output table."""
    raw_stream = warehouse.landing.read_stream(args.batch_files)
    identity.resolve_identity_stream(
        raw_stream, read_identity_map(warehouse), args.output, args.checkpoint
    )


@jobs.add("stream-repair", *STREAM_OPTIONS, "exclude")
def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Repair the identity map for newly published conversions."""
    published_stream = warehouse.conversions.read_stream(args.batch_files)
    identity.repair_identity_stream(
        published_stream, warehouse.matches, args.checkpoint, args.exclude
    )


@jobs.add("stream-coverage", "output", *STREAM_OPTIONS, "exclude")
def _track_coverage(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain a table of landing row counts and coverage gaps by hour of sale."""
    raw_stream = warehouse.landing.read_stream(args.batch_files)
    identity.monitor_hourly_coverage(
        raw_stream,
        read_identity_map(warehouse),
        args.output,
        args.checkpoint,
        args.exclude,
    )


@jobs.add("stream-identities", "updates", "output", *STREAM_OPTIONS)
def _track_identities(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain a table of the latest identity update for each customer."""
    identity.track_current_identities(
        _read_updates_stream(warehouse, args), args.output, args.checkpoint
    )


@jobs.add("stream-gaps", "updates", "output", *STREAM_OPTIONS, "exclude")
def _track_gaps(warehouse: Warehouse, args: Namespace) -> None:
    """Maintain a table of unmatched landing rows and the identity updates that resolve them."""
    raw_stream = warehouse.landing.read_stream(args.batch_files)
    updates_stream = _read_updates_stream(warehouse, args)
    show_counts(
        identity.close_gaps(
            raw_stream,
            updates_stream,
            read_identity_map(warehouse),
            args.output,
            args.checkpoint,
            args.exclude,
        ),
        "status",
    )
