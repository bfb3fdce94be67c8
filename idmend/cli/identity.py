"""Commands for identity resolution, coverage tests, map repair and partition commits."""

from __future__ import annotations

from argparse import Namespace

from idmend.cli.commands import (
    JobRegistry,
    read_input,
    read_identity_map,
    read_published,
    show,
    show_counts,
)
from idmend.plans import data_tests, identity
from idmend.sources import schemas
from idmend.sources.tables import DatePartitionedTable
from idmend.sources.warehouse import Warehouse

jobs = JobRegistry()


@jobs.add("resolve", "output", "refresh-date")
def _resolve(warehouse: Warehouse, args: Namespace) -> None:
    """Write each published conversion with its customer's identity as of the sale date."""
    resolved_table = DatePartitionedTable(
        warehouse.spark, args.output, schemas.RESOLVED_CONVERSIONS
    )
    identity.refresh_resolved(
        read_published(warehouse),
        read_identity_map(warehouse),
        resolved_table,
        args.refresh_date,
    )


@jobs.add("resolve-changed", "output", "old-map")
def _resolve_changed(warehouse: Warehouse, args: Namespace) -> None:
    """Refresh only the resolved conversions affected by identity map changes."""
    resolved_table = DatePartitionedTable(
        warehouse.spark, args.output, schemas.RESOLVED_CONVERSIONS
    )
    old_map_df = read_input(warehouse, args.old_map, schemas.MATCHES)
    print(
        f"Rewrote {len(identity.refresh_changed(resolved_table, old_map_df, read_identity_map(warehouse)))} days."
    )


@jobs.add("test-coverage", "threshold", "exclude")
def _test_coverage(warehouse: Warehouse, args: Namespace) -> None:
    """Test that every published conversion has an identity on its UTC demand date."""
    published_df = read_published(warehouse)
    matches_df = read_identity_map(warehouse)
    if args.threshold is None:
        data_tests.check_conversion_coverage(
            published_df, matches_df, args.exclude
        ).require()
    else:
        data_tests.check_daily_coverage(
            published_df, matches_df, args.threshold, args.exclude
        ).require()


@jobs.add("repair", "grain", "exclude")
def _repair(warehouse: Warehouse, args: Namespace) -> None:
    """Append one-day self-matches for the conversions that have no identity."""
    inserted_df = identity.repair_map(
        read_published(warehouse), warehouse.matches, args.grain, args.exclude
    )
    print(f"Inserted {inserted_df.count()} map rows.")


@jobs.add("repair-from-history", "within", "exclude")
def _repair_from_history(warehouse: Warehouse, args: Namespace) -> None:
    """Fill coverage gaps from customer id variants or nearby validity intervals, falling back to self-matches."""
    published_df = read_published(warehouse)
    show_counts(
        identity.repair_from_history(
            published_df, warehouse.matches, args.within, args.exclude
        ),
        "basis",
    )


@jobs.add("recheck", "exclude")
def _recheck(warehouse: Warehouse, args: Namespace) -> None:
    """Test coverage, repair the identity map, retest and report counts by outcome."""
    show_counts(
        identity.repair_and_recheck(
            read_published(warehouse), warehouse.matches, args.exclude
        ),
        "outcome",
    )


@jobs.add("commit", "threshold", "exclude")
def _commit(warehouse: Warehouse, args: Namespace) -> None:
    """Record the published partitions that pass the coverage test in the commit log."""
    published_df = read_published(warehouse)
    matches_df = read_identity_map(warehouse)
    log_df = identity.commit_partitions(
        published_df, matches_df, warehouse.log, args.exclude, args.threshold or 0.0
    )
    show(log_df.filter("is_new"))
