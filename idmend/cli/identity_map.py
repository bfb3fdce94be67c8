"""Commands that build, update, validate and compact the identity map."""

from __future__ import annotations

from argparse import Namespace

from idmend.cli.commands import JobRegistry, read_input, read_identity_map, show_counts
from idmend.plans import map_jobs
from idmend.sources import schemas
from idmend.sources.tables import Table
from idmend.sources.warehouse import Warehouse

jobs = JobRegistry()


def _output_map_table(warehouse: Warehouse, args: Namespace) -> Table:
    return Table(warehouse.spark, args.output, schemas.MATCHES)


@jobs.add("apply-updates", "updates", "quarantine")
def _apply_updates(warehouse: Warehouse, args: Namespace) -> None:
    """Merge updates into the identity map, keeping a backup of the previous version alongside it."""
    updates_df = read_input(warehouse, args.updates, schemas.MATCH_UPDATES)
    quarantine_table = Table(warehouse.spark, args.quarantine, schemas.MATCH_UPDATES)
    show_counts(
        map_jobs.apply_match_updates(updates_df, warehouse.matches, quarantine_table),
        "action",
    )


@jobs.add("validate-map", "quarantine")
def _validate_map(warehouse: Warehouse, args: Namespace) -> None:
    """Validate the identity map and copy invalid rows to a quarantine table."""
    quarantine_table = Table(
        warehouse.spark, args.quarantine, schemas.QUARANTINED_MATCHES
    )
    map_jobs.validate(read_identity_map(warehouse), quarantine_table).require()


@jobs.add("compact-map", "output")
def _compact_map(warehouse: Warehouse, args: Namespace) -> None:
    """Write the identity map with contiguous intervals merged per customer and identity."""
    map_jobs.compact(read_identity_map(warehouse), _output_map_table(warehouse, args))


@jobs.add("flatten-map", "output")
def _flatten_map(warehouse: Warehouse, args: Namespace) -> None:
    """Write the identity map as a timeline of non-overlapping intervals."""
    map_jobs.flatten(
        read_identity_map(warehouse),
        Table(warehouse.spark, args.output, schemas.TIMELINE),
    )


@jobs.add("prune-map", "output")
def _prune_map(warehouse: Warehouse, args: Namespace) -> None:
    """Write the identity map without the unnecessary self-matches left by earlier repairs."""
    show_counts(
        map_jobs.prune_self_matches(
            read_identity_map(warehouse), _output_map_table(warehouse, args)
        ),
        "reason",
    )


@jobs.add("discover-map", "records", "output")
def _discover_map(warehouse: Warehouse, args: Namespace) -> None:
    """Write a new identity map that groups customers who share an email or phone number."""
    map_jobs.discover(
        read_input(warehouse, args.records, schemas.CUSTOMER_RECORDS),
        _output_map_table(warehouse, args),
    )


@jobs.add("learn-map", "records", "pairs", "day", "output")
def _learn_identity_map(warehouse: Warehouse, args: Namespace) -> None:
    """Write the identity map with a trained matcher's predictions, effective from the given date."""
    records_df = read_input(warehouse, args.records, schemas.CUSTOMER_RECORDS)
    pairs_df = read_input(warehouse, args.pairs, schemas.REVIEWED_PAIRS)
    show_counts(
        map_jobs.relearn_identity_map(
            records_df,
            pairs_df,
            read_identity_map(warehouse),
            args.day,
            _output_map_table(warehouse, args),
        ),
        "action",
    )


@jobs.add("customer-master", "records", "day", "output")
def _build_customer_master(warehouse: Warehouse, args: Namespace) -> None:
    """Write one contact record per canonical identity as of the given date."""
    records_df = read_input(warehouse, args.records, schemas.CUSTOMER_RECORDS)
    target_table = Table(warehouse.spark, args.output, schemas.CUSTOMER_MASTER)
    map_jobs.build_customer_master(
        records_df, read_identity_map(warehouse), args.day, target_table
    )
