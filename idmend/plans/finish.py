"""Process pending partitions end to end, from the landing zone to models, resolved identities and the commit log."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from idmend.functions.conversions import TEST_CONVERSION_IDS
from idmend.operators.clocks import effective_offsets, with_utc_demand
from idmend.operators.coverage import failing_shares
from idmend.operators.dedup import new_rows
from idmend.operators.resolve import resolve_identities
from idmend.plans.backfill import BackfillRun
from idmend.plans.daily_models import build_models
from idmend.plans.publish import read_other_days
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame
from idmend.sources.tables import DatePartitionedTable
from idmend.sources.warehouse import Warehouse

# Maximum fraction of a partition's eligible rows that may fail the coverage test without blocking its commit.
FAILING_SHARE = 0.05

FINISH_REPORT = schemas.build_schema(
    partition_date=schemas.DATE,
    n_published=schemas.LONG,
    n_eligible=schemas.LONG,
    n_failing=schemas.LONG,
    failing_share=schemas.DOUBLE,
    logged=schemas.BOOLEAN,
)


def finish_days(
    warehouse: Warehouse,
    models_dir: str,
    resolved: DatePartitionedTable,
    threshold: float = FAILING_SHARE,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Publish, repair, model and resolve all pending partitions in one batch, and return metrics for each.

    A partition is committed if at most `threshold` of its eligible rows still lack a UTC demand time or
    an identity. Otherwise it stays published but pending, and the next run reprocesses it. All writes
    are idempotent and the log is written last, so an interrupted job can simply be rerun.
    """
    run = BackfillRun.plan(warehouse, excluded_ids=excluded_ids)
    if not run.days:
        return literal_frame(warehouse.spark, [], FINISH_REPORT)
    _publish_with_utc_times(warehouse, run.days)
    published = run.read_published()
    run.repair(published)

    conversions, published_counts, hot_keys = published
    matches = warehouse.matches.read()
    build_models(
        conversions, {day: published_counts[day] for day in run.days}, models_dir
    )
    resolved.replace_days(
        resolve_identities(conversions, matches, hot=hot_keys), run.days
    )

    coverage_by_day = dict.fromkeys(run.days, (0, 0, 0.0))
    coverage_by_day |= {
        row[0]: row[1:]
        for row in failing_shares(
            conversions, matches, excluded_ids, hot=hot_keys
        ).collect()
    }
    committed_days = warehouse.log.commit(
        day
        for day, (*_, failure_rate) in coverage_by_day.items()
        if failure_rate <= threshold
    )
    report = [
        (day, published_counts[day], *coverage_by_day[day], day in committed_days)
        for day in run.days
    ]
    return literal_frame(warehouse.spark, report, FINISH_REPORT)


def _publish_with_utc_times(warehouse: Warehouse, days: list[date]) -> None:
    landing = warehouse.landing
    conversions = warehouse.conversions
    with scratch.ScratchWorkspace(warehouse.spark, "survivors") as workspace:
        deduplicated = workspace.stage(
            new_rows(landing.read_days(days), read_other_days(conversions, days))
        )
        # List files after deduplicating, so the offsets cover every staged row's date even if files arrive in between.
        offsets = workspace.stage(effective_offsets(landing.read_days(landing.days())))
        conversions.replace_days(
            with_utc_demand(deduplicated, offsets, in_force=True), days
        )
