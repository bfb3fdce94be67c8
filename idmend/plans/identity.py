"""Identity resolution: resolve conversions, repair gaps in the identity map and commit passing partitions.

Repairs to the map are append-only.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import TEST_CONVERSION_IDS
from idmend.operators.coverage import failing_rows
from idmend.operators.history import MAX_DISTANCE_DAYS, matches_from_history
from idmend.operators.repair import (
    Grain,
    missing_customer_days,
    repair_matches,
    repair_outcomes,
)
from idmend.operators.resolve import (
    changed_resolutions,
    changed_map_rows,
    covered,
    resolve_identities,
)
from idmend.plans.data_tests import check_daily_coverage, check_gaps_closed
from idmend.sources import scratch
from idmend.sources.day_log import DayLog
from idmend.sources.frames import load_days
from idmend.sources.tables import DatePartitionedTable, Table

# A start date early enough to include the full history.
FULL_REFRESH = date(2020, 1, 1)


def refresh_resolved(
    conversions: DataFrame,
    matches: DataFrame,
    resolved: DatePartitionedTable,
    refresh_date: date = FULL_REFRESH,
) -> None:
    """Resolve conversions loaded on or after `refresh_date` and overwrite those partitions in `resolved`."""
    recent = conversions.filter(F.col("partition_date") >= refresh_date)
    resolved.replace_since(resolve_identities(recent, matches), refresh_date)


def refresh_changed(
    resolved: DatePartitionedTable, old_map: DataFrame, new_map: DataFrame
) -> list[date]:
    """Incrementally refresh `resolved` from `old_map` to `new_map`, and return the rewritten partition dates.

    The result matches a full refresh, but only rows covered by a changed map row are
    resolved again, and only partitions with a changed resolution are overwritten.
    """
    with scratch.ScratchWorkspace(resolved.spark, "refresh") as workspace:
        changes = workspace.stage(changed_map_rows(old_map, new_map))
        affected = workspace.stage(
            covered(resolved.read(), changes, F.col("effective_date"))
        )
        updated = workspace.stage(changed_resolutions(affected, new_map))
        days = load_days(updated)
        unchanged = resolved.read_days(days).join(
            updated, ["partition_date", "ingest_seq"], "left_anti"
        )
        resolved.replace_days(unchanged.unionByName(updated), days)
    return days


def append_matches(new_matches: DataFrame, matches: Table) -> DataFrame:
    """Append rows to the identity map and return them as written.

    The rows are staged first, since recomputing would generate different random keys or find the gaps already covered.
    """
    inserted = scratch.stage(new_matches.select(matches.schema.names))
    matches.append(inserted)
    return inserted


def repair_map(
    conversions: DataFrame,
    matches: Table,
    grain: Grain = "conversion",
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Append and return self-matches for the coverage gaps in `conversions`.

    A "customer_day" repair must close every repairable gap, so it also validates the map after writing.
    """
    inserted = append_matches(
        repair_matches(conversions, matches.read(), grain, excluded_ids), matches
    )
    if grain == "customer_day":
        _require_covered(inserted, matches)
    return inserted


def repair_from_history(
    conversions: DataFrame,
    matches: Table,
    max_distance_days: int = MAX_DISTANCE_DAYS,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Fill the same gaps as a "customer_day" repair, inferring identities from the map's history where possible.

    Returns the appended rows, each with the `basis` of its identity.
    """
    with scratch.ScratchWorkspace(matches.spark, "gaps") as workspace:
        gaps = workspace.stage(
            missing_customer_days(conversions, matches.read(), excluded_ids)
        )
        inserted = scratch.stage(
            matches_from_history(gaps, matches.read(), max_distance_days)
        )
    matches.append(inserted)
    _require_covered(inserted, matches)
    return inserted


def _require_covered(inserted: DataFrame, matches: Table) -> None:
    gaps = inserted.select("customer_id", "effective_start_date").toDF(
        "old_customer_id", "effective_date"
    )
    check_gaps_closed(gaps, matches.read()).require()


def repair_and_recheck(
    conversions: DataFrame,
    matches: Table,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Test coverage, repair once, retest, and return each failing row's `outcome`.

    There are no retries, since a second repair would fix nothing more. Every gap also fails
    the coverage test, so only the first step scans the full conversions table.
    """
    failed = scratch.stage(
        failing_rows(conversions.drop("unique_key"), matches.read(), excluded_ids)
    )
    matches.append(repair_matches(failed, matches.read(), "customer_day", excluded_ids))
    return repair_outcomes(failed, matches.read())


def commit_partitions(
    conversions: DataFrame,
    matches: DataFrame,
    log: DayLog,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
    threshold: float = 0.0,
) -> DataFrame:
    """Commit the published partitions in which at most `threshold` of the eligible rows fail the coverage test.

    Returns the commit log, with new entries flagged by `is_new`.
    """
    partition_col = F.col("partition_date")
    pending_days = log.unfinished(load_days(conversions))
    coverage_test = check_daily_coverage(
        conversions.filter(partition_col.isin(pending_days)),
        matches,
        threshold,
        excluded_ids,
    )
    failing_days = load_days(coverage_test.failures)
    committed_days = log.commit(set(pending_days) - set(failing_days))
    return log.read().withColumn("is_new", partition_col.isin(committed_days))
