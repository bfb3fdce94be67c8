"""Backfill pending load days: load, deduplicate by key, publish, repair the map and commit to the log.

Writes are not transactional across tables. Instead, every write is idempotent and the log is
written last, so a job interrupted at any point can be rerun.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import TEST_CONVERSION_IDS, utc_demand_date
from idmend.operators.conversions import distinct_conversions
from idmend.operators.coverage import failing_rows
from idmend.operators.dedup import new_rows, duplicate_keys_for_load
from idmend.operators.joins import NO_HOT_KEYS, HotKeys, day_totals_and_hot_customers
from idmend.operators.repair import (
    customer_day_matches,
    daily_repairs,
    gap_summary,
    repair_matches,
)
from idmend.plans.data_tests import check_gaps_closed
from idmend.plans.publish import publish_days
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame, count_rows_by_day
from idmend.sources.key_index import KeyIndex
from idmend.sources.warehouse import Warehouse

BACKFILL_REPORT = schemas.build_schema(
    partition_date=schemas.DATE,
    n_loaded=schemas.LONG,
    n_duplicates=schemas.LONG,
    n_published=schemas.LONG,
    n_unrepairable=schemas.LONG,
    n_matches_added=schemas.LONG,
)


class PublishedDays(NamedTuple):
    """A run's published conversion partitions, with their row counts and the hot customer keys for joins."""

    rows: DataFrame
    n_rows: Counter[date]
    hot: HotKeys


@dataclass(frozen=True)
class BackfillRun:
    """A backfill's write steps, to be run in order: publish, repair, commit. Each handles all pending days."""

    warehouse: Warehouse
    n_loaded: dict[date, int]
    excluded_ids: Collection[str]

    @classmethod
    def plan(
        cls,
        warehouse: Warehouse,
        start: date = date.min,
        end: date = date.max,
        excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
    ) -> BackfillRun:
        """Create a run for the uncommitted days from `start` through `end`."""
        pending = warehouse.log.unfinished(
            day for day in warehouse.landing.days() if start <= day <= end
        )
        return cls.of_days(warehouse, pending, excluded_ids)

    @classmethod
    def of_days(
        cls, warehouse: Warehouse, days: Iterable[date], excluded_ids: Collection[str]
    ) -> BackfillRun:
        """Create a run for the `days` that have landing rows. Empty days stay pending."""
        return cls(
            warehouse,
            count_rows_by_day(warehouse.landing.read_days(days)),
            excluded_ids,
        )

    @property
    def days(self) -> list[date]:
        return sorted(self.n_loaded)

    def publish(self) -> None:
        """Overwrite the run's conversion partitions, which also clears partial output from an interrupted load."""
        publish_days(
            self.warehouse.landing.read_days(self.days),
            self.warehouse.conversions,
            self.days,
        )

    def read_published(self) -> PublishedDays:
        conversions = self.warehouse.conversions.read_days(self.days)
        return PublishedDays(
            conversions, *day_totals_and_hot_customers(conversions, len(self.days))
        )

    def repair(self, published: PublishedDays | None = None) -> DataFrame:
        """Append one self-match per uncovered customer and sale date, validate the map, and return daily counts.

        Pass in the result of `read_published` to share it with later steps.
        """
        matches = self.warehouse.matches
        conversions, n_published, hot = published or self.read_published()
        with scratch.ScratchWorkspace(self.warehouse.spark, "gaps") as workspace:
            old_map = matches.read()
            gaps = workspace.stage(
                gap_summary(conversions, old_map, self.excluded_ids, hot=hot)
            )
            n_unrepairable, n_added = _day_counts(gaps)
            if n_added:
                repairable_gaps = gaps.filter("repairable")
                matches.append(customer_day_matches(repairable_gaps))
                # Only the new files can cover these gaps. One row per customer and day needs no skew handling.
                check_gaps_closed(
                    repairable_gaps, matches.read_added(old_map), hot=NO_HOT_KEYS
                ).require()
        report = [
            (
                day,
                n_loaded,
                n_loaded - n_published[day],
                n_published[day],
                n_unrepairable[day],
                n_added[day],
            )
            for day, n_loaded in sorted(self.n_loaded.items())
        ]
        return literal_frame(self.warehouse.spark, report, BACKFILL_REPORT)

    def commit(self) -> None:
        self.warehouse.log.commit(self.days)

    def finish(self) -> DataFrame:
        """Publish, repair and commit, then return the report."""
        if not self.days:
            return literal_frame(self.warehouse.spark, [], BACKFILL_REPORT)
        self.publish()
        report = self.repair()
        self.commit()
        return report


def _day_counts(gaps: DataFrame) -> tuple[Counter[date], Counter[date]]:
    """Count unrepairable and repairable gaps per load day in a single aggregation."""
    totals = {False: Counter(), True: Counter()}
    for day, repairable, total in (
        gaps.groupBy("partition_date", "repairable").sum("n_gaps").collect()
    ):
        totals[repairable][day] = total
    return totals[False], totals[True]


def backfill(
    warehouse: Warehouse,
    start: date = date.min,
    end: date = date.max,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Process every pending day from `start` through `end`, and return one row of counts per day.

    Gaps without a sale date or a file can't be repaired. They are counted but don't block the commit.
    Rows are deduplicated against the keys of all days outside the run, so the range should include
    every day with rows left by an interrupted load.
    """
    return BackfillRun.plan(warehouse, start, end, excluded_ids).finish()


def backfill_day_by_day(
    warehouse: Warehouse, excluded_ids: Collection[str] = TEST_CONVERSION_IDS
) -> DataFrame:
    """Backfill with the same result as loading each pending day in turn and repairing per conversion.

    Returns the inserted map rows, each with the `partition_date` whose repair produced it.
    """
    run = BackfillRun.plan(warehouse, excluded_ids=excluded_ids)
    if not run.days:
        return warehouse.matches.empty().withColumn(
            "partition_date", F.lit(None).cast("date")
        )
    run.publish()
    matches = warehouse.matches.read()
    inserts = scratch.stage(
        daily_repairs(warehouse.conversions.read(), matches, run.days, excluded_ids)
    )
    # Undated rows cover no days, so deduplicate them by key in case an interrupted run already wrote them.
    undated_keys = (
        matches.filter(F.col("effective_start_date").isNull())
        .select("unique_customer_key")
        .distinct()
    )
    warehouse.matches.append(
        inserts.join(undated_keys, "unique_customer_key", "left_anti")
    )
    run.commit()
    return inserts


class DayReport(NamedTuple):
    partition_date: date
    n_loaded: int
    n_duplicates: int
    n_failing_before: int
    n_inserted: int
    n_failing_after: int
    committed: bool


def backfill_next_day(
    warehouse: Warehouse, excluded_ids: Collection[str] = TEST_CONVERSION_IDS
) -> DayReport | None:
    """Load the day after the last log entry, and commit it only if the whole table passes the coverage test.

    A failed test triggers one per-conversion repair and one retest. Any error leaves the day
    uncommitted. If the log is empty, writes nothing and returns None.
    """
    last_day = warehouse.log.last_day()
    if last_day is None:
        return None
    day = last_day + timedelta(days=1)
    raw = warehouse.landing.read_days([day])
    table = warehouse.conversions
    matches = warehouse.matches
    index = KeyIndex.of_conversions(table)

    with scratch.ScratchWorkspace(warehouse.spark, "next-day") as workspace:
        duplicates = workspace.stage(
            duplicate_keys_for_load(
                raw, index.holders(raw).filter(F.col("partition_date") != day)
            )
        )
        existing_keys = duplicates.filter(F.col("n_elsewhere") > 0)
        table.replace_days(
            raw if duplicates.isEmpty() else new_rows(raw, existing_keys), [day]
        )
        index.refresh()

        # Every gap also fails the coverage test, so the repair only needs the failing rows.
        failed_rows = workspace.stage(
            failing_rows(table.read().drop("unique_key"), matches.read(), excluded_ids)
        )
        failed_conversions = distinct_conversions(failed_rows, utc_demand_date())
        n_failing_before, n_inserted, n_failing_after = failed_conversions.count(), 0, 0
        if n_failing_before:
            inserts = workspace.stage(
                repair_matches(failed_rows, matches.read(), "conversion", excluded_ids)
            )
            matches.append(inserts)
            n_inserted = inserts.count()
            n_failing_after = check_gaps_closed(
                failed_conversions, matches.read()
            ).failures.count()

    n_loaded = raw.count()
    n_duplicates = n_loaded - table.read_days([day]).count()
    if n_failing_after == 0:
        # Append an entry even if the day is already logged, or the loop would never advance.
        warehouse.log.append([day])
    return DayReport(
        day,
        n_loaded,
        n_duplicates,
        n_failing_before,
        n_inserted,
        n_failing_after,
        n_failing_after == 0,
    )


def daily_loop(
    warehouse: Warehouse, end: date, excluded_ids: Collection[str] = TEST_CONVERSION_IDS
) -> Iterator[DayReport]:
    """Run `backfill_next_day` through `end`, yielding each report and stopping after the first failed day.

    Also stops before a day with no landing folder, which `backfill_next_day` would truncate and commit.
    Already committed days are logged again but not reloaded, as their folders may hold only late-arriving rows.
    """
    while (last_day := warehouse.log.last_day()) and last_day < end:
        day = last_day + timedelta(days=1)
        if day not in warehouse.landing.days():
            return
        if not warehouse.log.unfinished([day]):
            warehouse.log.append([day])
            continue
        report = backfill_next_day(warehouse, excluded_ids)
        yield report
        if not report.committed:
            return
