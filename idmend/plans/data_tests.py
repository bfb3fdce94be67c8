"""Data quality tests that gate a load. Each queries for failing rows and passes if there are none."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.errors import DataTestError
from idmend.functions.conversions import TEST_CONVERSION_IDS
from idmend.operators.coverage import coverage_check, failing_shares
from idmend.operators.dedup import duplicate_keys
from idmend.operators.joins import HotKeys
from idmend.operators.resolve import uncovered


@dataclass(frozen=True)
class DataTest:
    name: str
    failures: DataFrame

    @cached_property
    def passed(self) -> bool:
        return self.failures.isEmpty()

    def require(self) -> None:
        """Raise `DataTestError` if the test fails. The message omits the rows because they identify customers."""
        if not self.passed:
            raise DataTestError(
                f"Failed with {self.failures.count()} rows: {self.name}"
            )


def check_unique_keys(raw: DataFrame) -> DataTest:
    return DataTest("keys are unique", duplicate_keys(raw))


def check_conversion_coverage(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataTest:
    return DataTest(
        "conversions have an identity",
        coverage_check(conversions, matches, excluded_ids),
    )


def check_daily_coverage(
    conversions: DataFrame,
    matches: DataFrame,
    threshold: float,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataTest:
    """Test coverage per partition, failing only those whose failure rate among eligible rows exceeds `threshold`."""
    failing_partitions = failing_shares(conversions, matches, excluded_ids).filter(
        F.col("failing_share") > threshold
    )
    return DataTest(
        f"at most {threshold:.1%} of a day's conversions lack an identity",
        failing_partitions,
    )


def check_gaps_closed(
    gaps: DataFrame, matches: DataFrame, *, hot: HotKeys | None = None
) -> DataTest:
    """Test that the identity map covers all `gaps` after a repair.

    A repair only appends single-day rows, so only the original `gaps` need rechecking, and only against such rows.
    """
    gap_keys = gaps.withColumnRenamed("old_customer_id", "customer_id")
    single_day_matches = matches.filter(
        F.col("effective_start_date") == F.col("effective_end_date")
    )
    return DataTest(
        "no repairable gap is left",
        uncovered(gap_keys, single_day_matches, F.col("effective_date"), hot=hot),
    )
