"""Test the coverage and repair rules on twenty edge-case conversions against manually computed results."""

from datetime import date, datetime

import pytest

from idmend.functions.conversions import fallback_date
from idmend.operators import coverage, repair, resolve
from idmend.operators.conversions import exclude_conversions, total_conversions
from tests import helpers
from tests.helpers import to_multiset, collect_multiset, collect_rows, values


def july(day, *time_parts):
    return datetime(2025, 7, day, *time_parts)


IDENTITY_MAP = [
    ("A", "A", "m1", date(2025, 7, 16), date(2025, 7, 18)),
    ("A", "B", "m2", date(2025, 7, 21), None),
    ("B", "B", "m3", date(2025, 7, 1), None),
    ("B", "Z", "m4", date(2025, 7, 15), date(2025, 7, 17)),
    ("N", "N", "m5", None, None),
]

CONVERSION_CASES = {
    "on the first day": ("c1", "A", "f1", july(16), None, None, None),
    "on the last day": ("c2", "A", "f1", july(18, 23, 59, 59), None, None, None),
    "in a hole though shipped after it": (
        "c3",
        "A",
        "f2",
        july(19),
        july(21),
        None,
        None,
    ),
    "in an open span": ("c4", "A", "f1", datetime(2025, 8, 11), None, None, None),
    "in two spans": ("c5", "B", "f1", july(16), None, None, None),
    "unknown customer": ("c6", "C", "f2", july(17, 10), None, None, None),
    "second line of that order": ("c6", "C", "f2", july(17, 11), None, None, None),
    "second order of that day": ("c7", "C", "f2", july(17, 12), None, None, None),
    "UTC shipping beats local demand": (
        "c8",
        "B",
        "f3",
        None,
        july(20),
        datetime(2025, 6, 30),
        None,
    ),
    "local demand": ("c9", "D", "f4", None, None, july(18), july(20)),
    "local shipping": ("c10", "D", "f4", None, None, None, july(22)),
    "undated": ("c11", "N", "f4", None, None, None, None),
    "no customer": ("c12", None, "f5", july(17), None, None, None),
    "empty customer": ("c13", "", "f2", july(17), None, None, None),
    "test order": ("test12_order3", "E", "f5", july(17), None, None, None),
    "no conversion id": (None, "E", "f5", july(17), None, None, None),
    "no file": ("c14", "F", None, july(17), None, None, None),
    "beyond the open end": ("c15", "B", "f2", datetime(3000, 1, 2), None, None, None),
    "ids that run together": ("x1", "2G", "f6", july(17), None, None, None),
    "the same run together": ("x12", "G", "f6", july(17), None, None, None),
}
UNMATCHED_CONVERSION_IDS = [
    "c3",
    "c6",
    "c7",
    "c9",
    "c10",
    "c11",
    "c13",
    "c14",
    "c15",
    "x1",
    "x12",
]


@pytest.fixture
def sales(spark):
    rows = [
        (seq, case_name, *row, date(2025, 8, 1))
        for seq, (case_name, row) in enumerate(CONVERSION_CASES.items())
    ]
    return helpers.conversions(spark, rows)


@pytest.fixture
def matches(spark):
    return helpers.matches(spark, IDENTITY_MAP)


def test_point_in_time_join_fans_out_only_on_overlapping_spans(sales, matches):
    joined_df = resolve.point_in_time_join(sales, matches, fallback_date())
    assert values(joined_df, "unique_key") == sorted(
        [*CONVERSION_CASES, "in two spans"]
    )


def test_identity_resolves_to_match_with_latest_start_date(sales, matches):
    resolved_rows = collect_rows(
        resolve.resolve_identities(sales, matches), "conversion_id", "og_customer_id"
    )
    assert len(resolved_rows) == len(CONVERSION_CASES)
    assert {
        conversion_id: identity for conversion_id, identity in resolved_rows if identity
    } == {
        "c1": "A",
        "c2": "A",
        "c4": "B",
        "c5": "Z",
        "c8": "B",
    }


def test_coverage_check_is_stricter_than_repair(sales, matches):
    assert values(
        coverage.missing_conversions(sales, matches), "conversion_id"
    ) == sorted(UNMATCHED_CONVERSION_IDS)
    assert values(coverage.coverage_check(sales, matches), "conversion_id") == sorted(
        [*UNMATCHED_CONVERSION_IDS, "c8"]
    )


def test_affected_files_include_null_file_name(sales, matches):
    affected_files_df = coverage.affected_files(coverage.coverage_check(sales, matches))
    assert dict(collect_rows(affected_files_df)) == {
        "f2": 5,
        "f3": 1,
        "f4": 3,
        "f6": 2,
        None: 1,
    }


def test_total_includes_test_orders_and_counts_colliding_fingerprints_once(sales):
    assert collect_rows(total_conversions(sales)) == [(12,)]


def test_null_conversion_ids_are_dropped_with_empty_exclusion_list(sales):
    assert exclude_conversions(sales, []).count() == len(CONVERSION_CASES) - 1


def test_non_null_file_filter_is_equivalent_to_affected_file_filter(sales, matches):
    filtered_df = coverage.filter_by_source_files(
        coverage.missing_conversions(sales, matches),
        coverage.coverage_check(sales, matches),
    )
    inserted_df = repair.repair_matches(sales, matches)
    assert collect_multiset(
        inserted_df, "customer_id", "effective_end_date"
    ) == collect_multiset(filtered_df, "old_customer_id", "effective_date")


@pytest.mark.parametrize(
    ("grain", "n_inserted", "again"),
    [("conversion", 10, [("N", None)]), ("customer_day", 8, [])],
)
def test_remaining_coverage_gaps_after_repair(sales, matches, grain, n_inserted, again):
    inserted_df = repair.repair_matches(sales, matches, grain)
    assert inserted_df.count() == n_inserted

    repaired_df = matches.unionByName(inserted_df)
    assert values(
        coverage.missing_conversions(sales, repaired_df), "conversion_id"
    ) == ["c11", "c14"]
    assert values(coverage.coverage_check(sales, repaired_df), "conversion_id") == [
        "c10",
        "c11",
        "c14",
        "c8",
        "c9",
    ]
    assert collect_multiset(
        repair.repair_matches(sales, repaired_df, grain),
        "customer_id",
        "effective_end_date",
    ) == to_multiset(again)


def test_repair_rejects_unknown_grain(sales, matches):
    with pytest.raises(ValueError, match="grain"):
        repair.repair_matches(sales, matches, "customer")
