"""Test timeline spans against a reference that expands the identity map to daily granularity."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from idmend.operators import map_upkeep, timeline
from idmend.sources.tables import day_range
from tests.helpers import collect_multiset, match, matches, march, collect_rows


def random_identity_map(seed, base_date):
    """Generate 1 to 200 closed spans per customer, with widely varying lengths, around `base_date`."""
    rng, rows = random.Random(seed), []
    for customer in range(40):
        for _ in range(rng.choice([1, 2, 3, 8, 200])):
            start = base_date + timedelta(days=rng.randrange(-150, 150))
            end = start + timedelta(days=rng.randrange(-1, rng.choice([1, 4, 30, 300])))
            rows.append(
                (
                    f"C{customer}",
                    rng.choice(["X", "Y", "Z", None]),
                    rng.choice(["a", "b", None]),
                    start,
                    end,
                )
            )
    return rows


def covering_rows(rows):
    rows_by_customer_day = defaultdict(list)
    for row in rows:
        for day in day_range(row[3], row[4]):
            rows_by_customer_day[row[0], day].append(row)
    return rows_by_customer_day


def by_day(spans_df, *value_columns):
    """Return values by (customer, day), asserting that no spans overlap and adjacent spans with equal values are merged."""
    daily_values = {}
    span_rows = collect_rows(
        spans_df, "customer_id", "first_day", "last_day", *value_columns
    )
    for customer, first_day, last_day, *span_values in span_rows:
        for day in day_range(first_day, last_day):
            assert (customer, day) not in daily_values
            daily_values[customer, day] = tuple(span_values)
    assert all(
        daily_values.get((customer, last_day + timedelta(days=1))) != tuple(span_values)
        for customer, _, last_day, *span_values in span_rows
    )
    return daily_values


def select_preferred_match(rows):
    return min(
        rows,
        key=lambda row: (
            -row[3].toordinal(),
            row[1] is None,
            row[1],
            row[2] is None,
            row[2],
        ),
    )


@pytest.fixture(params=[date(2024, 3, 1), date(1970, 1, 1), date(1200, 6, 1)], ids=str)
def rows(request):
    return random_identity_map(request.param.year, request.param)


def test_winning_spans_select_preferred_match_per_day(spark, rows):
    preferred_matches = {
        customer_day: select_preferred_match(active_rows)
        for customer_day, active_rows in covering_rows(rows).items()
    }
    value_columns = ["og_customer_id", "unique_customer_key"]
    matches_df = matches(spark, rows)
    assert by_day(
        timeline.winning_spans(matches_df, value_columns), *value_columns
    ) == {customer_day: row[1:3] for customer_day, row in preferred_matches.items()}
    assert by_day(timeline.winning_spans(matches_df), value_columns[0]) == {
        customer_day: row[1:2] for customer_day, row in preferred_matches.items()
    }


def test_coverage_depth_spans_count_active_rows_per_day(spark, rows):
    expected = {
        customer_day: (len(active_rows),)
        for customer_day, active_rows in covering_rows(rows).items()
    }
    assert (
        by_day(timeline.coverage_depth_spans(matches(spark, rows)), "n_covering")
        == expected
    )


def test_covered_spans_contain_exactly_the_covered_days(spark, rows):
    assert by_day(timeline.covered_spans(matches(spark, rows))) == dict.fromkeys(
        covering_rows(rows), ()
    )


def test_compaction_preserves_daily_identities_and_is_idempotent(spark, rows):
    def get_daily_identities(map_rows):
        return {
            customer_day: {row[1] for row in active_rows}
            for customer_day, active_rows in covering_rows(map_rows).items()
        }

    compacted_df = map_upkeep.compact_map(matches(spark, rows)).drop("n_merged")
    assert get_daily_identities(collect_rows(compacted_df)) == get_daily_identities(
        rows
    )
    assert collect_multiset(
        map_upkeep.compact_map(compacted_df).drop("n_merged")
    ) == collect_multiset(compacted_df)
    assert set(collect_multiset(compacted_df, "unique_customer_key").values()) == {1}


def test_older_match_resumes_after_newer_match_expires(spark):
    nested_matches_df = matches(
        spark,
        [match("A", "old", 1), match("A", "newer", 5, 20), match("A", "newest", 8, 9)],
    )
    assert sorted(
        collect_rows(map_upkeep.flatten_map(nested_matches_df).drop("customer_id")),
        key=lambda row: row[1],
    ) == [
        ("old", march(1), march(4)),
        ("newer", march(5), march(7)),
        ("newest", march(8), march(9)),
        ("newer", march(10), march(20)),
        ("old", march(21), None),
    ]


def test_spans_support_min_and_max_dates(spark):
    full_range_df = matches(spark, [("A", "B", "m", date.min, date.max)])
    assert collect_rows(map_upkeep.flatten_map(full_range_df)) == [
        ("A", "B", date.min, date.max)
    ]
