"""Property-based tests for deduplication, using low-cardinality keys and load dates."""

from hypothesis import example, given
from hypothesis import strategies as st

from idmend.operators import dedup
from tests.helpers import (
    to_multiset,
    collect_multiset,
    conversions,
    march,
    collect_rows,
    make_conversion,
)

LOADS = st.lists(
    st.tuples(st.sampled_from([None, "", "a", "A", "a "]), st.integers(1, 3)),
    max_size=15,
)
REDELIVERIES = [
    ("k1", 1),
    ("k1", 1),
    ("k2", 1),
    ("k2", 2),
    ("k3", 2),
    ("k3", 2),
    (None, 2),
    (None, 2),
    ("k3", 3),
]


def make_raw_rows(loads):
    return [
        make_conversion(seq, loaded=day, unique_key=key)
        for seq, (key, day) in enumerate(loads)
    ]


def reference_dedup(rows, days):
    def takes_precedence(other, row):
        return other[9] not in days or (other[9], other[0]) < (row[9], row[0])

    def is_duplicate(row):
        return (
            row[9] in days
            and row[1] is not None
            and any(
                other[1] == row[1] and takes_precedence(other, row) for other in rows
            )
        )

    return to_multiset(row for row in rows if not is_duplicate(row))


@given(LOADS)
@example(REDELIVERIES)
def test_deduplicate_keeps_earliest_load_and_is_idempotent(spark, loads):
    rows = make_raw_rows(loads)
    deduplicated = dedup.deduplicate(conversions(spark, rows))
    assert collect_multiset(deduplicated) == reference_dedup(
        rows, [march(1), march(2), march(3)]
    )
    assert dedup.duplicate_keys(deduplicated).isEmpty()
    assert collect_multiset(dedup.deduplicate(deduplicated)) == collect_multiset(
        deduplicated
    )


@given(LOADS, st.sets(st.integers(1, 3)))
@example(REDELIVERIES, {2})
def test_deduplicate_removes_rows_only_from_target_days(spark, loads, target_days):
    rows = make_raw_rows(loads)
    days = [march(day) for day in target_days]
    assert collect_multiset(
        dedup.deduplicate(conversions(spark, rows), days=days)
    ) == reference_dedup(rows, days)


@given(LOADS, st.sets(st.integers(1, 3), min_size=1))
@example(REDELIVERIES, {1, 3})
def test_deduplicated_rows_for_days_match_full_table_deduplication(
    spark, loads, target_days
):
    rows = make_raw_rows(loads)
    days = [march(day) for day in target_days]
    expected = to_multiset(
        row
        for row in reference_dedup(rows, [march(1), march(2), march(3)])
        if row[9] in days
    )
    assert (
        collect_multiset(
            dedup.deduplicated_rows_for_days(conversions(spark, rows), days)
        )
        == expected
    )


def test_composite_keys_containing_null_are_not_deduplicated(spark):
    rows = [
        make_conversion(n, customer, unique_key="k")
        for n, customer in enumerate(["A", "A", "B", None, None])
    ]
    deduplicated = dedup.deduplicate(
        conversions(spark, rows), ["unique_key", "customer_id"]
    )
    assert collect_multiset(deduplicated) == to_multiset([rows[0], *rows[2:]])


def test_detects_redelivered_files_by_identical_key_sets(spark):
    keys_by_file = {("b", 1): "xy", ("a", 2): "yxx", ("c", 2): "xyz", ("d", 2): "x"}
    keys_by_file |= {(None, 3): "xy", ("b", 3): ["x", "y", None]}
    lines = [
        (name, day, key) for (name, day), keys in keys_by_file.items() for key in keys
    ]
    rows = [
        make_conversion(n, loaded=day, source_file_name=name, unique_key=key)
        for n, (name, day, key) in enumerate(lines)
    ]
    assert sorted(collect_rows(dedup.redelivered_files(conversions(spark, rows)))) == [
        (march(2), "a", march(1), "b", 2),
        (march(3), "b", march(1), "b", 2),
    ]
