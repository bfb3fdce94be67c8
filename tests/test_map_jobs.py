"""Tests for jobs that maintain the stored identity map."""

import pytest
from pyspark.errors import AnalysisException

from idmend.errors import DataTestError
from idmend.operators.timeline import covered_spans
from idmend.plans import data_tests, identity, map_jobs
from idmend.sources import files, schemas
from idmend.sources.snapshot import Snapshot
from idmend.sources.tables import Table
from tests.helpers import (
    to_multiset,
    collect_multiset,
    conversions,
    list_data_files,
    march,
    match,
    matches,
    outage_after,
    collect_rows,
    make_conversion,
    updates,
    values,
)
from tests.warehouses import make_warehouse


@pytest.fixture
def tables(spark, hostile_dir):
    return Snapshot(spark, hostile_dir)


@pytest.fixture
def stored(spark, tmp_path, tables):
    return make_warehouse(spark, tmp_path, matches=collect_rows(tables.matches)).matches


@pytest.fixture
def new_table(spark, tmp_path_factory):
    return lambda schema: Table(
        spark, str(tmp_path_factory.mktemp("new") / "table"), schema
    )


@pytest.mark.parametrize("grain", ["conversion", "customer_day"])
def test_repair_appends_exactly_the_returned_rows(tables, stored, grain):
    files_before = list_data_files(stored.path)
    inserted_df = identity.repair_map(tables.conversions, stored, grain)
    assert collect_multiset(stored.read()) == collect_multiset(
        tables.matches
    ) + collect_multiset(inserted_df)
    assert files_before < list_data_files(stored.path)
    assert identity.repair_map(tables.conversions, stored, "customer_day").isEmpty()


def test_excluded_conversions_are_not_repaired(spark, tmp_path):
    conversions_df = conversions(
        spark,
        [
            make_conversion(1, "A"),
            make_conversion(2, "B"),
            make_conversion(3, "C", conversion_id="test12_order3"),
        ],
    )
    inserted_df = identity.repair_map(
        conversions_df, make_warehouse(spark, tmp_path).matches, excluded_ids=["c1"]
    )
    assert values(inserted_df, "customer_id") == ["B", "C"]


def test_data_tests_report_pass_or_fail(spark):
    conversions_df = conversions(
        spark, [make_conversion(1, "A"), make_conversion(2, "B")]
    )
    assert data_tests.check_unique_keys(conversions_df).passed
    assert not data_tests.check_unique_keys(conversions_df.union(conversions_df)).passed
    with pytest.raises(DataTestError, match="1 rows"):
        data_tests.check_conversion_coverage(
            conversions_df, matches(spark, [match("A", "A", 1)])
        ).require()


def test_backdated_decisions_rewrite_history_idempotently(spark, tmp_path):
    history = [
        match("A", "A", 1, 3),
        match("A", "B", 4),
        match("A", "C", 20),
        match("A", "D", None),
    ]
    table = make_warehouse(spark, tmp_path, matches=history).matches
    ignored_table = Table(spark, str(tmp_path / "ignored"), schemas.MATCH_UPDATES)
    decisions = [
        (1, "A", "overruled", 10),
        (2, "A", "X", 10),
        (3, "A", None, 15),
        (0, "A", "Y", 18),
        (4, None, "Z", 1),
    ]
    for _ in range(2):
        map_jobs.apply_match_updates(
            updates(spark, decisions * 2), table, ignored_table
        )
        assert collect_multiset(
            table.read(), "og_customer_id", "effective_start_date", "effective_end_date"
        ) == to_multiset(
            [
                ("A", march(1), march(3)),
                ("B", march(4), march(9)),
                ("D", None, None),
                ("X", march(10), march(14)),
                ("Y", march(18), None),
            ]
        )
        assert values(ignored_table.read(), "update_id") == [4]


def test_pruning_preserves_coverage_and_is_idempotent(tables, new_table):
    pruned_table = new_table(schemas.MATCHES)
    n_removed = sum(
        values(map_jobs.prune_self_matches(tables.matches, pruned_table), "n_removed")
    )
    before = collect_multiset(tables.matches)
    after = collect_multiset(pruned_table.read())
    assert after <= before and (before - after).total() == n_removed > 0
    assert collect_multiset(covered_spans(pruned_table.read())) == collect_multiset(
        covered_spans(tables.matches)
    )
    assert map_jobs.prune_self_matches(
        pruned_table.read(), new_table(schemas.MATCHES)
    ).isEmpty()


def test_discovered_map_is_open_ended_and_has_unique_keys(tables, new_table):
    discovered_table = new_table(schemas.MATCHES)
    n_customers = map_jobs.discover(tables.customer_records, discovered_table).count()
    assert (
        len(set(values(discovered_table.read(), "unique_customer_key"))) == n_customers
    )
    assert collect_multiset(discovered_table.read(), "effective_end_date") == {
        (None,): n_customers
    }


def test_only_valid_map_passes_validation(spark, new_table):
    def passes_validation(*rows):
        return map_jobs.validate(
            matches(spark, rows), new_table(schemas.QUARANTINED_MATCHES)
        ).passed

    assert not passes_validation(match("A", "B", 1))
    assert passes_validation(match("A", "B", 1), match("B", "B", 1, 1))


def test_compaction_does_not_overwrite_existing_map(tables, stored):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        map_jobs.compact(stored.read(), stored)
    assert collect_multiset(stored.read()) == collect_multiset(tables.matches)


def test_replace_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        Table(spark, str(tmp_path), schemas.MATCHES).replace(matches(spark, []))
    assert (tmp_path / "notes.txt").exists()


def test_replace_keeps_previous_version(tables, stored):
    previous_table = stored.replace(stored.read().filter("customer_id = 'C1'"))
    assert set(values(stored.read(), "customer_id")) == {"C1"}
    assert collect_multiset(previous_table.read()) == collect_multiset(tables.matches)


def test_replace_interrupted_before_swap_leaves_map_intact(tables, stored):
    with outage_after(Table, "create"):
        stored.replace(stored.empty())
    assert collect_multiset(stored.read()) == collect_multiset(tables.matches)


def test_read_raises_after_interrupted_version_swap(stored):
    with outage_after(files, "rename"):
        stored.replace(stored.read())
    with pytest.raises(FileNotFoundError, match="customer_matches.next-"):
        stored.read()


def test_repair_from_history_prefers_alternate_spelling_then_nearby_span(
    spark, salted, tmp_path
):
    existing_matches = [
        match("A", "X", 1, 10),
        match("A", "Y", 14, 20),
        match("b", "b", 5, 5),
        match(" ", "Z", 1),
    ]
    table = make_warehouse(spark, tmp_path, matches=existing_matches).matches
    expected = [
        (" a", 10, "X", "other_spelling"),
        ("A", 12, "X", "nearby_span"),
        ("a", 13, "Y", "nearby_span"),
        ("A", 23, "Y", "nearby_span"),
        ("A", 24, "A", "self"),
        ("B", 5, "B", "self"),
        ("", 5, "", "self"),
    ]
    conversions_df = conversions(
        spark,
        [
            make_conversion(n, customer, sold=day)
            for n, (customer, day, *_) in enumerate(expected * 2)
        ],
    )
    inserted_df = identity.repair_from_history(
        conversions_df, table, max_distance_days=3
    )
    assert collect_multiset(
        inserted_df, "customer_id", "effective_start_date", "og_customer_id", "basis"
    ) == to_multiset(
        (customer, march(day), *resolution) for customer, day, *resolution in expected
    )
    assert collect_multiset(table.read()) == to_multiset(
        existing_matches
    ) + collect_multiset(inserted_df.drop("basis"))
    assert identity.repair_from_history(conversions_df, table).isEmpty()
