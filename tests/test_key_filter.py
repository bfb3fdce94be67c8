"""Tests that prefiltering a large table by a small table's keys reduces its size without dropping matches."""

import pytest

from idmend.functions.conversions import fallback_date
from idmend.operators import dedup, key_filter, merge, resolve
from idmend.sources import scratch
from idmend.sources.snapshot import Snapshot
from tests.helpers import (
    collect_multiset,
    march,
    get_query_plan,
    session_settings,
    values,
)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Snapshot(spark, sample_dir)


@pytest.fixture(scope="module")
def one_day(tables):
    return scratch.stage(
        tables.raw_conversions.filter(f"partition_date = '{march(22)}'")
    )


@pytest.fixture
def hundred_words(spark):
    with session_settings(
        spark,
        {key_filter.MAX_FILTER_BYTES_SETTING: str(100 * key_filter.BYTES_PER_WORD)},
    ):
        yield


def keys(spark, *range_args):
    return spark.range(*range_args).selectExpr("CAST(id AS STRING) AS key")


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, salted):
    lookup_keys = keys(spark, 0, 100_000, 100)
    retained_keys = set(
        values(
            key_filter.prefilter_by_keys(keys(spark, 100_000), lookup_keys, "key"),
            "key",
        )
    )
    assert set(values(lookup_keys, "key")) <= retained_keys
    assert len(retained_keys) < 1_500


def test_over_capacity_filter_has_no_false_negatives(spark, salted, hundred_words):
    lookup_keys = keys(spark, 1_200)
    retained_keys = set(
        values(
            key_filter.prefilter_by_keys(keys(spark, 100_000), lookup_keys, "key"),
            "key",
        )
    )
    assert set(values(lookup_keys, "key")) <= retained_keys
    assert len(retained_keys) < 100_000 / 6


def test_prefilter_is_skipped_when_too_many_keys_to_broadcast(
    spark, salted, hundred_words
):
    df = keys(spark, 100_000)
    assert key_filter.prefilter_by_keys(df, keys(spark, 1_201), "key") is df


def test_prefilter_is_skipped_for_similarly_sized_tables(spark, salted):
    df = keys(spark, 1_000)
    assert key_filter.prefilter_by_keys(df, keys(spark, 500), "key") is df


@pytest.mark.parametrize(
    "operator",
    [
        lambda batch, tables: dedup.new_rows(batch, tables.conversions),
        lambda batch, tables: dedup.duplicate_keys_for_load(batch, tables.conversions),
        lambda batch, tables: dedup.deduplicated_rows_for_days(
            tables.raw_conversions, [march(22)]
        ),
        lambda batch, tables: merge.late_row_actions(
            batch, merge.existing_merge_keys(tables.conversions, batch)
        ),
        lambda batch, tables: resolve.uncovered(batch, tables.matches, fallback_date()),
        lambda batch, tables: resolve.resolve_identities(batch, tables.matches),
    ],
    ids=[
        "new rows",
        "repeated keys",
        "rebuilt day",
        "late rows",
        "uncovered",
        "resolved",
    ],
)
def test_prefilter_does_not_change_daily_load_results(
    salted, monkeypatch, tables, one_day, operator
):
    prefiltered = operator(one_day, tables)
    monkeypatch.setattr(key_filter, "MIN_SIZE_RATIO", 10**9)
    unfiltered = operator(one_day, tables)
    assert "word_no" in get_query_plan(prefiltered) and "word_no" not in get_query_plan(
        unfiltered
    )
    assert collect_multiset(prefiltered) == collect_multiset(unfiltered)
