"""Tests for query plan properties that determine performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.operators import coverage, dedup, merge, resolve, scrub, timeline
from idmend.operators.joins import NO_HOT_KEYS, HotKeys
from idmend.sources import scratch
from idmend.sources.snapshot import Snapshot
from tests.helpers import (
    conversions,
    max_partition_fraction,
    march,
    get_query_plan,
    make_conversion,
)


@pytest.fixture
def tables(spark, hostile_dir):
    return Snapshot(spark, hostile_dir)


def count_shuffles(df, column):
    """Count the shuffles with an input column whose name contains `column`."""
    return sum(
        column in input_columns
        for input_columns in re.findall(r"\) Exchange\nInput (.*)", get_query_plan(df))
    )


def test_coverage_check_pushes_down_filters_and_prunes_columns(tables):
    plan = get_query_plan(coverage.coverage_check(tables.conversions, tables.matches))
    assert (
        "IsNotNull(customer_id), IsNotNull(conversion_id), Not(EqualTo(conversion_id,test12_order3))"
        in plan
    )
    for unused_column in (
        "unique_key",
        "shipped_date",
        "og_customer_id",
        "unique_customer_key",
    ):
        assert unused_column not in plan


@pytest.mark.parametrize("hot", [None, NO_HOT_KEYS], ids=["salted", "plain"])
@pytest.mark.parametrize(
    "look_up", [resolve.uncovered, resolve.with_identity, resolve.with_covering_count]
)
def test_lookup_shuffles_conversions_once(salted, tables, look_up, hot):
    assert (
        count_shuffles(
            look_up(tables.conversions, tables.matches, fallback_date(), hot=hot),
            "conversion_id",
        )
        == 1
    )


@pytest.mark.parametrize("operator", [dedup.new_rows, merge.upsert_changes])
def test_deduplicated_rows_are_checked_against_published_keys_without_extra_shuffle(
    salted, tables, operator
):
    assert (
        count_shuffles(
            operator(tables.raw_conversions, tables.conversions), "conversion_id"
        )
        == 0
    )


def test_map_rows_are_deduplicated_before_first_shuffle(tables):
    plan = get_query_plan(timeline.winning_segments(tables.matches))
    assert plan.index(") WindowGroupLimit") < plan.index(") Exchange")


def test_null_key_rows_are_spread_across_partitions(spark, salted, uncoalesced, tables):
    raw_df = conversions(
        spark,
        [
            make_conversion(n, unique_key=None if n % 2 else f"new{n}")
            for n in range(4_000)
        ],
    )
    assert max_partition_fraction(dedup.new_rows(raw_df, tables.conversions)) < 0.2


def test_detects_hot_key_in_highly_compressed_input(spark):
    skewed_df = scratch.stage(
        spark.range(1_200_000).selectExpr(
            "IF(id % 3 = 0, 'WALKIN', hex(id * 7919)) AS key"
        )
    )
    assert HotKeys.measure(skewed_df, "key")


def test_hot_customer_in_small_file_is_split_by_day(spark, tables):
    conversions_df = scratch.stage(
        spark.range(100_000).selectExpr("id AS ingest_seq", "'WALKIN' AS customer_id")
    )
    assert "_slot" in get_query_plan(
        resolve.with_identity(conversions_df, tables.matches, F.lit(march(1)))
    )


def test_scrubbing_parses_each_line_once_without_shuffling(tables):
    plan = get_query_plan(scrub.accepted_rows(scrub.scrub_lines(tables.landing_lines)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("from_json") == 1


def test_date_filter_is_pushed_down_through_scrubbing(tables):
    scrubbed_df = scrub.scrub_lines(tables.landing_lines)
    assert f"EqualTo(partition_date,{march(1)})" in get_query_plan(
        scrubbed_df.filter(scrubbed_df.partition_date == march(1))
    )
