"""Tests that salting distributes hot keys across partitions without changing join results."""

import pytest
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.functions.spans import is_valid_on
from idmend.operators import joins, resolve
from idmend.operators.joins import NO_HOT_KEYS, HotKeys, lookup, span_join
from idmend.operators.numbering import number_rows
from idmend.operators.resolve import point_in_time_join, resolve_identities
from idmend.operators.timeline import covered_spans, valid_spans
from idmend.sources.snapshot import Snapshot
from tests.helpers import (
    collect_multiset,
    conversions,
    max_partition_fraction,
    match,
    matches,
    get_query_plan,
    collect_rows,
    make_conversion,
)

JOIN_TYPES = ["inner", "left", "left_semi", "left_anti"]


@pytest.fixture
def tables(spark, hostile_dir):
    return Snapshot(spark, hostile_dir)


def test_salt_count_scales_with_rows_per_key(spark, salted):
    keys = spark.range(1_000).select(
        F.when(F.col("id") < 700, -1).when(F.col("id") >= 850, F.col("id")).alias("key")
    )
    hot_keys = HotKeys.measure(keys, "key", rows_per_salt=20)
    salt_counts = dict(
        collect_rows(
            hot_keys.mark(keys, "key").filter("_n_salts IS NOT NULL").distinct()
        )
    )
    assert salt_counts == {-1: 35, None: 8}


def test_hot_key_detection_skips_small_inputs(tables):
    assert not HotKeys.measure(tables.conversions, "customer_id", rows_per_salt=1)


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_lookup_matches_unsalted_join(salted, tables, how, nulls_match):
    df = tables.conversions
    lookup_df = tables.matches.groupBy("customer_id").count()
    assert HotKeys.measure(df, "customer_id")
    unsalted = lookup(
        df, lookup_df, "customer_id", how, hot=NO_HOT_KEYS, nulls_match=nulls_match
    )
    assert collect_multiset(
        lookup(df, lookup_df, "customer_id", how, nulls_match=nulls_match)
    ) == collect_multiset(unsalted)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_salted_span_join_matches_unsalted_join(salted, tables, how):
    df = tables.conversions
    spans = valid_spans(tables.matches)
    unsalted = span_join(df, spans, fallback_date(), how, hot=NO_HOT_KEYS)
    assert collect_multiset(
        span_join(df, spans, fallback_date(), how)
    ) == collect_multiset(unsalted)


@pytest.mark.parametrize("how", JOIN_TYPES)
def test_small_span_table_is_split_by_day_and_broadcast_without_salting(tables, how):
    df = tables.conversions
    spans = valid_spans(tables.matches)
    hot_keys = HotKeys.measure(df, "customer_id", rows_per_salt=3, unmeasured_bytes=0)
    joined = span_join(df, spans, fallback_date(), how, hot=hot_keys)
    assert "_slot" in get_query_plan(
        joined
    ) and "hashpartitioning" not in get_query_plan(joined)
    assert collect_multiset(joined) == collect_multiset(
        span_join(df, spans, fallback_date(), how, hot=NO_HOT_KEYS)
    )


def test_supports_thousands_of_hot_keys(spark, salted):
    keys = spark.range(20_000).selectExpr("id DIV 4 AS key")
    hot_rows, non_hot_rows = HotKeys.measure(keys, "key").split(keys, "key")
    assert (hot_rows.count(), non_hot_rows.count()) == (20_000, 0)


def test_point_in_time_join_on_skewed_map_matches_range_join(salted, tables):
    df, spans = tables.conversions, tables.matches
    expected = df.join(
        spans,
        (df.customer_id == spans.customer_id) & is_valid_on(fallback_date()),
        "left",
    )
    actual = point_in_time_join(df, spans, fallback_date(), crowded_rows=4)
    assert collect_multiset(actual) == collect_multiset(
        expected.drop(spans.customer_id)
    )


@pytest.mark.parametrize("hot_customer", ["WALKIN", None])
def test_single_day_hot_customer_is_distributed_across_partitions(
    spark, salted, uncoalesced, hot_customer
):
    df = conversions(
        spark,
        [make_conversion(n, hot_customer if n % 2 else f"C{n}") for n in range(4_000)],
    )
    spans = covered_spans(matches(spark, [match("WALKIN", "WALKIN", 1)]))
    assert (
        max_partition_fraction(span_join(df, spans, fallback_date(), hot=NO_HOT_KEYS))
        > 0.5
    )
    assert max_partition_fraction(span_join(df, spans, fallback_date())) < 0.2


def test_exact_duplicates_are_distributed_across_partitions(spark, salted, uncoalesced):
    df = spark.range(0, 6_400, numPartitions=64).selectExpr(
        "IF(id % 2 = 0, id, -1) AS key"
    )
    assert max_partition_fraction(lookup(df, spark.range(10).toDF("key"), "key")) < 0.25


def test_rows_are_numbered_across_partitions(spark, uncoalesced):
    numbered = number_rows(spark.range(500).orderBy(F.desc("id")), "line")
    assert max_partition_fraction(numbered) < 0.2
    assert collect_rows(numbered) == [(499 - n, n + 1) for n in range(500)]


@pytest.fixture
def patched_walk_in(spark):
    """Return conversions and matches where one customer has a third of the sales and 1,000 single-day patches."""
    sales = [
        make_conversion(n, f"C{n}" if n % 3 else "WALKIN", sold=n % 1_000)
        for n in range(6_000)
    ]
    return conversions(spark, sales), matches(
        spark, [match("WALKIN", f"I{day}", day, day) for day in range(1_000)]
    )


def test_salt_count_is_capped_by_salts_per_partition(salted, patched_walk_in):
    hot_keys = HotKeys.measure(patched_walk_in[0], "customer_id")
    assert collect_rows(hot_keys.salts, "_n_salts") == [
        (8 * joins.SALTS_PER_PARTITION,)
    ]


def test_hot_customer_span_replication_is_not_skewed(
    salted, patched_walk_in, monkeypatch
):
    copy_per_salt = joins._copy_per_salt
    replicated_dfs = []
    monkeypatch.setattr(
        joins,
        "_copy_per_salt",
        lambda spans: replicated_dfs.append(copy_per_salt(spans)) or replicated_dfs[-1],
    )
    assert (
        resolve_identities(*patched_walk_in).dropna(subset="og_customer_id").count()
        == 2_000
    )
    assert max_partition_fraction(replicated_dfs[-1]) < 0.2


def test_single_day_spans_bypass_range_join(salted, patched_walk_in, monkeypatch):
    range_join_inputs = []

    def lookup_spy(df, *args, **kwargs):
        range_join_inputs.extend([df] if "where" in kwargs else [])
        return lookup(df, *args, **kwargs)

    monkeypatch.setattr(resolve, "lookup", lookup_spy)
    joined = point_in_time_join(*patched_walk_in, fallback_date(), crowded_rows=40)
    assert joined.dropna(subset="og_customer_id").count() == 2_000
    assert [df.count() for df in range_join_inputs] == [0]
