"""Tests comparing approximate queries with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from idmend.operators.sketches import estimate_conversions
from idmend.plans.summaries import update_daily_sketches
from idmend.queries import estimates
from idmend.sources import schemas
from idmend.sources.tables import DatePartitionedTable
from tests.helpers import conversions, march, collect_rows, run_sql, make_conversion


@pytest.fixture(params=["large_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_values(data_dir, sql):
    return dict(run_sql(data_dir, sql)[1])


def test_distinct_conversions_are_within_three_percent(spark, data_dir):
    actual = dict(collect_rows(estimates.approx_total_conversions(spark, data_dir)))
    assert actual == pytest.approx(
        query_exact_values(data_dir, estimates.EXACT_DAILY_CONVERSIONS_SQL), rel=0.03
    )


def test_rolling_identities_are_within_three_percent(spark, data_dir):
    actual = dict(collect_rows(estimates.approx_rolling_identities(spark, data_dir)))
    assert actual == pytest.approx(
        query_exact_values(data_dir, estimates.EXACT_ROLLING_IDENTITIES_SQL), rel=0.03
    )


def test_lag_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    lags = query_exact_values(data_dir, estimates.EXACT_SHIPPING_LAGS_SQL)
    actual = collect_rows(estimates.approx_lag_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (sender, pct) for sender in lags for pct in (50, 90, 99)
    }
    for sender, pct, n_rows, lag in actual:
        n_below = bisect_left(lags[sender], lag)
        n_at_or_below = bisect_right(lags[sender], lag)
        assert n_rows == len(lags[sender]) and n_below < n_at_or_below
        assert (
            100 * n_below <= (pct + 0.5) * n_rows
            and 100 * n_at_or_below >= (pct - 0.5) * n_rows
        )


def test_detects_all_hot_customers_with_counts_within_tolerance(spark, data_dir):
    exact_counts = query_exact_values(data_dir, estimates.EXACT_CUSTOMER_ROWS_SQL)
    total = sum(exact_counts.values())
    actual = collect_rows(estimates.approx_hot_customers(spark, data_dir))
    assert {customer for customer, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for customer, approx_rows, n_total in actual:
        assert n_total == total and exact_counts[customer] >= 0.004 * total
        assert abs(approx_rows - exact_counts[customer]) <= 0.001 * total


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    is_published = query_exact_values(data_dir, estimates.EXACT_SEEN_KEYS_SQL)
    actual = collect_rows(estimates.approx_seen_keys(spark, data_dir))
    assert sorted(seq for seq, _, _ in actual) == sorted(is_published)
    assert all(maybe_seen for seq, _, maybe_seen in actual if is_published[seq])
    new_keys = {
        key: maybe_seen for seq, key, maybe_seen in actual if not is_published[seq]
    }
    assert sum(new_keys.values()) <= 0.01 * len(new_keys)


def test_daily_sketches_update_incrementally(spark, tmp_path):
    sketch_table = DatePartitionedTable(
        spark, str(tmp_path / "sketches"), schemas.DAILY_SKETCHES
    )
    update_daily_sketches(
        conversions(
            spark,
            [make_conversion(1), make_conversion(2), make_conversion(9, loaded=2)],
        ),
        sketch_table,
    )
    update_daily_sketches(
        conversions(
            spark, [make_conversion(2, loaded=2), make_conversion(3, loaded=2)]
        ),
        sketch_table,
    )
    assert dict(collect_rows(estimate_conversions(sketch_table.read()))) == {
        march(1): 2,
        march(2): 2,
        None: 3,
    }
