"""Tests that jobs avoid redundant reads without changing the results for edge-case rows."""

from collections import Counter
from datetime import timedelta

import pytest

from idmend.functions.conversions import fallback_date
from idmend.operators.dedup import new_rows
from idmend.operators.joins import HotKeys, day_totals_and_hot_customers
from idmend.operators.resolve import with_covering_count
from idmend.plans.backfill import BackfillRun, backfill
from idmend.plans.finish import finish_days
from idmend.plans.publish import read_other_days
from idmend.sources import schemas, scratch
from idmend.sources.sizes import estimate_size_bytes
from idmend.sources.tables import DatePartitionedTable, Table
from tests.helpers import (
    SALTED_JOIN_SETTINGS,
    conversions,
    march,
    match,
    matches,
    noon,
    outage_after,
    get_query_plan,
    collect_rows,
    make_conversion,
    session_settings,
    values,
)
from tests.test_plans import count_shuffles
from tests.warehouses import make_warehouse


@pytest.fixture
def sampled_keys(monkeypatch):
    """Record the key columns passed to `HotKeys.measure` for a separate hot key scan."""
    recorded_keys = []
    original_measure = HotKeys.measure

    def record_and_measure(df, *keys, **options):
        recorded_keys.extend(keys)
        return original_measure(df, *keys, **options)

    monkeypatch.setattr(HotKeys, "measure", record_and_measure)
    return recorded_keys


def test_restarted_backfill_excludes_its_own_partitions_from_history(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(2, loaded=2)],
        conversions=[make_conversion(1)],
        log=[1],
    )
    run = BackfillRun.plan(warehouse)
    initial_size_bytes = estimate_size_bytes(
        read_other_days(warehouse.conversions, run.days)
    )
    run.publish()
    assert (
        estimate_size_bytes(read_other_days(warehouse.conversions, run.days))
        == initial_size_bytes
    )
    assert values(read_other_days(warehouse.conversions, run.days), "ingest_seq") == [1]


def test_removes_published_keys_and_duplicates_in_one_shuffle(spark, salted):
    seq_key_pairs = [
        (1, "old"),
        (2, None),
        (3, None),
        (4, ""),
        (5, ""),
        (6, "twice"),
        (6, "twice"),
        (None, "unnumbered"),
    ]
    raw_df = conversions(
        spark, [make_conversion(seq, unique_key=key) for seq, key in seq_key_pairs]
    )
    published_df = conversions(
        spark,
        [
            make_conversion(9, loaded=9, unique_key=key)
            for key in ("old", "old", None, "other")
        ],
    )
    deduplicated_df = new_rows(raw_df, published_df)
    assert count_shuffles(
        deduplicated_df, "unique_key"
    ) == 1 and "Join" not in get_query_plan(deduplicated_df)
    assert Counter(
        collect_rows(deduplicated_df, "ingest_seq", "unique_key")
    ) == Counter(set(seq_key_pairs) - {(1, "old"), (5, "")})
    assert new_rows(raw_df.limit(0), published_df).isEmpty()
    assert new_rows(
        published_df, published_df, ["partition_date", "ingest_seq"]
    ).isEmpty()


def test_repair_needs_no_separate_hot_key_scan(spark, salted, tmp_path, sampled_keys):
    landing_rows = [make_conversion(n) for n in range(20)] + [
        make_conversion(20, None),
        make_conversion(21, sold=None),
        make_conversion(22, loaded=2, unique_key="k1"),
    ]
    report_df = backfill(make_warehouse(spark, tmp_path, landing_rows))
    assert collect_rows(report_df) == [
        (march(1), 22, 0, 22, 1, 1),
        (march(2), 1, 1, 0, 0, 0),
    ]
    assert not sampled_keys


def test_single_scan_counts_all_rows_and_detects_hot_customers(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "date_add(DATE '2024-03-01', int(id % 2)) AS partition_date",
        "CASE id % 3 WHEN 0 THEN 'WALKIN' WHEN 1 THEN string(id) END AS customer_id",
    )
    totals, hot_keys = day_totals_and_hot_customers(skewed_df, 2)
    assert totals == {march(1): 150_000, march(2): 150_000}
    assert set(
        collect_rows(hot_keys.split(skewed_df, "customer_id")[0], "customer_id")
    ) == {("WALKIN",), (None,)}


def test_recheck_reads_only_files_written_by_repair(spark, tmp_path, monkeypatch):
    warehouse_dir = tmp_path / "100% odd + name"
    warehouse = make_warehouse(
        spark,
        warehouse_dir,
        landing=[make_conversion(1), make_conversion(2, "B")],
        matches=[match("A", "A", 1)],
    )
    old_files = list(warehouse_dir.glob("customer_matches/*.parquet"))
    original_append = Table.append

    def append_and_corrupt_old_files(table, df):
        original_append(table, df)
        for old_file in old_files:
            old_file.write_text("unreadable, made up for the test")

    monkeypatch.setattr(Table, "append", append_and_corrupt_old_files)
    assert old_files and collect_rows(backfill(warehouse)) == [
        (march(1), 2, 0, 2, 0, 1)
    ]


def test_covering_count_shuffles_derived_date_instead_of_timestamps(spark, salted):
    conversions_df = scratch.stage(
        conversions(
            spark,
            [
                make_conversion(1),
                make_conversion(2, sold=None),
                make_conversion(3, None),
            ],
        )
    )
    counts_df = with_covering_count(
        conversions_df, matches(spark, [match("A", "A", 1)] * 2), fallback_date()
    )
    assert counts_df.columns == [*conversions_df.columns, "n_covering"]
    assert (
        count_shuffles(counts_df.select("ingest_seq", "n_covering"), "shipped_date")
        == 0
    )
    assert dict(collect_rows(counts_df, "ingest_seq", "n_covering")) == {
        1: 2,
        2: 0,
        3: 0,
    }


def finish(warehouse, output_dir):
    resolved_table = DatePartitionedTable(
        warehouse.spark, f"{output_dir}/resolved", schemas.RESOLVED_CONVERSIONS
    )
    return finish_days(warehouse, f"{output_dir}/models", resolved_table)


def test_finish_days_reuses_hot_customers_across_lookups(
    spark, salted, tmp_path, sampled_keys
):
    landing_rows = [make_conversion(n) for n in range(19)] + [
        make_conversion(19, sold=None),
        make_conversion(20, None),
    ]
    assert collect_rows(
        finish(make_warehouse(spark, tmp_path, landing_rows), tmp_path)
    ) == [(march(1), 21, 20, 1, 0.05, True)]
    assert "customer_id" not in sampled_keys


def test_deduplicated_rows_get_utc_timestamps_in_one_scan(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(spark, tmp_path, [make_conversion(1)])
    plans = []
    monkeypatch.setattr(
        DatePartitionedTable,
        "replace_days",
        lambda table, df, days: plans.append(get_query_plan(df)),
    )
    with outage_after(DatePartitionedTable, "replace_days"):
        finish(warehouse, tmp_path)
    assert (
        sum(
            line.startswith("ReadSchema") and "demand_date" in line
            for line in plans[0].splitlines()
        )
        == 1
    )


@pytest.mark.parametrize(
    "settings", [{}, SALTED_JOIN_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_utc_offsets_apply_to_later_days_and_edge_case_rows(spark, tmp_path, settings):
    hour = timedelta(hours=1)
    cases = [
        (make_conversion(2, sold=None, loaded=2, demand_date=noon(1)), None),
        (
            make_conversion(3, sold=None, loaded=2, demand_date=noon(3)),
            noon(3) - 2 * hour,
        ),
        (make_conversion(4, sold=3, loaded=2, demand_date=noon(4)), noon(3)),
        (
            make_conversion(
                5, sold=None, loaded=2, demand_date=noon(4), unique_key=None
            ),
            noon(4) - 2 * hour,
        ),
        (make_conversion(6, sold=None, loaded=2), None),
        (
            make_conversion(
                7, sold=2, loaded=2, demand_date=noon(2) - hour, source_file_name=None
            ),
            noon(2),
        ),
        (
            make_conversion(
                8, sold=None, loaded=2, demand_date=noon(2), source_file_name=None
            ),
            noon(2) + hour,
        ),
        (
            make_conversion(
                9, sold=None, loaded=2, demand_date=noon(2), source_file_name=""
            ),
            None,
        ),
    ]
    processed_row = make_conversion(1, sold=2, demand_date=noon(2) + 2 * hour)
    warehouse = make_warehouse(
        spark, tmp_path, [processed_row] + [row for row, _ in cases] * 2, log=[1]
    )
    with session_settings(spark, settings), outage_after(
        DatePartitionedTable, "replace_days"
    ):
        finish(warehouse, tmp_path)
    written_rows = collect_rows(
        warehouse.conversions.read().orderBy("ingest_seq"),
        "ingest_seq",
        "demand_date_utc",
    )
    assert written_rows == [(row[0], expected_utc) for row, expected_utc in cases]
