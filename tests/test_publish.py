"""Tests for the write scope and idempotency of jobs that modify stored conversions."""

import pytest

from idmend.errors import DataTestError
from idmend.operators.resolve import resolve_identities
from idmend.plans import daily_models, identity, publish
from idmend.sources import schemas
from idmend.sources.frames import count_rows_by_day
from idmend.sources.tables import DatePartitionedTable
from tests.helpers import (
    collect_multiset,
    conversions,
    list_data_files,
    march,
    match,
    matches,
    outage_after,
    collect_rows,
    make_conversion,
    values,
)
from tests.warehouses import make_warehouse


def list_partition_files(table, day):
    return list_data_files(f"{table.path}/partition_date={march(day)}")


def test_fix_duplicate_keys_checks_other_partitions_without_rewriting_them(
    spark, tmp_path
):
    keys_by_day = {1: ["a", "a"], 2: ["a", "b", "c", "c", None, None], 3: ["b"]}
    rows = [
        make_conversion(10 * day + n, loaded=day, unique_key=key)
        for day in keys_by_day
        for n, key in enumerate(keys_by_day[day])
    ]
    raw_table = make_warehouse(spark, tmp_path, conversions=rows).conversions
    files_before = list_partition_files(raw_table, 1), list_partition_files(
        raw_table, 3
    )
    for _ in range(2):
        publish.fix_duplicate_keys(raw_table, march(2))
        assert values(raw_table.read(), "ingest_seq") == [10, 11, 22, 24, 25, 30]
    assert (
        list_partition_files(raw_table, 1),
        list_partition_files(raw_table, 3),
    ) == files_before


def test_fix_duplicate_keys_clears_partition_with_only_duplicates(spark, tmp_path):
    raw_table = make_warehouse(
        spark,
        tmp_path,
        conversions=[make_conversion(1), make_conversion(2, loaded=2, unique_key="k1")],
    ).conversions
    publish.fix_duplicate_keys(raw_table, march(2))
    assert values(raw_table.read(), "ingest_seq") == [1]


def test_rebuild_deduplicates_against_raw_keys_only(spark, tmp_path):
    table = make_warehouse(
        spark,
        tmp_path,
        conversions=[make_conversion(day, loaded=day) for day in (1, 2, 3)],
    ).conversions
    raw_rows = [
        make_conversion(10, loaded=1),
        make_conversion(20, loaded=2, unique_key="k1"),
        make_conversion(30, loaded=3, unique_key="k10"),
    ]
    files_before = list_partition_files(table, 1)
    for _ in range(2):
        publish.rebuild_partitions(
            conversions(spark, raw_rows), table, [march(2), march(3)]
        )
        assert values(table.read(), "ingest_seq") == [1, 20]
    assert list_partition_files(table, 1) == files_before


def test_late_rows_are_inserted_once_even_with_null_keys(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        conversions=[make_conversion(1), make_conversion(13, "other", unique_key=None)],
        log=[1],
    )
    late_rows = [
        make_conversion(seq, unique_key=key)
        for seq, key in enumerate(["k1", "new", "new", None, None], start=10)
    ]
    raw_df = conversions(spark, [*late_rows, make_conversion(20, loaded=2)])
    table = warehouse.conversions
    files_before = list_data_files(table.path)

    report_df = publish.merge_late_rows(raw_df, table, warehouse.log.read()).orderBy(
        "ingest_seq"
    )
    expected_actions = [
        "already_published",
        "inserted",
        "duplicate",
        "inserted",
        "inserted",
    ]
    assert collect_rows(report_df, "action", "n_day_rows") == [
        (action, 5) for action in expected_actions
    ]

    assert set(
        values(publish.merge_late_rows(raw_df, table, warehouse.log.read()), "action")
    ) == {"already_published"}
    assert values(table.read(), "ingest_seq") == [1, 11, 13, 13, 14]
    assert files_before <= list_data_files(table.path)


def test_upsert_moves_updated_key_to_new_partition(spark, tmp_path):
    published_rows = [
        make_conversion(1),
        make_conversion(2, unique_key=None),
        make_conversion(3, loaded=2, unique_key="k1"),
        make_conversion(4, loaded=3),
    ]
    table = make_warehouse(spark, tmp_path, conversions=published_rows).conversions
    raw_rows = [
        make_conversion(11, loaded=4, unique_key="k1"),
        make_conversion(10, loaded=5, unique_key="k1"),
        make_conversion(12, unique_key=None),
    ]
    files_before = list_partition_files(table, 3)

    merged_df = publish.upsert_conversions(conversions(spark, raw_rows), table)
    assert dict(collect_rows(merged_df, "ingest_seq", "action")) == {
        2: "kept",
        4: "kept",
        10: "updated",
        12: "inserted",
    }

    publish.upsert_conversions(conversions(spark, raw_rows), table)
    assert values(table.read(), "ingest_seq") == [2, 4, 10, 12]
    assert list_partition_files(table, 3) == files_before


def test_refresh_preserves_partitions_before_start_date(spark, tmp_path):
    conversions_df = conversions(
        spark, [make_conversion(1, loaded=1), make_conversion(2, loaded=2)]
    )
    resolved_table = DatePartitionedTable(
        spark, str(tmp_path), schemas.RESOLVED_CONVERSIONS
    )
    identity.refresh_resolved(
        conversions_df, matches(spark, [match("A", "old", 1)]), resolved_table
    )
    identity.refresh_resolved(
        conversions_df, matches(spark, [match("A", "new", 1)]), resolved_table, march(2)
    )
    assert dict(
        collect_rows(resolved_table.read(), "ingest_seq", "og_customer_id")
    ) == {1: "old", 2: "new"}


def test_map_change_rewrites_only_affected_partitions(spark, tmp_path):
    conversion_args = [
        ("A", 1, 1),
        ("A", 5, 2),
        ("B", 5, 2),
        ("C", 5, 3),
        ("D", 5, 4),
        ("B", 5, 5),
    ]
    conversions_df = conversions(
        spark, [make_conversion(seq, *row) for seq, row in enumerate(conversion_args)]
    )
    unchanged_matches = [match("A", "old", 1), match("B", "B", 3)]
    old_map_df = matches(spark, [*unchanged_matches, match("C", "C", 1)])
    new_map_df = matches(
        spark,
        [
            *unchanged_matches,
            match("A", "new", 5),
            match("B", "outranked", 1),
            match("D", "D", 5, 5),
        ],
    )
    resolved_table = DatePartitionedTable(
        spark, str(tmp_path), schemas.RESOLVED_CONVERSIONS
    )
    identity.refresh_resolved(conversions_df, old_map_df, resolved_table)
    files_before = list_partition_files(resolved_table, 1), list_partition_files(
        resolved_table, 5
    )

    assert identity.refresh_changed(resolved_table, old_map_df, new_map_df) == [
        march(2),
        march(3),
        march(4),
    ]
    assert collect_multiset(resolved_table.read()) == collect_multiset(
        resolve_identities(conversions_df, new_map_df)
    )
    assert (
        list_partition_files(resolved_table, 1),
        list_partition_files(resolved_table, 5),
    ) == files_before
    assert identity.refresh_changed(resolved_table, old_map_df, new_map_df) == []


@pytest.fixture
def order_lines(spark):
    lines = [
        make_conversion(1, conversion_id="o"),
        make_conversion(2, conversion_id="o", sold=None),
        make_conversion(3, "B"),
        make_conversion(4, unique_key="k3"),
    ]
    return conversions(spark, [*lines, make_conversion(5, loaded=2)])


def test_daily_models_count_each_line_once(spark, tmp_path, order_lines):
    for _ in range(2):
        daily_models.build_daily_models(
            order_lines, order_lines.limit(0), march(1), str(tmp_path)
        )
    senders_df = spark.read.parquet(f"{tmp_path}/sender_days")
    assert collect_rows(
        senders_df, "sender", "n_orders", "n_customers", "n_lines", "n_undated_lines"
    ) == [("web", 2, 2, 3, 1)]
    customers_df = spark.read.parquet(f"{tmp_path}/customer_days")
    assert sorted(collect_rows(customers_df, "customer_id", "n_orders", "n_lines")) == [
        ("A", 1, 2),
        ("B", 1, 1),
    ]


def test_no_models_are_written_when_one_fails_audit(spark, tmp_path, order_lines):
    lossy_model = daily_models.Model(
        "lossy",
        "orders",
        ("conversion_id",),
        lambda orders_df: orders_df.filter("n_lines > 1"),
    )
    with pytest.raises(DataTestError):
        daily_models.build_daily_models(
            order_lines,
            order_lines.limit(0),
            march(1),
            str(tmp_path),
            [*daily_models.MODELS, lossy_model],
        )
    assert not list_data_files(tmp_path)


def test_daily_models_combine_published_rows_with_new_late_rows(spark, tmp_path):
    null_key_row = make_conversion(2, unique_key=None)
    published_df = conversions(
        spark, [make_conversion(1), null_key_row, make_conversion(3, loaded=2)]
    )
    late_rows = [
        make_conversion(seq, unique_key=key)
        for seq, key in enumerate(["k1", "k3", "new", "new", None], start=10)
    ]
    raw_df = conversions(
        spark,
        [null_key_row, *late_rows, make_conversion(20, loaded=3, unique_key="k1")],
    )
    for day, n_lines in [(1, 4), (3, 0)]:
        results_df = daily_models.build_daily_models(
            raw_df, published_df, march(day), str(tmp_path)
        )
        assert (
            collect_rows(results_df, "partition_date", "n_lines", "passed")
            == [(march(day), n_lines, True)] * 3
        )


def test_models_missing_published_rows_fail_audit(spark, tmp_path, order_lines):
    with pytest.raises(DataTestError, match="3 rows"):
        daily_models.build_models(
            order_lines.filter("ingest_seq > 1"),
            count_rows_by_day(order_lines),
            str(tmp_path),
        )


@pytest.mark.parametrize("stopped", [False, True])
def test_null_key_row_identical_to_published_row_is_merged_once(
    spark, tmp_path, stopped
):
    null_key_rows = [make_conversion(1, unique_key=None)]
    warehouse = make_warehouse(spark, tmp_path, conversions=null_key_rows, log=[1])

    def run_merge():
        report_df = publish.merge_late_rows(
            conversions(spark, null_key_rows),
            warehouse.conversions,
            warehouse.log.read(),
        )
        return values(report_df, "action")

    if stopped:
        with outage_after(DatePartitionedTable, "append"):
            run_merge()
    assert [run_merge(), run_merge()] == [["inserted"], ["already_published"]]
    assert collect_rows(warehouse.conversions.read()) == null_key_rows * 2


def test_null_key_row_identical_to_published_row_is_upserted_once(spark, tmp_path):
    null_key_rows = [make_conversion(1, unique_key=None)]
    table = make_warehouse(spark, tmp_path, conversions=null_key_rows).conversions
    for expected_actions in (["inserted", "kept"], ["kept", "kept"]):
        assert (
            values(
                publish.upsert_conversions(conversions(spark, null_key_rows), table),
                "action",
            )
            == expected_actions
        )
        assert collect_rows(table.read()) == null_key_rows * 2
