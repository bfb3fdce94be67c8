"""Test exactly-once processing when a stream fails between a write and its checkpoint commit."""

import os
import time
from unittest.mock import patch

import pytest

from idmend.sources import schemas, scratch
from idmend.sources.day_log import DayLog
from idmend.sources.frames import literal_frame
from idmend.sources.tables import DatePartitionedTable, Table
from idmend.streaming import identity, loading
from idmend.streaming.sinks import AppendSink, UpsertSink
from tests.helpers import (
    conversions,
    march,
    match,
    matches,
    noon,
    outage_after,
    collect_rows,
    make_conversion,
    updates,
    values,
)
from tests.warehouses import make_warehouse


@pytest.fixture
def paths(tmp_path):
    return str(tmp_path / "output"), str(tmp_path / "checkpoint")


@pytest.fixture
def sales(spark, tmp_path):
    return Table(spark, str(tmp_path / "sales"), schemas.CONVERSIONS)


@pytest.fixture
def decisions(spark, tmp_path):
    return Table(spark, str(tmp_path / "decisions"), schemas.MATCH_UPDATES)


@pytest.mark.parametrize(
    ("owner", "write"),
    [(DatePartitionedTable, "append"), (loading, "patch_map"), (DayLog, "commit")],
)
def test_incremental_backfill_ingests_late_file_after_failure(
    spark, tmp_path, paths, owner, write
):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[
            make_conversion(1, loaded=2),
            make_conversion(2, loaded=2, unique_key=None),
        ],
    )
    loading.incremental_backfill(warehouse, paths[1])

    late_rows = [
        make_conversion(3, "X", unique_key="k1"),
        make_conversion(4, "B", loaded=2),
        make_conversion(5, loaded=2, unique_key=None),
    ]
    warehouse.landing.append(conversions(spark, late_rows))
    with outage_after(owner, write):
        loading.incremental_backfill(warehouse, paths[1])
    loading.incremental_backfill(warehouse, paths[1])

    assert values(warehouse.conversions.read(), "ingest_seq") == [1, 2, 4, 5]
    assert values(warehouse.matches.read(), "customer_id") == ["A", "B"]
    assert warehouse.log.lines() == {1: march(2), 2: march(1)}


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_incremental_backfill_deduplicates_against_published_keys(
    spark, tmp_path, paths, file_format
):
    landing_rows = [
        make_conversion(2, loaded=2, unique_key="k1"),
        make_conversion(3, loaded=3),
        make_conversion(4, loaded=4),
    ]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=landing_rows,
        conversions=[make_conversion(1)],
        landing_format=file_format,
    )
    loading.incremental_backfill(warehouse, paths[1])
    assert values(warehouse.conversions.read(), "ingest_seq") == [1, 3, 4]
    assert warehouse.matches.read().count() == 1


def test_deduplication_keeps_first_ingested_row_regardless_of_partition(
    spark, tmp_path, paths
):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[
            make_conversion(1, loaded=3),
            make_conversion(2, loaded=2, unique_key="k1"),
        ],
    )
    loading.incremental_backfill(warehouse, paths[1])
    assert values(warehouse.conversions.read(), "ingest_seq") == [1]


def test_late_file_is_ingested_regardless_of_modification_time(spark, tmp_path, paths):
    warehouse = make_warehouse(spark, tmp_path, landing=[make_conversion(1, loaded=30)])
    loading.incremental_backfill(warehouse, paths[1])
    warehouse.landing.append(conversions(spark, [make_conversion(2, loaded=1)]))
    one_year_ago = time.time() - 365 * 86_400
    for late_file in (tmp_path / "landing" / f"partition_date={march(1)}").iterdir():
        os.utime(late_file, (one_year_ago, one_year_ago))
    loading.incremental_backfill(warehouse, paths[1])
    assert values(warehouse.conversions.read(), "ingest_seq") == [1, 2]


def test_lines_are_written_to_raw_table_or_quarantine_exactly_once(
    spark, tmp_path, paths
):
    source_table = Table(spark, str(tmp_path / "lines"), schemas.LANDING_LINES)

    def append_lines(*lines):
        source_table.append(
            literal_frame(
                spark,
                [("a.csv", march(1), *line) for line in lines],
                source_table.schema,
            )
        )

    append_lines((3, "k3,c,A,,,,"))
    loading.ingest_lines(source_table.read_stream(), *paths)
    # The truncated line is synthetic.
    append_lines((1, "header"), (2, "k2,c,A,,,,"), (4, "k4,c"))
    with outage_after(AppendSink, "append"):
        loading.ingest_lines(source_table.read_stream(), *paths)

    assert collect_rows(loading.ingest_lines(source_table.read_stream(), *paths)) == [
        ("a.csv", march(1), 2, 1, 1)
    ]
    assert values(spark.read.parquet(f"{paths[0]}/raw"), "unique_key") == ["k2", "k3"]
    assert values(spark.read.parquet(f"{paths[0]}/quarantine"), "line_no") == [4]


def test_detects_duplicate_keys_loaded_weeks_apart(spark, sales, paths):
    sales.append(
        conversions(
            spark, [make_conversion(1, loaded=30), make_conversion(2, loaded=30)]
        )
    )
    assert loading.monitor_duplicate_keys(sales.read_stream(), *paths).isEmpty()

    sales.append(
        conversions(
            spark,
            [
                make_conversion(3, unique_key="k1"),
                make_conversion(4, unique_key=None),
                make_conversion(5, unique_key=None),
            ],
        )
    )
    with outage_after(UpsertSink, "upsert"):
        loading.monitor_duplicate_keys(sales.read_stream(), *paths)
    assert collect_rows(
        loading.monitor_duplicate_keys(sales.read_stream(), *paths)
    ) == [("k1", 2, march(1), march(30), 3)]


def test_conversions_are_resolved_exactly_once(spark, sales, paths):
    matches_df = matches(spark, [match("A", "X", 1), match("A", "Y", 2)])
    sales.append(
        conversions(
            spark,
            [
                make_conversion(1, sold=1),
                make_conversion(2, sold=2),
                make_conversion(3, None),
            ],
        )
    )
    with outage_after(AppendSink, "append"):
        identity.resolve_identity_stream(sales.read_stream(), matches_df, *paths)
    resolved_df = identity.resolve_identity_stream(
        sales.read_stream(), matches_df, *paths
    )
    assert sorted(collect_rows(resolved_df, "ingest_seq", "og_customer_id")) == [
        (1, "X"),
        (2, "Y"),
        (3, None),
    ]


def test_identity_map_is_staged_once_across_batches_and_not_on_idle_runs(
    spark, sales, paths
):
    matches_df = matches(spark, [match("A", "X", 1), match("A", "Y", 2)])
    for day in (1, 2, 3):
        sales.append(conversions(spark, [make_conversion(day, sold=day)]))
    with patch.object(scratch, "stage", wraps=scratch.stage) as stage_spy:
        for _ in range(2):
            resolved_df = identity.resolve_identity_stream(
                sales.read_stream(max_files_per_batch=1), matches_df, *paths
            )
    assert stage_spy.call_count == 1 and len(os.listdir(paths[0])) >= 3
    assert sorted(collect_rows(resolved_df, "ingest_seq", "og_customer_id")) == [
        (1, "X"),
        (2, "Y"),
        (3, "Y"),
    ]


def test_customer_day_is_repaired_exactly_once(spark, tmp_path, sales, paths):
    matches_table = make_warehouse(
        spark, tmp_path, matches=[match("K", "K", 1)]
    ).matches
    sales.append(conversions(spark, [make_conversion(1), make_conversion(2, "K")]))
    identity.repair_identity_stream(sales.read_stream(), matches_table, paths[1])

    sales.append(conversions(spark, [make_conversion(3), make_conversion(4, sold=2)]))
    with outage_after(identity, "patch_map"):
        identity.repair_identity_stream(sales.read_stream(), matches_table, paths[1])
    identity.repair_identity_stream(sales.read_stream(), matches_table, paths[1])
    customer_start_dates = collect_rows(
        matches_table.read(), "customer_id", "effective_start_date"
    )
    assert sorted(customer_start_dates) == [
        ("A", march(1)),
        ("A", march(2)),
        ("K", march(1)),
    ]


def test_far_future_event_time_does_not_drop_late_rows(spark, sales, paths):
    matches_df = matches(spark, [match("A", "A", 1, 1)])
    sales.append(
        conversions(spark, [make_conversion(1), make_conversion(2, sold=60_000)])
    )
    identity.monitor_hourly_coverage(sales.read_stream(), matches_df, *paths)

    sales.append(
        conversions(spark, [make_conversion(3, "B"), make_conversion(4, sold=None)])
    )
    with outage_after(UpsertSink, "upsert"):
        identity.monitor_hourly_coverage(sales.read_stream(), matches_df, *paths)
    hourly_coverage_df = identity.monitor_hourly_coverage(
        sales.read_stream(), matches_df, *paths
    )
    assert sorted(collect_rows(hourly_coverage_df)) == [
        (noon(1), 2, 1),
        (noon(60_000), 1, 1),
    ]


def test_duplicate_and_stale_updates_do_not_overwrite_latest_identity(
    spark, decisions, paths
):
    decisions.append(updates(spark, [(5, "A", None, 10), (1, "B", "X", 1)]))
    identity.track_current_identities(decisions.read_stream(), *paths)

    decisions.append(
        updates(
            spark,
            [
                (5, "A", None, 10),
                (9, "A", "old", 2),
                (2, "B", "Y", 1),
                (3, "B", "Z", None),
            ],
        )
    )
    with outage_after(UpsertSink, "upsert"):
        identity.track_current_identities(decisions.read_stream(), *paths)
    current_df = identity.track_current_identities(decisions.read_stream(), *paths)
    assert sorted(collect_rows(current_df)) == [
        ("A", None, march(10), 5, 2),
        ("B", "Y", march(1), 2, 2),
    ]


def test_gaps_close_and_reopen_regardless_of_stream_arrival_order(
    spark, sales, decisions, paths
):
    def run_and_collect_statuses():
        gaps_df = identity.close_gaps(
            sales.read_stream(), decisions.read_stream(), matches(spark, []), *paths
        )
        return sorted(collect_rows(gaps_df, "ingest_seq", "update_id", "status"))

    sales.append(
        conversions(
            spark,
            [
                make_conversion(1, "A", sold=5),
                make_conversion(2, "C", sold=5),
                make_conversion(3, "A", sold=1),
            ],
        )
    )
    decisions.append(updates(spark, [(10, "B", "X", 1), (11, "C", "X", 1)]))
    assert run_and_collect_statuses() == [
        (1, None, "open"),
        (2, 11, "closed"),
        (3, None, "open"),
    ]

    sales.append(conversions(spark, [make_conversion(4, "B", sold=5)]))
    decisions.append(
        updates(spark, [(12, "A", "X", 5), (13, "C", None, 2), (10, "B", "X", 1)])
    )
    with outage_after(UpsertSink, "upsert"):
        run_and_collect_statuses()
    assert run_and_collect_statuses() == [
        (1, 12, "closed"),
        (2, 13, "open"),
        (3, None, "open"),
        (4, 10, "closed"),
    ]


def test_upsert_sink_preserves_rows_after_compaction_and_ignores_uncommitted_batch(
    spark, tmp_path
):
    schema = schemas.build_schema(key=schemas.LONG, value=schemas.LONG)
    sink = UpsertSink(spark, str(tmp_path), schema, "key", compact_every=3)
    expected = {}
    for batch_id in [0, 1, 2, 3, 3, 4]:
        changes = {batch_id: batch_id, 99: batch_id}
        sink.upsert(literal_frame(spark, changes.items(), schema), batch_id)
        expected |= changes
        assert dict(collect_rows(sink.read())) == expected
    assert set(values(sink.versions(), "batch_id")) == {3, 4}

    (tmp_path / "batch_id=5").mkdir()
    (tmp_path / "batch_id=5" / "part-0.parquet").write_text(
        "half a file, made up for the test"
    )
    assert dict(collect_rows(sink.read())) == expected
