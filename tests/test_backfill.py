"""Test that backfills produce the same tables regardless of batching or interruptions."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from idmend.errors import DataTestError
from idmend.operators.load_days import pending_partitions
from idmend.plans import backfill as jobs
from idmend.plans import identity
from idmend.sources.tables import DatePartitionedTable, Table
from tests.helpers import (
    to_multiset,
    collect_multiset,
    list_data_files,
    march,
    match,
    outage_after,
    collect_rows,
    make_conversion,
    values,
)
from tests.warehouses import collect_warehouse_contents, make_warehouse


def random_conversions(n_rows=120):
    rng = random.Random(3)
    return [
        make_conversion(
            seq,
            rng.choice(["A", "B", "C", "", None]),
            sold=rng.choice([1, 2, 3, 4, 5, None]),
            loaded=rng.choice([2, 3, 5]),
            unique_key=rng.choice([None, *[f"k{n}" for n in range(80)]]),
            conversion_id=rng.choice([None, "test12_order3", *"abcdef"]),
            source_file_name=rng.choice([None, "f", "g", "h"]),
        )
        for seq in rng.sample(range(100, 400), n_rows)
    ]


INITIAL_TABLES = {
    "landing": random_conversions(),
    "conversions": [make_conversion(1, loaded=1, sold=2), make_conversion(2, loaded=3)],
    "matches": [match("A", "A", 2, 3), match("B", "A", 5)],
    "log": [1],
}


@pytest.fixture(scope="module")
def unbroken(spark, tmp_path_factory):
    warehouse = make_warehouse(
        spark, tmp_path_factory.mktemp("unbroken"), **INITIAL_TABLES
    )
    jobs.backfill(warehouse)
    return collect_warehouse_contents(warehouse)


def test_range_backfill_matches_sequential_daily_backfills(spark, tmp_path):
    tables_without_stale_rows = INITIAL_TABLES | {
        "conversions": INITIAL_TABLES["conversions"][:1]
    }
    batch_warehouse, daily_warehouse = (
        make_warehouse(spark, tmp_path / name, **tables_without_stale_rows)
        for name in ("at_once", "in_turn")
    )
    daily_reports = [
        row
        for day in range(1, 7)
        for row in collect_rows(jobs.backfill(daily_warehouse, march(day), march(day)))
    ]
    assert collect_multiset(jobs.backfill(batch_warehouse)) == to_multiset(
        daily_reports
    )
    assert collect_warehouse_contents(batch_warehouse) == collect_warehouse_contents(
        daily_warehouse
    )


@pytest.mark.parametrize(("end", "published"), [(2, [1]), (3, [2, 3])])
def test_deduplicates_against_stale_row_unless_its_partition_is_backfilled(
    spark, tmp_path, end, published
):
    landing = [
        make_conversion(2, loaded=2, unique_key="k1"),
        make_conversion(3, loaded=3),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, landing=landing, conversions=[make_conversion(1, loaded=3)]
    )
    jobs.backfill(warehouse, march(2), march(end))
    assert values(warehouse.conversions.read(), "ingest_seq") == published


@pytest.mark.parametrize(
    ("owner", "write"), [(DatePartitionedTable, "replace_days"), (Table, "append")]
)
def test_interrupted_backfill_logs_nothing_and_completes_on_rerun(
    spark, tmp_path, unbroken, owner, write
):
    warehouse = make_warehouse(spark, tmp_path, **INITIAL_TABLES)
    with outage_after(owner, write):
        jobs.backfill(warehouse)
    assert warehouse.log.lines() == {1: march(1)}

    jobs.backfill(warehouse)
    assert collect_warehouse_contents(warehouse) == unbroken

    files = list_data_files(tmp_path)
    assert jobs.backfill(warehouse).isEmpty()
    assert list_data_files(tmp_path) == files


def test_creates_missing_tables_from_csv_landing_files(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(1, loaded=1), make_conversion(2, loaded=3)],
        landing_format="csv",
    )
    jobs.backfill(warehouse, march(1), march(3))
    assert values(warehouse.conversions.read(), "ingest_seq") == [1, 2]
    assert collect_rows(warehouse.matches.read().drop("unique_customer_key")) == [
        ("A", "A", march(1), march(1))
    ]
    assert warehouse.log.lines() == {1: march(1), 2: march(3)}


def test_partition_with_only_duplicates_is_cleared_and_logged(spark, tmp_path):
    stale_row = make_conversion(2, loaded=2)
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(3, loaded=2, unique_key="k1")],
        conversions=[make_conversion(1), stale_row],
        log=[1],
    )
    assert collect_rows(jobs.backfill(warehouse)) == [(march(2), 1, 1, 0, 0, 0)]
    assert values(warehouse.conversions.read(), "ingest_seq") == [1]
    assert warehouse.log.last_day() == march(2)


def test_backfill_fails_when_map_repair_is_not_written(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(spark, tmp_path, **INITIAL_TABLES)
    with monkeypatch.context() as patch, pytest.raises(
        DataTestError, match="repairable gap"
    ):
        patch.setattr(Table, "append", lambda table, df: None)
        jobs.backfill(warehouse)
    assert warehouse.log.lines() == {1: march(1)}


def reference_backfill_inserts(raw_rows, map_rows):
    """Return the expected identity map inserts by loading days in order and repairing all gaps after each load."""
    intervals = [
        (customer_id, start, end or march(9_999))
        for customer_id, _, _, start, end in map_rows
    ]
    loaded_rows = []
    seen_keys = set()
    inserts = Counter()
    for day in sorted({row[9] for row in raw_rows}):
        for row in sorted(row for row in raw_rows if row[9] == day):
            if row[1] is None or row[1] not in seen_keys:
                seen_keys.add(row[1])
                loaded_rows.append((row[4], row[3], row[2], row[5] and row[5].date()))
        gaps = [
            (customer_id, sale_date)
            for file_name, customer_id, conversion_id, sale_date in set(loaded_rows)
            if None not in (file_name, customer_id, conversion_id)
            and conversion_id != "test12_order3"
            if not (
                sale_date
                and any(
                    interval[0] == customer_id
                    and interval[1] <= sale_date <= interval[2]
                    for interval in intervals
                )
            )
        ]
        inserts.update((day, customer_id, sale_date) for customer_id, sale_date in gaps)
        intervals += [
            (customer_id, sale_date, sale_date)
            for customer_id, sale_date in gaps
            if sale_date
        ]
    return inserts


@pytest.mark.parametrize("interrupted", [False, True])
def test_day_by_day_inserts_match_sequential_reference(
    spark, salted, tmp_path, interrupted
):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=INITIAL_TABLES["landing"],
        matches=INITIAL_TABLES["matches"],
    )
    expected = reference_backfill_inserts(
        INITIAL_TABLES["landing"], INITIAL_TABLES["matches"]
    )
    if interrupted:
        with outage_after(Table, "append"):
            jobs.backfill_day_by_day(warehouse)

    inserted = jobs.backfill_day_by_day(warehouse)
    if not interrupted:
        assert (
            collect_multiset(
                inserted, "partition_date", "customer_id", "effective_start_date"
            )
            == expected
        )
    assert collect_multiset(
        warehouse.matches.read(), "customer_id", "effective_start_date"
    ) == to_multiset(
        [
            *[(row[0], row[3]) for row in INITIAL_TABLES["matches"]],
            *[row[1:] for row in expected.elements()],
        ]
    )
    assert sorted(warehouse.log.lines().values()) == [march(2), march(3), march(5)]


def test_next_day_follows_last_log_entry_and_commits_after_validation(spark, tmp_path):
    landing = [
        make_conversion(5, loaded=2, unique_key="k1"),
        make_conversion(6, "B", loaded=2),
        make_conversion(7, loaded=2, unique_key="k6"),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, landing=landing, conversions=[make_conversion(1)], log=[9, 1]
    )
    assert jobs.backfill_next_day(warehouse) == (march(2), 3, 2, 2, 2, 0, True)
    assert values(warehouse.conversions.read(), "ingest_seq") == [1, 6]
    assert warehouse.log.last_day() == march(2)


def test_next_day_advances_through_previously_logged_day(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, landing=[make_conversion(1, loaded=2)], log=[2, 1]
    )
    assert jobs.backfill_next_day(warehouse).committed
    assert warehouse.log.last_day() == march(2)


def test_next_day_is_not_committed_when_utc_demand_time_is_missing(spark, tmp_path):
    row_without_utc = make_conversion(
        1, loaded=2, sold=None, demand_date=make_conversion(1)[5] - timedelta(hours=5)
    )
    warehouse = make_warehouse(spark, tmp_path, landing=[row_without_utc], log=[1])
    assert jobs.backfill_next_day(warehouse) == (march(2), 1, 0, 1, 1, 1, False)
    assert warehouse.log.last_day() == march(1)


def test_empty_log_has_no_next_day(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, landing=[make_conversion(1)])
    files = list_data_files(tmp_path)
    assert jobs.backfill_next_day(warehouse) is None
    assert (
        list(jobs.daily_loop(warehouse, march(9))) == []
        and list_data_files(tmp_path) == files
    )


def test_daily_loop_stops_at_missing_landing_partition(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(2, loaded=3)],
        conversions=[make_conversion(1, loaded=2)],
        log=[2, 1],
    )
    before = collect_warehouse_contents(warehouse)
    assert list(jobs.daily_loop(warehouse, march(9))) == []
    assert collect_warehouse_contents(warehouse) == before


def test_daily_loop_does_not_overwrite_committed_partition_with_late_rows(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(2, loaded=2)],
        conversions=[make_conversion(1, loaded=2)],
        log=[2, 1],
    )
    assert list(jobs.daily_loop(warehouse, march(9))) == []
    assert (
        values(warehouse.conversions.read(), "ingest_seq"),
        warehouse.log.last_day(),
    ) == ([1], march(2))


def test_map_repair_fails_validation_when_rows_are_not_written(
    spark, tmp_path, monkeypatch
):
    warehouse = make_warehouse(spark, tmp_path, conversions=[make_conversion(1)])
    monkeypatch.setattr(Table, "append", lambda table, df: None)
    with pytest.raises(DataTestError, match="1 rows: no repairable gap"):
        identity.repair_map(
            warehouse.conversions.read(), warehouse.matches, "customer_day"
        )


def test_commit_threshold_is_inclusive(spark, tmp_path):
    published = [
        make_conversion(10 * day + n, "B" if n < day else "A", loaded=day)
        for day in (1, 2)
        for n in range(4)
    ]
    warehouse = make_warehouse(
        spark, tmp_path, conversions=published, matches=[match("A", "A", 1)]
    )
    identity.commit_partitions(
        warehouse.conversions.read(),
        warehouse.matches.read(),
        warehouse.log,
        threshold=0.25,
    )
    assert warehouse.log.lines() == {1: march(1)}


def test_commit_skips_failing_partitions_and_is_idempotent(spark, tmp_path):
    published = [
        make_conversion(1, "A", loaded=1),
        make_conversion(2, "B", loaded=2),
        make_conversion(3, None, loaded=3),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, conversions=published, matches=[match("A", "A", 1)]
    )
    for is_new in (True, False):
        log = identity.commit_partitions(
            warehouse.conversions.read(), warehouse.matches.read(), warehouse.log
        )
        assert sorted(collect_rows(log)) == [
            (1, march(1), is_new),
            (2, march(3), is_new),
        ]


def test_pending_partitions_include_gaps_and_are_empty_for_reversed_range(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark, tmp_path, conversions=[make_conversion(1, loaded=2)], log=[3, 1]
    )
    log = warehouse.log.read()
    conversions = warehouse.conversions.read()
    assert sorted(
        collect_rows(pending_partitions(log, conversions, march(1), march(5)))
    ) == [
        (march(2), 1, True, False),
        (march(4), 0, False, True),
        (march(5), 0, False, False),
    ]
    assert pending_partitions(log, conversions, march(5), march(1)).isEmpty()
