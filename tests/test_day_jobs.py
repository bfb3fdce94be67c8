"""Tests for the finish, imputation and rollback jobs: hand-computed results and crash recovery after each write."""

from contextlib import contextmanager
from datetime import timedelta

import pytest

from idmend.plans.cure import impute_demand_times
from idmend.plans.daily_models import MODELS
from idmend.plans.finish import finish_days
from idmend.plans.rollback import roll_back_days
from idmend.sources import schemas
from idmend.sources.tables import DatePartitionedTable, Table
from idmend.sources.warehouse import Warehouse
from tests.helpers import (
    SimulatedFailure,
    to_multiset,
    collect_multiset,
    list_data_files,
    march,
    match,
    noon,
    collect_rows,
    make_conversion,
    values,
)
from tests.warehouses import collect_warehouse_contents, make_warehouse

HOUR = timedelta(hours=1)


@contextmanager
def outage_after_writing(folder):
    """Simulate a job crash immediately after the first write to the table in `folder`."""

    def inject_failure(write):
        def write_then_fail(table, *args):
            result = write(table, *args)
            if table.path == str(folder):
                raise SimulatedFailure
            return result

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        for table_cls, method in [
            (Table, "append"),
            (Table, "replace"),
            (DatePartitionedTable, "replace_days"),
        ]:
            patch.setattr(table_cls, method, inject_failure(getattr(table_cls, method)))
        yield


def test_finish_days_enforces_threshold_and_recovers_from_crashes(spark, tmp_path):
    landing = [
        make_conversion(2, loaded=1, demand_date=noon(1) + 13 * HOUR),
        make_conversion(3, "B", sold=None, loaded=2, demand_date=noon(3)),
        make_conversion(4, sold=None, loaded=2),
        make_conversion(5, loaded=2, unique_key="k1"),
        make_conversion(6, "C", loaded=3, source_file_name=None),
        make_conversion(7, None, loaded=4),
        make_conversion(8, loaded=5, unique_key="k6"),
    ]
    published = [make_conversion(1), make_conversion(9, loaded=5)]
    warehouse = make_warehouse(
        spark, tmp_path, landing, published, matches=[match("A", "X", 1)], log=[1]
    )
    resolved = DatePartitionedTable(
        spark, f"{tmp_path}/resolved", schemas.RESOLVED_CONVERSIONS
    )

    def run_finish_days():
        return collect_rows(
            finish_days(warehouse, f"{tmp_path}/models", resolved, threshold=0.5)
        )

    for table in ("conversions", "customer_matches", "models/orders", "resolved"):
        with outage_after_writing(tmp_path / table):
            run_finish_days()
        assert warehouse.log.lines() == {1: march(1)}
    pending_row = (march(3), 1, 1, 1, 1.0, False)
    passing_rows = [
        (march(2), 2, 2, 1, 0.5, True),
        (march(4), 1, 0, 0, 0.0, True),
        (march(5), 0, 0, 0, 0.0, True),
    ]
    for expected_report in (sorted([pending_row, *passing_rows]), [pending_row]):
        assert run_finish_days() == expected_report
        assert (
            list(warehouse.log.unfinished(map(march, range(1, 6)))) == [march(3)]
            and len(warehouse.log.lines()) == 4
        )
        demand_times = dict(
            collect_rows(warehouse.conversions.read(), "ingest_seq", "demand_date_utc")
        )
        assert demand_times == {
            1: noon(1),
            3: noon(3) - 13 * HOUR,
            4: None,
            6: noon(1),
            7: noon(1),
        }
        match_end_dates = collect_multiset(
            warehouse.matches.read(), "customer_id", "effective_end_date"
        )
        assert match_end_dates == to_multiset([("A", None), ("B", march(2))])
        identities = collect_multiset(resolved.read(), "ingest_seq", "og_customer_id")
        assert identities == to_multiset([(3, "B"), (4, None), (6, None), (7, None)])
        for model in MODELS:
            assert (
                sum(
                    values(
                        spark.read.parquet(f"{tmp_path}/models/{model.name}"), "n_lines"
                    )
                )
                == 4
            )


def test_imputation_fills_or_quarantines_rows_and_recovers_from_crashes(
    spark, tmp_path
):
    unrecoverable_row = make_conversion(5, sold=None, loaded=3, demand_date=noon(1))
    rows = [
        make_conversion(1, sold=2, demand_date=noon(2) - 5 * HOUR),
        make_conversion(
            2, sold=None, loaded=2, demand_date=noon(3), shipped_date_utc=noon(9)
        ),
        make_conversion(
            3, sold=None, loaded=2, demand_date=noon(1), shipped_date_utc=noon(1) + HOUR
        ),
        make_conversion(
            4, sold=None, loaded=2, demand_date=noon(1), shipped_date=noon(4)
        ),
        unrecoverable_row,
    ]
    table = make_warehouse(spark, tmp_path, conversions=rows).conversions
    origins = DatePartitionedTable(
        spark, f"{tmp_path}/origins", schemas.DERIVED_TIMESTAMPS
    )
    quarantine = DatePartitionedTable(
        spark, f"{tmp_path}/quarantine", schemas.CONVERSIONS
    )
    unaffected_files = list_data_files(f"{table.path}/partition_date={march(1)}")

    for target_table in (origins, quarantine, table):
        with outage_after_writing(target_table.path):
            impute_demand_times(table, origins, quarantine)
    files_before = list_data_files(tmp_path)
    assert sorted(
        collect_rows(
            impute_demand_times(table, origins, quarantine).drop("partition_date")
        )
    ) == [
        (1, noon(2), "given"),
        (2, noon(3) + 5 * HOUR, "local_demand"),
        (3, noon(1) + HOUR, "shipped_utc"),
        (4, noon(4) + 5 * HOUR, "local_shipped"),
        (5, None, "quarantined"),
    ]
    assert (
        list_data_files(tmp_path) == files_before
        and list_data_files(f"{table.path}/partition_date={march(1)}")
        == unaffected_files
    )
    assert collect_multiset(table.read().drop("demand_date_utc")) == to_multiset(
        row[:5] + row[6:] for row in rows[:4]
    )
    assert collect_rows(quarantine.read()) == [unrecoverable_row]

    # Row 3 now has both demand timestamps on 1 March, but one is imputed, so it cannot be used to infer the UTC offset.
    table.append(quarantine.read().replace(5, 6, "ingest_seq"))
    assert values(
        impute_demand_times(table, origins, quarantine).filter("ingest_seq = 6"),
        "origin",
    ) == ["quarantined"]


def test_rollback_keeps_patches_needed_by_other_days_and_recovers_from_crashes(
    spark, tmp_path
):
    retained_sales = [make_conversion(1, "B", sold=5, conversion_id="test12_order3")]
    rolled_back_sales = [
        make_conversion(2, sold=5, loaded=2),
        make_conversion(3, sold=None, loaded=2),
        make_conversion(4, "B", sold=5, loaded=3),
    ]
    retained_matches = [
        match("B", "B", 5, 5),
        match("A", "A", 6, 6),
        match("A", "X", 5, 5),
        match("A", "A", 5, 6),
    ]
    patches = [match("A", "A", 5, 5), match("A", "A", 5, 5), match("A", "A", None)]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        (),
        retained_sales + rolled_back_sales,
        retained_matches + patches,
        log=[2, 1, 3],
    )
    archive = tmp_path / "archive"
    unaffected_files = list_data_files(
        f"{tmp_path}/conversions/partition_date={march(1)}"
    )

    tables = ["conversions", "finished_days", "customer_matches"]
    for folder in [
        *(archive / table for table in tables),
        *(tmp_path / table for table in [*tables[1:], tables[0]]),
    ]:
        with outage_after_writing(folder):
            roll_back_days(warehouse, march(2), march(3), str(archive))
    assert roll_back_days(warehouse, march(2), march(3), str(archive)).isEmpty()
    assert collect_warehouse_contents(warehouse) == (
        to_multiset(retained_sales),
        to_multiset(retained_matches),
        {2: march(1)},
    )
    archived = collect_warehouse_contents(Warehouse.under(spark, str(archive)))
    assert archived == (
        to_multiset(rolled_back_sales),
        to_multiset(patches),
        {1: march(2), 3: march(3)},
    )
    assert (
        list_data_files(f"{tmp_path}/conversions/partition_date={march(1)}")
        == unaffected_files
    )
