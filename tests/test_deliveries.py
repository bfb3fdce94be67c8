"""Tests for ingestion, from delivered files to committed days. All data, including malformed lines, is synthetic."""

import pytest

from idmend.operators.scrub import accepted_rows, as_raw_conversions, scrub_lines
from idmend.plans import ingest
from idmend.sources import schemas
from idmend.sources.deliveries import read_delivered_lines
from idmend.sources.landing import LandingZone
from idmend.sources.snapshot import Snapshot
from idmend.sources.tables import DatePartitionedTable, day_range
from tests.helpers import (
    to_multiset,
    collect_multiset,
    list_data_files,
    march,
    match,
    outage_after,
    collect_rows,
    make_conversion,
    session_settings,
    values,
)
from tests.warehouses import write_landing_file, make_warehouse

NOON = "2024-03-01 12:00:00"


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    files = {
        (1, "web/large.csv"): [f"line {n}" * (n % 7) for n in range(5_000)],
        (1, "shop/Tag (ü) 100% + more/a.json"): ["😀", "", " padded "],
        (2, "web/large.csv"): ["same name, next day"],
        (2, "empty.csv"): [],
    }
    for (day, name), lines in {**files, (4, "later.csv"): ["not asked for"]}.items():
        write_landing_file(tmp_path, day, name, *lines)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        actual = read_delivered_lines(
            spark, str(tmp_path), [march(1), march(2), march(3)]
        )
    assert collect_multiset(actual) == to_multiset(
        (name, march(day), line_no, line)
        for (day, name), lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    )


def test_missing_day_directory_returns_empty_dataframe(spark, tmp_path):
    lines = read_delivered_lines(spark, str(tmp_path), [march(1)])
    assert lines.schema == schemas.LANDING_LINES and lines.isEmpty()


def test_ingest_seq_is_ordered_by_day_file_and_line_and_independent_of_other_days(
    spark, salted, hostile_dir
):
    accepted = accepted_rows(scrub_lines(Snapshot(spark, hostile_dir).landing_lines))
    sorted_by_line = accepted.orderBy("partition_date", "source_file_name", "line_no")
    numbered = collect_rows(as_raw_conversions(accepted).orderBy("ingest_seq"))
    assert [row[1:] for row in numbered] == collect_rows(
        sorted_by_line, *schemas.CONVERSIONS.names[1:]
    )
    assert len({row[0] for row in numbered}) == len(numbered)

    last_day = numbered[-1][-1]
    last_day_rows = as_raw_conversions(
        accepted.filter(accepted.partition_date == last_day)
    )
    assert collect_multiset(last_day_rows) == to_multiset(
        row for row in numbered if row[-1] == last_day
    )


def test_load_deliveries_recovers_from_crash_and_is_idempotent(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        conversions=[make_conversion(1)],
        matches=[match("A", "A", 1)],
        log=[1],
    )
    quarantine = DatePartitionedTable(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_LINES
    )
    inbox = tmp_path / "inbox"
    write_landing_file(inbox, 1, "web/late.csv", "header", f"late,c,A,{NOON},,,")
    write_landing_file(
        inbox,
        2,
        "web/a.csv",
        "header",
        f"k1,c,A,{NOON},,,",
        f"k2,c,B,{NOON},,,",
        "cut,line",
    )
    write_landing_file(
        inbox,
        2,
        "web/b.json",
        '{"unique_key": "k2"}',
        '{"conversion_id": "c", "customer_id": "C"}',
    )
    write_landing_file(inbox, 3, "web/a.json", "{")
    write_landing_file(inbox, 4, "web/a.csv", "header")
    lines = read_delivered_lines(spark, str(inbox), day_range(march(1), march(5)))

    with outage_after(DatePartitionedTable, "replace_days"):
        ingest.load_deliveries(lines, warehouse, quarantine)
    report = ingest.load_deliveries(lines, warehouse, quarantine)
    assert sorted(collect_rows(report)) == [
        (march(1), 0, 0, 0, 0, 0, 0, 0),
        (march(2), 1, 4, 2, 2, 1, 1, 0),
        (march(3), 1, 0, 0, 0, 0, 0, 0),
        (march(4), 0, 0, 0, 0, 0, 0, 0),
    ]
    assert values(warehouse.conversions.read(), "customer_id") == ["A", "A", "B", "C"]
    assert values(warehouse.conversions.read_days([march(1)]), "unique_key") == [
        "k1",
        "late",
    ]
    assert values(warehouse.matches.read(), "customer_id") == ["A", "B"]
    assert values(quarantine.read(), "line_text") == ["cut,line", "{"]
    assert warehouse.log.lines() == {1: march(1), 2: march(2)}

    tables = [warehouse.conversions, warehouse.matches, warehouse.log.table]
    files_before = [list_data_files(table.path) for table in tables]
    ingest.load_deliveries(lines, warehouse, quarantine)
    assert [list_data_files(table.path) for table in tables] == files_before


def test_late_file_is_ingested_merged_repaired_and_counted_once(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    inbox = tmp_path / "inbox"
    quarantine = DatePartitionedTable(
        spark, str(tmp_path / "quarantine"), schemas.QUARANTINED_LINES
    )

    def run_load():
        lines = read_delivered_lines(spark, str(inbox), [march(1)])
        return collect_rows(
            ingest.load_deliveries(lines, warehouse, quarantine),
            "n_rejected",
            "n_published",
            "n_late",
        )

    write_landing_file(
        inbox, 1, "web/b.csv", "header", f"k1,c,A,{NOON},,,", f",c,A,{NOON},,,"
    )
    assert run_load() == [(0, 2, 0)]
    write_landing_file(
        inbox, 1, "web/a.csv", "header", f"k1,c,X,{NOON},,,", f",c,B,{NOON},,,", "cut"
    )
    with outage_after(LandingZone, "append"):
        run_load()
    assert run_load() == [(1, 0, 1)]
    assert collect_rows(
        warehouse.conversions.read().orderBy("ingest_seq"), "customer_id"
    ) == [("A",), ("A",), ("B",)]
    assert values(warehouse.matches.read(), "customer_id") == ["A", "B"]


@pytest.mark.parametrize("name", ["web/_b.csv", "_outlet/c.csv", "web/deep/.d.csv"])
def test_rejects_hidden_paths_that_spark_would_skip(spark, tmp_path, name):
    for file in ("web/a.csv", "_SUCCESS", name):
        write_landing_file(tmp_path, 1, file, "header")
    with pytest.raises(ValueError, match=rf"read: [^,]*{name.removesuffix('/c.csv')}$"):
        read_delivered_lines(spark, str(tmp_path), [march(1)])


def test_as_table_rejects_non_parquet_landing_zone(spark, tmp_path):
    with pytest.raises(ValueError, match="csv"):
        make_warehouse(spark, tmp_path, landing_format="csv").landing.as_table()
