"""Test table storage, the landing zone, the day log and scratch workspaces."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError

from idmend.sources import landing, schemas, scratch
from idmend.sources.day_log import DayLog
from idmend.sources.tables import DatePartitionedTable
from tests.helpers import (
    SimulatedFailure,
    to_multiset,
    collect_multiset,
    conversions,
    list_data_files,
    max_partition_fraction,
    march,
    make_conversion,
    session_settings,
    values,
)
from tests.snapshots import EDGE_CASE_STRINGS
from tests.warehouses import write_landing_file


@pytest.fixture
def table(spark, tmp_path):
    table = DatePartitionedTable(spark, str(tmp_path / "table"), schemas.CONVERSIONS)
    table.append(
        conversions(spark, [make_conversion(day, loaded=day) for day in (1, 2, 3)])
    )
    return table


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = DatePartitionedTable(
        spark, str(tmp_path / "absent"), schemas.CONVERSIONS
    )
    for df in (missing_table.read(), missing_table.read_days([march(1)])):
        assert df.schema == schemas.CONVERSIONS and df.isEmpty()


def test_replace_days_clears_targets_without_rows_and_preserves_other_partitions(
    spark, table
):
    first_partition_files = list_data_files(f"{table.path}/partition_date={march(1)}")
    replacement_df = conversions(
        spark,
        [
            make_conversion(10, loaded=1),
            make_conversion(20, loaded=2),
            make_conversion(40, loaded=4),
        ],
    )
    for _ in range(2):
        table.replace_days(replacement_df, [march(2), march(3), march(4), march(5)])
        assert values(table.read(), "ingest_seq") == [1, 20, 40]
    assert (
        list_data_files(f"{table.path}/partition_date={march(1)}")
        == first_partition_files
    )


def test_cleared_partition_can_be_reloaded(spark, table):
    table.replace_days(table.empty(), [march(3)])
    table.replace_days(conversions(spark, [make_conversion(30, loaded=3)]), [march(3)])
    assert values(table.read(), "ingest_seq") == [1, 2, 30]


def test_append_does_not_commit_orphaned_files_from_interrupted_write(spark, table):
    orphaned_task_path = f"{table.path}/_temporary/0/task_202403010000_0001_m_000000"
    conversions(spark, [make_conversion(4, loaded=4)]).write.partitionBy(
        "partition_date"
    ).parquet(orphaned_task_path)
    table.append(conversions(spark, [make_conversion(4, loaded=4)]))
    assert values(table.read(), "ingest_seq") == [1, 2, 3, 4]


def test_replace_since_preserves_earlier_partitions(spark, table):
    table.replace_since(
        conversions(
            spark, [make_conversion(10, loaded=1), make_conversion(20, loaded=2)]
        ),
        march(2),
    )
    assert values(table.read(), "ingest_seq") == [1, 20]


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_landing_round_trip_preserves_all_values(spark, tmp_path, file_format):
    texts = [
        *EDGE_CASE_STRINGS,
        '"',
        '""',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\t",
        "﻿a",
        "\0",
        " a ",
        "x" * 50_000,
    ]
    timestamps = [
        datetime(2024, 3, 10, 2, 30),
        datetime(1500, 1, 1, 0, 0, 0, 1),
        datetime.max,
        None,
    ]
    rows = [
        make_conversion(
            seq,
            text,
            loaded=1 + seq % 2,
            unique_key=text,
            shipped_date=timestamps[seq % len(timestamps)],
        )
        for seq, text in enumerate(texts)
    ]
    landing_zone = landing.LandingZone(spark, str(tmp_path), file_format)
    landing_zone.append(conversions(spark, [*rows, make_conversion(99, loaded=4)]))
    assert collect_multiset(
        landing_zone.read_days([march(1), march(2), march(3)])
    ) == to_multiset(rows)


# The malformed timestamps are synthetic.
@pytest.mark.parametrize(
    ("file_format", "content"),
    [
        (
            "csv",
            ",".join(schemas.CONVERSIONS.names[:-1])
            + "\n1,k,c,A,f,2024-02-30 10:00:00,,,\n",
        ),
        ("json", '{"ingest_seq": 1, "demand_date_utc": "soon"}\n'),
    ],
)
def test_malformed_value_fails_only_its_partition(
    spark, tmp_path, file_format, content
):
    landing_zone = landing.LandingZone(spark, str(tmp_path), file_format)
    landing_zone.append(conversions(spark, [make_conversion(1, loaded=1)]))
    corrupt_partition_dir = tmp_path / f"partition_date={march(2)}"
    corrupt_partition_dir.mkdir()
    (corrupt_partition_dir / f"rows.{file_format}").write_text(content)

    assert values(landing_zone.read_days([march(1)]), "ingest_seq") == [1]
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        landing_zone.read_days([march(2)]).collect()


@pytest.mark.parametrize("file_format", ["csv", "csv-lines"])
def test_swapped_columns_fail_the_load(spark, tmp_path, file_format):
    header = ",".join(schemas.CONVERSIONS.names[:-1]).replace(
        "conversion_id,customer_id", "customer_id,conversion_id"
    )
    write_landing_file(tmp_path, 1, "rows.csv", header, "1,k,A,c,f,,,,")
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        landing.LandingZone(spark, str(tmp_path), file_format).read_days(
            [march(1)]
        ).collect()


def test_large_line_delimited_csv_is_split_across_tasks(spark, tmp_path):
    texts = [text for text in EDGE_CASE_STRINGS if "\n" not in (text or "")]
    rows = [make_conversion(seq, texts[seq % len(texts)]) for seq in range(2_000)]
    landing_zone = landing.LandingZone(spark, str(tmp_path), "csv-lines")
    landing_zone.append(conversions(spark, rows))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20000"}):
        loaded_df = landing_zone.read_days([march(1)])
        assert (
            len(loaded_df.inputFiles()) == 1 and max_partition_fraction(loaded_df) < 0.2
        )
        assert collect_multiset(loaded_df) == to_multiset(rows)


def test_day_log_is_append_only_and_numbers_new_days_sequentially(spark, tmp_path):
    log = DayLog(spark, str(tmp_path / "log"))
    assert log.last_day() is None
    assert log.commit([march(5), march(3)]) == [march(3), march(5)]
    initial_files = list_data_files(log.table.path)

    assert log.commit([march(5), march(4)]) == [march(4)]
    assert log.commit([march(4)]) == []
    assert log.lines() == {1: march(3), 2: march(5), 3: march(4)}
    assert log.last_day() == march(4)
    assert initial_files < list_data_files(log.table.path)


def local_path(url):
    return Path(urlparse(url).path)


def test_workspace_uses_checkpoint_dir_and_is_deleted_on_exit(spark):
    with scratch.ScratchWorkspace(spark, "test") as workspace:
        staged_path = local_path(workspace.stage(spark.range(3)).inputFiles()[0])
        assert staged_path.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert not staged_path.exists()


def test_workspace_is_retained_after_error(spark):
    with pytest.raises(
        SimulatedFailure, match="Staged rows are kept"
    ), scratch.ScratchWorkspace(spark, "test") as workspace:
        staged_df = workspace.stage(spark.range(3))
        raise SimulatedFailure
    assert staged_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_run_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
