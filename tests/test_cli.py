"""Tests for the CLI commands, from the initial backfill through identity map maintenance."""

import pytest
from pyspark.errors import AnalysisException

from idmend import cli
from idmend.sources.tables import scan_matches
from tests.helpers import (
    conversions,
    march,
    match,
    collect_rows,
    make_conversion,
    updates,
    values,
)
from tests.warehouses import (
    collect_warehouse_contents,
    write_landing_file,
    make_warehouse,
)


@pytest.fixture
def run(spark, tmp_path):
    return lambda *args: cli.main(
        [*map(str, args), "--warehouse", str(tmp_path)], spark
    )


def test_failing_check_exits_nonzero_until_fixed(spark, tmp_path, run):
    landing = [
        make_conversion(1),
        make_conversion(2, "B", unique_key="k1"),
        make_conversion(3, "C"),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, landing=landing, matches=[match("A", "X", 1)]
    )
    assert [run("test-keys"), run("fix-keys", "--day", march(1)), run("test-keys")] == [
        1,
        0,
        0,
    ]
    assert run("rebuild", "--start", march(1), "--end", march(1)) == 0
    assert run("build-models", "--day", march(1), "--output", tmp_path / "models") == 0
    assert [run("test-coverage"), run("test-coverage", "--exclude", "c3")] == [1, 0]
    assert [run("repair"), run("test-coverage"), run("recheck"), run("commit")] == [
        0,
        0,
        0,
        0,
    ]
    assert warehouse.log.lines() == {1: march(1)}

    assert run("resolve", "--output", tmp_path / "resolved") == 0
    assert values(spark.read.parquet(f"{tmp_path}/resolved"), "og_customer_id") == [
        "C",
        "X",
    ]


def test_each_load_command_resumes_from_previous_load(spark, tmp_path, run):
    warehouse = make_warehouse(
        spark, tmp_path, landing=[make_conversion(day, loaded=day) for day in (1, 2, 3)]
    )
    assert [
        run("backfill", "--start", march(1), "--end", march(1)),
        run("next-day"),
        run("day-by-day"),
    ] == [0, 0, 0]
    warehouse.landing.append(
        conversions(
            spark,
            [
                make_conversion(4, loaded=1),
                make_conversion(5, loaded=4, unique_key="k2"),
            ],
        )
    )
    assert [
        run("merge-late"),
        run("upsert", "--start", march(4), "--end", march(4)),
    ] == [0, 0]
    warehouse.landing.append(conversions(spark, [make_conversion(6, loaded=5)]))
    assert run("incremental", "--checkpoint", tmp_path / "checkpoint") == 0
    assert values(warehouse.conversions.read(), "ingest_seq") == [1, 3, 4, 5, 6]
    assert warehouse.log.lines() == {day: march(day) for day in range(1, 6)}


def test_daily_loop_stops_at_end_date_or_first_failure(spark, tmp_path, run):
    landing = [
        make_conversion(2, loaded=2),
        make_conversion(3, loaded=3, sold=None),
        make_conversion(4, loaded=4),
    ]
    warehouse = make_warehouse(
        spark, tmp_path, landing=landing, matches=[match("A", "A", 1)], log=[1]
    )
    assert [
        run("daily-loop", "--end", march(2)),
        run("daily-loop", "--end", march(4)),
    ] == [0, 1]
    assert values(warehouse.conversions.read(), "ingest_seq") == [2, 3]
    assert warehouse.log.last_day() == march(2)


def test_finishes_day_imputes_timestamps_and_rolls_back(spark, tmp_path, run):
    warehouse = make_warehouse(
        spark, tmp_path, landing=[make_conversion(1), make_conversion(2, sold=None)]
    )
    assert (
        run(
            "finish", "--models", tmp_path / "models", "--output", tmp_path / "resolved"
        )
        == 1
    )
    assert [
        run("test-coverage", "--threshold", 0.4),
        run("test-coverage", "--threshold", 0.5),
    ] == [1, 0]
    assert (
        run(
            "cure-times",
            "--origins",
            tmp_path / "origins",
            "--quarantine",
            tmp_path / "undated",
        )
        == 0
    )
    assert (run("commit"), warehouse.log.last_day()) == (0, march(1))
    assert (
        run(
            "roll-back",
            "--start",
            march(1),
            "--end",
            march(1),
            "--archive",
            tmp_path / "archive",
        )
        == 0
    )
    assert not any(collect_warehouse_contents(warehouse))
    assert run("next-day") == 0


def test_loads_and_reports_on_delivered_files(spark, tmp_path, run, capsys):
    # Synthetic test data, including one truncated line.
    write_landing_file(
        tmp_path / "inbox", 1, "web/a.csv", "header", "k1,c,A,2024-03-01 12:00:00,,,"
    )
    write_landing_file(
        tmp_path / "inbox",
        2,
        "web/a.csv",
        "header",
        "k2,c,B,2024-03-02 12:00:00,,,",
        "k3,c",
    )
    date_args = ("--start", march(1), "--end", march(2))
    inbox_args = ("--deliveries", tmp_path / "inbox", *date_args)
    quarantine_args = ("--quarantine", tmp_path / "quarantine")
    warehouse = make_warehouse(spark, tmp_path)
    assert (run("ingest-clean", *inbox_args), warehouse.landing.days()) == (
        1,
        [march(1)],
    )
    assert (run("ingest", *inbox_args, *quarantine_args), warehouse.landing.days()) == (
        0,
        [march(1), march(2)],
    )
    assert (run("load", *inbox_args, *quarantine_args), warehouse.log.last_day()) == (
        0,
        march(2),
    )
    assert run("store-key-filter", "--output", tmp_path / "filter") == 0

    capsys.readouterr()
    assert run("sketch-days", *date_args, "--output", tmp_path / "sketches") == 0
    assert (
        cli.main(["query", "reconcile_load_days", "--snapshot", str(tmp_path)], spark)
        == 0
    )
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|NULL|2|" in stdout and f"|{march(2)}|1|1|0|true|done|" in stdout


def test_resolve_changed_updates_only_affected_conversions(spark, tmp_path, run):
    make_warehouse(
        spark,
        tmp_path,
        conversions=[make_conversion(1), make_conversion(2, sold=2, loaded=2)],
        matches=[match("A", "X", 1)],
    )
    updates(spark, [(1, "A", "Y", 2)]).write.parquet(f"{tmp_path}/updates")
    output_args = ("--output", tmp_path / "resolved")
    assert run("resolve", *output_args) == 0
    assert (
        run(
            "apply-updates",
            "--updates",
            tmp_path / "updates",
            "--quarantine",
            tmp_path / "ignored",
        )
        == 0
    )
    [old_map] = tmp_path.glob("customer_matches.before-*")
    assert run("resolve-changed", "--old-map", old_map, *output_args) == 0
    assert values(spark.read.parquet(f"{tmp_path}/resolved"), "og_customer_id") == [
        "X",
        "Y",
    ]


@pytest.mark.parametrize(
    ("command", "table", "status", "written"),
    [
        ("stream-ingest --lines", "landing_lines", 0, "raw"),
        ("stream-keys", None, 1, ""),
        ("stream-resolve", None, 0, ""),
        ("stream-coverage", None, 0, ""),
        ("stream-identities --updates", "match_updates", 0, ""),
        ("stream-gaps --updates", "match_updates", 0, "gaps"),
    ],
)
def test_each_stream_writes_its_table(
    spark, tmp_path, hostile_dir, run, command, table, status, written
):
    make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(1), make_conversion(2, "B", unique_key="k1")],
        matches=[match("A", "X", 1)],
    )
    args = command.split()
    if table:
        spark.read.parquet(f"{hostile_dir}/{table}.parquet").write.parquet(
            f"{tmp_path}/feed"
        )
        args.append(tmp_path / "feed")
    assert (
        run(
            *args,
            "--output",
            tmp_path / "output",
            "--checkpoint",
            tmp_path / "checkpoint",
        )
        == status
    )
    assert not spark.read.parquet(f"{tmp_path}/output/{written}").isEmpty()


def test_stream_repair_adds_matches_for_published_rows(spark, tmp_path, run):
    warehouse = make_warehouse(spark, tmp_path, conversions=[make_conversion(1)])
    assert run("stream-repair", "--checkpoint", tmp_path / "checkpoint") == 0
    assert values(warehouse.matches.read(), "customer_id") == ["A"]


def test_map_maintenance_commands_accept_custom_matches_path(spark, tmp_path, run):
    matches_table = make_warehouse(
        spark,
        tmp_path / "other",
        matches=[match("A", "A", 1, 3), match("A", "A", 2, 2)],
    ).matches
    updates(spark, [(1, "A", "A", 4)]).write.parquet(f"{tmp_path}/updates")
    matches_args = ("--matches", matches_table.path)
    assert (
        run(
            "apply-updates",
            "--updates",
            tmp_path / "updates",
            "--quarantine",
            tmp_path / "a",
            *matches_args,
        )
        == 0
    )
    assert run("validate-map", "--quarantine", tmp_path / "b", *matches_args) == 0
    assert run("flatten-map", "--output", tmp_path / "timeline", *matches_args) == 0
    assert run("prune-map", "--output", tmp_path / "pruned", *matches_args) == 0
    assert (
        run(
            "compact-map",
            "--output",
            tmp_path / "compact",
            "--matches",
            tmp_path / "pruned",
        )
        == 0
    )
    compacted = scan_matches(spark, f"{tmp_path}/compact")
    assert collect_rows(compacted.drop("unique_customer_key")) == [
        ("A", "A", march(1), None)
    ]


def test_builds_maps_from_customer_records(spark, tmp_path, hostile_dir, run):
    records_args = ("--records", f"{hostile_dir}/customer_records.parquet")
    initial_map_path = tmp_path / "customer_matches"
    assert run("discover-map", *records_args, "--output", initial_map_path) == 0
    pairs_args = ("--pairs", f"{hostile_dir}/reviewed_pairs.parquet")
    assert (
        run(
            "learn-map",
            *records_args,
            *pairs_args,
            "--day",
            march(30),
            "--output",
            tmp_path / "learned",
        )
        == 0
    )
    assert not scan_matches(spark, f"{tmp_path}/learned").isEmpty()
    assert (
        run(
            "customer-master",
            *records_args,
            "--day",
            march(30),
            "--output",
            tmp_path / "master",
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/master").isEmpty()


def test_checks_raise_on_missing_table_path(run):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run("test-coverage")
    with pytest.raises(FileNotFoundError):
        run("test-keys")


def test_lists_queries_and_writes_results(spark, tmp_path, hostile_dir, capsys):
    assert cli.main(["queries"]) == 0
    assert "\nduplicate_keys: The keys that repeat" in capsys.readouterr().out
    assert (
        cli.main(
            [
                "query",
                "duplicate_keys",
                "--snapshot",
                hostile_dir,
                "--output",
                f"{tmp_path}/keys",
            ],
            spark,
        )
        == 0
    )
    assert "k-hot" in values(spark.read.parquet(f"{tmp_path}/keys"), "unique_key")


def test_query_accepts_custom_date_range(spark, tmp_path, empty_dir):
    args = [
        "query",
        "pending_partitions",
        "--snapshot",
        empty_dir,
        "--output",
        f"{tmp_path}/days",
    ]
    assert (
        cli.main([*args, "--start", str(march(40)), "--end", str(march(41))], spark)
        == 0
    )
    assert values(spark.read.parquet(f"{tmp_path}/days"), "partition_date") == [
        march(40),
        march(41),
    ]
