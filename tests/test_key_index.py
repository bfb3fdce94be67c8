"""Tests that the key index stays in sync with its table for any writer and lets small loads skip historical data."""

from pyspark.sql import functions as F

from idmend.plans.publish import merge_late_rows
from idmend.sources import files, key_index, schemas
from idmend.sources.key_index import KeyIndex
from idmend.streaming.loading import incremental_backfill
from idmend.streaming.sinks import AppendSink, UpsertSink
from tests.helpers import (
    collect_multiset,
    conversions,
    march,
    match,
    outage_after,
    make_conversion,
    values,
)
from tests.warehouses import make_warehouse


def rows_scanned(df):
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_index_stays_in_sync_across_appends_overwrites_compaction_and_crashes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(key_index, "MAX_SEGMENTS", 2)
    table = make_warehouse(
        spark,
        tmp_path / "100% odd + name",
        conversions=[make_conversion(1), make_conversion(2, loaded=2)],
    ).conversions
    index = KeyIndex.of_conversions(table)
    all_keys = conversions(spark, [make_conversion(n) for n in range(10)])
    writes = [
        lambda: table.append(
            conversions(
                spark,
                [make_conversion(3, loaded=2), make_conversion(4, unique_key=None)],
            )
        ),
        lambda: table.replace_days(
            conversions(spark, [make_conversion(5, loaded=2, unique_key="k1")]),
            [march(2)],
        ),
        lambda: table.append(conversions(spark, [make_conversion(6, loaded=3)])),
        lambda: table.replace_days(table.empty(), [march(1)]),
    ]
    with outage_after(files, "create_text"):
        index.refresh()
    for write in writes:
        write()
        published = (
            table.read()
            .dropna(subset="unique_key")
            .select("unique_key", "partition_date", "ingest_seq")
        )
        assert collect_multiset(index.holders(all_keys)) == collect_multiset(published)
        assert len(index.refresh()) <= 2


def test_point_lookup_scans_small_fraction_of_index(spark, tmp_path):
    template_df = conversions(spark, [make_conversion(0)])
    table = make_warehouse(spark, tmp_path).conversions
    numbered = template_df.withColumn(
        "ingest_seq", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(500_000)))
    )
    table.append(numbered.withColumn("unique_key", F.concat(F.lit("k"), "ingest_seq")))
    index_entries = KeyIndex.of_conversions(table).holders(
        conversions(spark, [make_conversion(7), make_conversion(-1)])
    )
    assert "k7" in values(index_entries, "unique_key")
    assert index_entries.count() < 1_000 and rows_scanned(index_entries) < 50_000


def test_point_lookup_scans_small_fraction_of_upsert_sink(spark, tmp_path):
    sink = UpsertSink(
        spark,
        str(tmp_path),
        schemas.build_schema(id=schemas.LONG, n=schemas.LONG),
        "id",
        looked_up_by="id",
    )
    sink.upsert(spark.range(500_000, numPartitions=1).withColumn("n", F.col("id")), 0)
    sink.upsert(spark.range(10).withColumn("n", -F.col("id")), 1)
    lookup_keys = spark.range(7, 8)
    assert values(sink.read_keys(lookup_keys), "n") == [-7] and values(
        sink.read_keys(lookup_keys, before=1), "n"
    ) == [7]
    assert (
        rows_scanned(sink.versions(near=lookup_keys)) < 50_000
        and rows_scanned(sink.versions(near=lookup_keys.limit(0))) == 0
    )


def test_lookup_includes_unbucketed_batches(spark, tmp_path):
    schema = schemas.build_schema(id=schemas.LONG)
    AppendSink(spark, str(tmp_path), schema).append(spark.range(3), 0)
    assert 1 in values(
        AppendSink(spark, str(tmp_path), schema, looked_up_by="id").read(
            near=spark.range(1, 2)
        ),
        "id",
    )


def test_small_loads_do_not_read_historical_partitions_or_map_files(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        landing=[make_conversion(1), make_conversion(2)],
        matches=[match("A", "A", 1)],
    )
    incremental_backfill(warehouse, f"{tmp_path}/checkpoint")
    KeyIndex.of_map(warehouse.matches).refresh()
    for old_file in [
        *tmp_path.glob("conversions/*/*.parquet"),
        *tmp_path.glob("customer_matches/*.parquet"),
    ]:
        old_file.write_text("unreadable, made up for the test")

    warehouse.landing.append(
        conversions(
            spark,
            [
                make_conversion(3, loaded=2, unique_key="k1"),
                make_conversion(4, loaded=2),
            ],
        )
    )
    incremental_backfill(warehouse, f"{tmp_path}/checkpoint")
    late_rows = conversions(
        spark,
        [make_conversion(5, loaded=2, unique_key="k2"), make_conversion(6, loaded=2)],
    )
    merge_late_rows(late_rows, warehouse.conversions, warehouse.log.read())
    assert values(warehouse.conversions.read_days([march(2)]), "ingest_seq") == [4, 6]
