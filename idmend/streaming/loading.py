"""Streaming ingestion jobs: line validation, duplicate key monitoring and incremental publishing."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import TEST_CONVERSION_IDS, load_order
from idmend.operators.dedup import first_row_per_group
from idmend.operators.merge import (
    existing_merge_keys,
    existing_keyless_merge_keys,
    merge_key,
)
from idmend.operators.scrub import (
    VERDICTS,
    accepted_rows,
    verdict_counts_by_file,
    rejected_lines,
    scrub_lines,
)
from idmend.session import run_concurrently
from idmend.sources import schemas, scratch
from idmend.sources.frames import load_days
from idmend.sources.key_index import KeyIndex
from idmend.sources.schemas import DATE, LONG, STRING, build_schema
from idmend.sources.warehouse import Warehouse
from idmend.streaming.identity import patch_map
from idmend.streaming.runner import process_available_batches
from idmend.streaming.sinks import AppendSink, UpsertSink

FILE_TALLIES = build_schema(
    source_file_name=STRING,
    partition_date=DATE,
    n_accepted=LONG,
    n_rejected=LONG,
    n_skipped=LONG,
)


def ingest_lines(lines: DataFrame, output_dir: str, checkpoint: str) -> DataFrame:
    """Validate a stream of lines and route them to the `raw` and `quarantine` tables under `output_dir`.

    Return the cumulative counts of accepted, rejected and skipped lines per file.
    """
    spark = lines.sparkSession
    raw_sink = AppendSink(
        spark, f"{output_dir}/raw", schemas.EXTRACTED_LINES, by_day=True
    )
    quarantine_sink = AppendSink(
        spark, f"{output_dir}/quarantine", schemas.QUARANTINED_LINES
    )
    counts_sink = AppendSink(spark, f"{output_dir}/tallies", FILE_TALLIES)

    def route_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch.ScratchWorkspace(spark, "scrubbed") as workspace:
            scrubbed = workspace.stage(batch)
            raw_sink.append(accepted_rows(scrubbed), batch_id)
            quarantine_sink.append(rejected_lines(scrubbed), batch_id)
            counts_sink.append(verdict_counts_by_file(scrubbed), batch_id)

    process_available_batches(scrub_lines(lines), route_batch, checkpoint)
    sum_exprs = [F.sum(f"n_{verdict}").alias(f"n_{verdict}") for verdict in VERDICTS]
    return (
        counts_sink.read().groupBy("source_file_name", "partition_date").agg(*sum_exprs)
    )


def monitor_duplicate_keys(raw_df: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Upsert keys duplicated anywhere in the stream's history into the table at `path`, and return the table."""
    key_stats = (
        raw_df.filter(F.col("unique_key").isNotNull())
        .groupBy("unique_key")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("partition_date").alias("first_day"),
            F.max("partition_date").alias("last_day"),
            F.min(load_order())["ingest_seq"].alias("kept_ingest_seq"),
        )
    )
    duplicates_sink = UpsertSink(
        raw_df.sparkSession, path, key_stats.schema, "unique_key"
    )
    process_available_batches(
        key_stats.filter(F.col("n_rows") > 1),
        duplicates_sink.upsert,
        checkpoint,
        "update",
    )
    return duplicates_sink.read()


def incremental_backfill(
    warehouse: Warehouse,
    checkpoint: str,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> None:
    """Publish landing files added since `checkpoint`, repair the identity map and log the completed dates.

    Rows are deduplicated by key, keeping the first to arrive. All pending files form one batch, because a
    delivery spans many date partitions and file order does not reflect row order. Rows are appended, so a
    late file does not overwrite its partition's existing rows. Deduplication uses the table's key index
    because, unlike streaming state, it also includes rows published by batch jobs.
    """
    spark = warehouse.spark
    table = warehouse.conversions
    index = KeyIndex.of_conversions(table)
    map_index = KeyIndex.of_map(warehouse.matches)

    def publish_batch(batch: DataFrame, _batch_id: int) -> None:
        days, index_entries, _ = run_concurrently(
            spark,
            lambda: load_days(batch),
            lambda: index.holders(batch),
            map_index.refresh,
        )
        existing_keys = existing_merge_keys(index_entries, batch).unionByName(
            existing_keyless_merge_keys(table.read_days(days))
        )
        deduplicated = first_row_per_group(
            batch.select("*", merge_key()), ["merge_key"], F.col("ingest_seq")
        )
        first_seq_by_key = existing_keys.groupBy("merge_key").agg(
            F.min("ingest_seq").alias("holder")
        )
        joined = deduplicated.join(first_seq_by_key, "merge_key", "left")
        is_new = F.col("holder").isNull()
        with scratch.ScratchWorkspace(spark, "arrivals") as workspace:
            # A row already stored with the same key and `ingest_seq` came from a failed attempt and still needs repair.
            staged = workspace.stage(
                joined.filter(is_new | (F.col("holder") == F.col("ingest_seq")))
            )
            table.append(staged.filter(is_new))
            run_concurrently(
                spark,
                index.refresh,
                lambda: patch_map(staged, warehouse.matches, excluded_ids),
            )
        warehouse.log.commit(days)

    process_available_batches(
        warehouse.landing.read_stream(), publish_batch, checkpoint
    )
