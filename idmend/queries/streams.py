"""Streaming jobs, run against a snapshot.

Each input table is delivered in two batches. The job stops after the first and resumes from its
checkpoint for the second, so every query exercises checkpoint recovery.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from idmend.functions.conversions import fallback_date
from idmend.functions.spans import is_repair_row
from idmend.operators.resolve import with_covering_count
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.ingestion import SCRUBBED_LINES
from idmend.sources import scratch
from idmend.sources.snapshot import Snapshot
from idmend.streaming import identity, loading


def _stream_after_each_delivery(df: DataFrame) -> Iterator[DataFrame]:
    """Append `df` to a new table in batches, yielding a streaming read of the table after each batch."""
    source_table = sandbox.new_table(df.sparkSession, df.schema)
    for batch in sandbox.split_into_mixed_deliveries(df):
        source_table.append(batch)
        yield source_table.read_stream()


def _output_and_checkpoint(spark: SparkSession) -> tuple[str, str]:
    return scratch.new_scratch_path(spark, "stream-output"), scratch.new_scratch_path(
        spark, "stream-checkpoint"
    )


def incremental_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, publish, repair and log landing files as they arrive, and return the published rows."""
    tables = Snapshot(spark, data_dir)
    warehouse = sandbox.warehouse_with(spark, matches=tables.matches)
    checkpoint = scratch.new_scratch_path(spark, "stream-checkpoint")
    for batch in sandbox.split_into_ordered_deliveries(tables.raw_conversions):
        warehouse.landing.append(batch)
        loading.incremental_backfill(warehouse, checkpoint)
    published = with_covering_count(
        warehouse.conversions.read(), warehouse.matches.read(), fallback_date()
    )
    return published.select("ingest_seq", "partition_date", "unique_key", "n_covering")


INCREMENTAL_BACKFILL_SQL = f"""
WITH published AS (
    FROM raw_conversions QUALIFY unique_key IS NULL OR ingest_seq = min(ingest_seq) OVER (PARTITION BY unique_key)
), repaired AS (FROM customer_matches UNION ALL {sql.daily_patches("published")})
SELECT ingest_seq, partition_date, unique_key,
       (SELECT count(*) FROM repaired m WHERE {sql.covers("sale_date")}) AS n_covering
FROM {sql.sales("published")} c
"""


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean incoming lines, route them to the raw or quarantine table, and return counts per file."""
    output, checkpoint = _output_and_checkpoint(spark)
    for lines in _stream_after_each_delivery(Snapshot(spark, data_dir).landing_lines):
        counts_per_file = loading.ingest_lines(lines, output, checkpoint)
    return counts_per_file


STREAM_INGEST_LANDING_SQL = f"""
SELECT source_file_name, partition_date, count(*) FILTER (verdict = 'accepted') AS n_accepted,
       count(*) FILTER (verdict = 'rejected') AS n_rejected, count(*) FILTER (verdict = 'skipped') AS n_skipped
FROM {SCRUBBED_LINES} GROUP BY ALL
"""


def stream_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the uniqueness test as rows arrive, and return the stored table of repeated keys."""
    output, checkpoint = _output_and_checkpoint(spark)
    for raw in _stream_after_each_delivery(Snapshot(spark, data_dir).raw_conversions):
        duplicate_keys = loading.monitor_duplicate_keys(raw, output, checkpoint)
    return duplicate_keys


STREAM_DUPLICATE_KEYS_SQL = """
SELECT unique_key, count(*) AS n_rows, min(partition_date) AS first_day, max(partition_date) AS last_day,
       first(ingest_seq ORDER BY partition_date, ingest_seq) AS kept_ingest_seq
FROM raw_conversions WHERE unique_key IS NOT NULL GROUP BY unique_key HAVING n_rows > 1
"""


def stream_resolve_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve identities for rows as they arrive, and return the stored rows."""
    tables = Snapshot(spark, data_dir)
    output, checkpoint = _output_and_checkpoint(spark)
    for raw in _stream_after_each_delivery(tables.raw_conversions):
        resolved = identity.resolve_identity_stream(
            raw, tables.matches, output, checkpoint
        )
    return resolved


STREAM_RESOLVE_IDENTITIES_SQL = f"""
SELECT ingest_seq, customer_id, sale_date AS effective_date, og_customer_id FROM {sql.resolved("raw_conversions")}
"""


def stream_repair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored identity map as conversions are published, and return the inserted rows."""
    tables = Snapshot(spark, data_dir)
    matches = sandbox.copy_to_table(tables.matches)
    checkpoint = scratch.new_scratch_path(spark, "stream-checkpoint")
    for conversions in _stream_after_each_delivery(tables.conversions):
        identity.repair_identity_stream(conversions, matches, checkpoint)
    return (
        matches.read()
        .filter(is_repair_row())
        .exceptAll(tables.matches.filter(is_repair_row()))
    )


STREAM_REPAIR_MATCHES_SQL = sql.daily_patches()


def stream_hourly_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming rows and coverage gaps per sale hour, with no late-data cutoff; return the stored counts."""
    tables = Snapshot(spark, data_dir)
    output, checkpoint = _output_and_checkpoint(spark)
    for raw in _stream_after_each_delivery(tables.raw_conversions):
        hourly_counts = identity.monitor_hourly_coverage(
            raw, tables.matches, output, checkpoint
        )
    return hourly_counts


STREAM_HOURLY_COVERAGE_SQL = f"""
SELECT date_trunc('hour', {sql.SALE_TIME}) AS hour_start, count(*) AS n_rows,
       count(*) FILTER (NOT covered) AS n_uncovered
FROM (SELECT *, {sql.is_covered("sale_date")} AS covered FROM {sql.sales("raw_conversions")} c)
WHERE eligible AND sale_date IS NOT NULL GROUP BY hour_start
"""


def stream_current_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's latest match update, handling duplicate and out-of-order updates; return the table."""
    output, checkpoint = _output_and_checkpoint(spark)
    for updates in _stream_after_each_delivery(Snapshot(spark, data_dir).match_updates):
        current_identities = identity.track_current_identities(
            updates, output, checkpoint
        )
    return current_identities


STREAM_CURRENT_IDENTITIES_SQL = """
SELECT customer_id, og_customer_id, effective_date, update_id, count(*) OVER (PARTITION BY customer_id) AS n_updates
FROM (SELECT DISTINCT * FROM match_updates WHERE customer_id IS NOT NULL AND effective_date IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, update_id DESC) = 1
"""


def stream_gap_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer uncovered rows until a match update covers them, in either arrival order, and return their status."""
    tables = Snapshot(spark, data_dir)
    output, checkpoint = _output_and_checkpoint(spark)
    for raw, updates in zip(
        _stream_after_each_delivery(tables.raw_conversions),
        _stream_after_each_delivery(tables.match_updates),
    ):
        gaps = identity.close_gaps(raw, updates, tables.matches, output, checkpoint)
    return gaps


STREAM_GAP_CLOSURE_SQL = f"""
SELECT ingest_seq, c.customer_id, sale_date, update_id, og_customer_id,
       if(og_customer_id IS NULL, 'open', 'closed') AS status
FROM {sql.gaps("sale_date", "raw_conversions")} c
LEFT JOIN match_updates u ON u.customer_id = c.customer_id AND u.effective_date <= sale_date
WHERE sale_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY u.effective_date DESC, update_id DESC) = 1
"""
