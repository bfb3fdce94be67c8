"""Write operations on the published conversions table, run against a sandbox copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.plans import cure, daily_models, publish, rollback
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.period import (
    BACKFILL_END,
    BACKFILL_START,
    DAY_WITH_DUPLICATES,
    ROLLBACK_END,
    ROLLBACK_START,
)
from idmend.sources import scratch
from idmend.sources.schemas import CONVERSIONS, DERIVED_TIMESTAMPS
from idmend.sources.snapshot import Snapshot
from idmend.sources.tables import day_range


def rebuild_partitions(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Rebuild a range of daily partitions from deduplicated raw rows and return the full table."""
    tables = Snapshot(spark, data_dir)
    conversions = sandbox.copy_to_daily_table(tables.conversions)
    publish.rebuild_partitions(
        tables.raw_conversions, conversions, day_range(start, end)
    )
    return conversions.read()


REBUILD_PARTITIONS_SQL = f"""
SELECT * FROM conversions WHERE partition_date NOT BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'
UNION ALL
SELECT * FROM (SELECT * FROM raw_conversions QUALIFY {sql.IS_FIRST_LOAD})
WHERE partition_date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'
"""


def merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving rows into finished partitions and return the action taken for each row."""
    tables = Snapshot(spark, data_dir)
    conversions = sandbox.copy_to_daily_table(tables.conversions)
    return publish.merge_late_rows(
        tables.raw_conversions, conversions, tables.finished_days
    )


MERGE_LATE_ROWS_SQL = f"""
WITH late AS (
    SELECT ingest_seq, partition_date, unique_key, CASE
        WHEN EXISTS (FROM conversions c WHERE c.unique_key = r.unique_key) THEN 'already_published'
        WHEN {sql.IS_FIRST_LOAD} THEN 'inserted' ELSE 'duplicate' END AS action
    FROM raw_conversions r WHERE partition_date IN (SELECT partition_date FROM finished_days)
)
SELECT *, (SELECT count(*) FROM conversions c WHERE c.partition_date = late.partition_date)
          + count(*) FILTER (action = 'inserted') OVER (PARTITION BY partition_date) AS n_day_rows
FROM late
"""


def upsert_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest raw record for each key and return the table with each row's action."""
    tables = Snapshot(spark, data_dir)
    return publish.upsert_conversions(
        tables.raw_conversions, sandbox.copy_to_daily_table(tables.conversions)
    )


UPSERT_CONVERSIONS_SQL = """
SELECT *, 'kept' AS action FROM conversions ANTI JOIN raw_conversions USING (unique_key)
UNION ALL
SELECT *, if(EXISTS (FROM conversions c WHERE c.unique_key = r.unique_key), 'updated', 'inserted')
FROM raw_conversions r
QUALIFY unique_key IS NULL
     OR row_number() OVER (PARTITION BY unique_key ORDER BY partition_date DESC, ingest_seq DESC) = 1
"""


def build_daily_models(
    spark: SparkSession, data_dir: str, day: date = DAY_WITH_DUPLICATES
) -> DataFrame:
    """Build and validate one daily partition of the order, customer and sender tables; return the check results."""
    tables = Snapshot(spark, data_dir)
    output_dir = scratch.new_scratch_path(spark, "models")
    return daily_models.build_daily_models(
        tables.raw_conversions, tables.conversions, day, output_dir
    )


BUILD_DAILY_MODELS_SQL = f"""
WITH waiting AS (FROM raw_conversions WHERE partition_date = DATE '{DAY_WITH_DUPLICATES}' EXCEPT FROM conversions),
lines AS (
    FROM conversions WHERE partition_date = DATE '{DAY_WITH_DUPLICATES}'
    UNION ALL FROM waiting ANTI JOIN conversions USING (unique_key) QUALIFY {sql.IS_FIRST_LOAD}
),
sizes AS (
    SELECT count(*) AS n_lines, count(DISTINCT (sender, conversion_id, customer_id)) AS orders,
           count(DISTINCT row(customer_id)) AS customer_days, count(DISTINCT row(sender)) AS sender_days
    FROM {sql.sales("lines")}
)
SELECT DATE '{DAY_WITH_DUPLICATES}' AS partition_date, model, n_lines AS n_expected, n_rows, n_lines,
       CAST(0 AS BIGINT) AS n_repeated_keys, true AS passed
FROM sizes UNPIVOT (n_rows FOR model IN (orders, customer_days, sender_days))
"""


def cure_demand_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute or quarantine published rows missing a UTC demand time; return each row's timestamp and its origin."""
    conversions = sandbox.copy_to_daily_table(Snapshot(spark, data_dir).conversions)
    provenance, quarantine = (
        sandbox.new_daily_table(spark, schema)
        for schema in (DERIVED_TIMESTAMPS, CONVERSIONS)
    )
    return cure.impute_demand_times(conversions, provenance, quarantine)


CURE_DEMAND_TIMES_SQL = f"""
WITH offsets AS {sql.clock_offsets("conversions")},
times AS (
    SELECT *, {sql.to_utc("demand_date")} AS local_demand, {sql.to_utc("shipped_date")} AS local_shipped
    FROM {sql.sales()} c
)
SELECT ingest_seq, partition_date,
       coalesce(times.demand_date_utc, local_demand, shipped_date_utc, local_shipped) AS demand_date_utc,
       CASE WHEN times.demand_date_utc IS NOT NULL THEN 'given' WHEN local_demand IS NOT NULL THEN 'local_demand'
            WHEN shipped_date_utc IS NOT NULL THEN 'shipped_utc' WHEN local_shipped IS NOT NULL THEN 'local_shipped'
            ELSE 'quarantined' END AS origin
FROM times
"""


def roll_back_days(
    spark: SparkSession,
    data_dir: str,
    start: date = ROLLBACK_START,
    end: date = ROLLBACK_END,
) -> DataFrame:
    """Roll back a range of load days and the self-matches used only by those days; return the deleted rows."""
    tables = Snapshot(spark, data_dir)
    warehouse = sandbox.warehouse_with(
        spark,
        conversions=tables.conversions,
        matches=tables.matches,
        log=tables.finished_days,
    )
    return rollback.roll_back_days(
        warehouse, start, end, scratch.new_scratch_path(spark, "archive")
    )


ROLL_BACK_DAYS_SQL = f"""
WITH sales AS (
    SELECT *, partition_date BETWEEN DATE '{ROLLBACK_START}' AND DATE '{ROLLBACK_END}' AS undone FROM {sql.sales()}
), emptied AS (SELECT customer_id, sale_date FROM sales GROUP BY ALL HAVING bool_and(undone))
SELECT 'conversions' AS table_name, ingest_seq AS row_no, partition_date, customer_id, sale_date,
       CAST(NULL AS TEXT) AS unique_customer_key
FROM sales WHERE undone
UNION ALL
SELECT 'finished_days', line_no, partition_date, NULL, NULL, NULL FROM finished_days
WHERE partition_date BETWEEN DATE '{ROLLBACK_START}' AND DATE '{ROLLBACK_END}'
UNION ALL
SELECT 'customer_matches', NULL, NULL, m.customer_id, sale_date, unique_customer_key
FROM customer_matches m JOIN emptied e
  ON e.customer_id = m.customer_id AND sale_date IS NOT DISTINCT FROM effective_start_date
WHERE og_customer_id = m.customer_id AND effective_start_date IS NOT DISTINCT FROM effective_end_date
"""
