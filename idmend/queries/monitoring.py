"""Data quality and load monitoring for daily partitions and their senders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.functions.conversions import TIME_COLUMNS
from idmend.operators import clocks, load_days, profiling
from idmend.queries import sql_parts as sql
from idmend.queries.period import BACKFILL_END, FIRST_LOAD_DAY
from idmend.sources.snapshot import Snapshot


def pending_partitions(
    spark: SparkSession,
    data_dir: str,
    start: date = FIRST_LOAD_DAY,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Return the unfinished partitions in a date range, including skipped days, with their raw row counts."""
    tables = Snapshot(spark, data_dir)
    return load_days.pending_partitions(
        tables.finished_days, tables.raw_conversions, start, end
    )


PENDING_PARTITIONS_SQL = f"""
SELECT partition_date, (SELECT count(*) FROM raw_conversions r WHERE r.partition_date = d.partition_date) AS n_waiting,
       coalesce(partition_date < (SELECT max(partition_date) FROM finished_days), false) AS is_hole,
       coalesce(partition_date = (SELECT max(partition_date) + 1 FROM finished_days), false) AS is_next
FROM (SELECT CAST(unnest(generate_series(DATE '{FIRST_LOAD_DAY}', DATE '{BACKFILL_END}', INTERVAL 1 DAY)) AS DATE)
      EXCEPT SELECT partition_date FROM finished_days) d(partition_date)
"""


def partition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each raw partition as clean, needing deduplication or needing an identity repair."""
    tables = Snapshot(spark, data_dir)
    return load_days.partition_quality(tables.raw_conversions, tables.matches)


PARTITION_QUALITY_SQL = f"""
SELECT partition_date, count(*) AS n_rows, count(*) FILTER (NOT kept) AS n_duplicates,
       count(*) FILTER (kept AND eligible AND NOT covered) AS n_missing,
       CASE WHEN n_duplicates > 0 THEN 'duplicate_keys' WHEN n_missing > 0 THEN 'missing_identity'
            ELSE 'ok' END AS status
FROM (SELECT *, {sql.IS_FIRST_LOAD} AS kept, {sql.is_covered("demand_day")} AS covered
      FROM {sql.sales("raw_conversions")} c)
GROUP BY partition_date
"""


def reconcile_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw table, published table and load log to detect interrupted loads and late-arriving rows."""
    tables = Snapshot(spark, data_dir)
    return load_days.reconcile_load_days(
        tables.raw_conversions, tables.conversions, tables.finished_days
    )


RECONCILE_LOAD_DAYS_SQL = """
SELECT partition_date, count(*) FILTER (place = 'raw') AS n_raw, count(*) FILTER (place = 'published') AS n_published,
       count(DISTINCT unique_key) AS n_unpublished_keys, bool_or(place = 'log') AS logged,
       CASE WHEN logged AND n_unpublished_keys > 0 THEN 'late_rows' WHEN logged THEN 'done'
            WHEN n_published > 0 THEN 'interrupted' ELSE 'waiting' END AS state
FROM (SELECT partition_date, 'unpublished' AS place, unique_key
      FROM raw_conversions ANTI JOIN conversions USING (unique_key)
      UNION ALL SELECT partition_date, 'raw', NULL FROM raw_conversions
      UNION ALL SELECT partition_date, 'published', NULL FROM conversions
      UNION ALL SELECT partition_date, 'log', NULL FROM finished_days)
GROUP BY partition_date
"""


def profile_load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, blanks and distinct values per raw partition and column to detect fields no longer populated."""
    return profiling.profile_load_days(Snapshot(spark, data_dir).raw_conversions)


_TEXT_OF = {name: name for name in profiling.TEXT_COLUMNS} | dict.fromkeys(
    TIME_COLUMNS, "CAST(NULL AS TEXT)"
)

PROFILE_LOAD_DAYS_SQL = " UNION ALL ".join(f"""
    SELECT partition_date, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
           count(*) FILTER (trim({text_expr}, ' ') = '') AS n_blank, count(DISTINCT {name}) AS n_distinct,
           max(length({text_expr})) AS max_length
    FROM raw_conversions GROUP BY partition_date
    """ for name, text_expr in _TEXT_OF.items())


def date_fallback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of the four timestamp columns supplies the sale date, per source file."""
    return profiling.date_fallback_usage(Snapshot(spark, data_dir).conversions)


DATE_FALLBACK_USAGE_SQL = """
SELECT source_file_name, count(*) AS n_rows, count(*) FILTER (used = 1) AS n_demand_utc,
       count(*) FILTER (used = 2) AS n_shipped_utc, count(*) FILTER (used = 3) AS n_demand_local,
       count(*) FILTER (used = 4) AS n_shipped_local, count(*) FILTER (used IS NULL) AS n_undated,
       count(*) FILTER (CAST(demand_date_utc AS DATE) <> CAST(demand_date AS DATE)) AS n_day_differs
FROM (SELECT *, CASE WHEN demand_date_utc IS NOT NULL THEN 1 WHEN shipped_date_utc IS NOT NULL THEN 2
                     WHEN demand_date IS NOT NULL THEN 3 WHEN shipped_date IS NOT NULL THEN 4 END AS used
      FROM conversions)
GROUP BY source_file_name
"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's distribution of the lag in days between sale date and load date."""
    return profiling.late_arrivals(Snapshot(spark, data_dir).conversions)


LATE_ARRIVALS_SQL = f"""
SELECT DISTINCT sender, lag_days, count(*) OVER (PARTITION BY sender, lag_days) AS n_rows,
       cume_dist() OVER (PARTITION BY sender ORDER BY lag_days) AS cumulative_share
FROM (SELECT sender, partition_date - sale_date AS lag_days FROM {sql.sales()} WHERE sale_date IS NOT NULL)
"""


def load_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a sender's row count was zero, abnormally low or abnormally high."""
    return profiling.load_volume_outliers(Snapshot(spark, data_dir).conversions)


LOAD_VOLUME_OUTLIERS_SQL = f"""
WITH sender_days AS (
    SELECT sender, CAST(unnest(days) AS DATE) AS partition_date
    FROM (SELECT DISTINCT sender,
                 (SELECT generate_series(min(partition_date), max(partition_date), INTERVAL 1 DAY) FROM conversions)
          FROM {sql.sales()}) senders(sender, days)
), volumes AS (
    SELECT d.sender, d.partition_date, count(c.ingest_seq) AS n_rows
    FROM sender_days d
    LEFT JOIN {sql.sales()} c ON c.sender IS NOT DISTINCT FROM d.sender AND c.partition_date = d.partition_date
    GROUP BY ALL
), judged AS (
    SELECT *, quantile_disc(n_rows, 0.5) OVER week AS usual_rows FROM volumes
    WINDOW week AS (PARTITION BY sender ORDER BY partition_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER week = 7
)
SELECT *, CASE WHEN n_rows > usual_rows THEN 'high' WHEN n_rows = 0 THEN 'absent' ELSE 'low' END AS finding
FROM judged WHERE n_rows < usual_rows / 2 OR n_rows > usual_rows * 2
"""


def fill_utc_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive UTC demand timestamps for raw rows with only a local one, so they can pass the coverage check."""
    return clocks.fill_utc_dates(Snapshot(spark, data_dir).raw_conversions)


FILL_UTC_DATES_SQL = f"""
WITH raw AS (
    SELECT *, CAST(demand_date AS DATE) AS local_day,
           (epoch_us(demand_date) - epoch_us(demand_date_utc)) // 60000000 AS observed
    FROM {sql.sales("raw_conversions")}
), votes AS (
    SELECT sender, local_day, observed, count(*) AS n FROM raw WHERE abs(observed) <= 840 GROUP BY ALL
)
SELECT ingest_seq, r.sender, demand_date, v.observed AS offset_minutes,
       demand_date - to_minutes(v.observed) AS filled_demand_utc
FROM raw r LEFT JOIN votes v ON v.sender IS NOT DISTINCT FROM r.sender AND v.local_day <= r.local_day
WHERE demand_date_utc IS NULL AND demand_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY v.local_day DESC, n DESC, v.observed) = 1
"""
