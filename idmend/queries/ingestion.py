"""Landing file ingestion, run against new sandbox tables."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.functions.conversions import TIME_COLUMNS
from idmend.functions.lines import FIELDS
from idmend.plans import ingest
from idmend.queries import sandbox
from idmend.queries.period import BACKFILL_END, BACKFILL_START
from idmend.sources import landing, schemas, scratch
from idmend.sources.snapshot import Snapshot
from idmend.sources.tables import day_range

_CSV_FIELD = '("(?:[^"]|"")*"|[^",][^,]*|)'
_JSON_FIELDS = ", ".join(f"json_extract_string(record, '$.{name}')" for name in FIELDS)
_BAD_FIELD = " ".join(
    rf"""WHEN NOT regexp_full_match(fields[{index}], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
              OR starts_with(fields[{index}], '0000')
              OR fields[{index}] IS NOT NULL AND TRY_CAST(fields[{index}] AS TIMESTAMP) IS NULL THEN '{name}'"""
    for index, name in enumerate(TIME_COLUMNS, start=4)
)

# Parse and validate every landing line, adding `fields`, `verdict`, `reason` and `bad_field`.
SCRUBBED_LINES = f"""(
    SELECT *, CASE {_BAD_FIELD} END AS bad_field,
           CASE WHEN fields IS NULL THEN 'malformed' WHEN bad_field IS NOT NULL THEN 'bad_timestamp' END AS reason,
           CASE WHEN line_text IS NULL OR line_text = '' OR NOT is_json AND line_no = 1 THEN 'skipped'
                WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS verdict
    FROM (SELECT *, CASE
              WHEN is_json THEN CASE WHEN json_type(record) = 'OBJECT' THEN [{_JSON_FIELDS}] END
              WHEN regexp_full_match(line_text, '{_CSV_FIELD}(,{_CSV_FIELD}){{6}}') THEN [
                  if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), nullif(field, ''))
                  FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)] END AS fields
          FROM (SELECT *, ends_with(source_file_name, '.json') AS is_json,
                       if(json_valid(line_text), line_text, NULL) AS record
                FROM landing_lines)))"""


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse CSV and JSON landing lines into the typed raw table, quarantine invalid ones, and return the raw table."""
    raw_table = sandbox.new_daily_table(spark, schemas.EXTRACTED_LINES)
    quarantine_table = sandbox.new_daily_table(spark, schemas.QUARANTINED_LINES)
    ingest.ingest_lines(
        Snapshot(spark, data_dir).landing_lines, raw_table, quarantine_table
    )
    return raw_table.read()


INGEST_LANDING_FILES_SQL = f"""
SELECT source_file_name, partition_date, line_no,
       fields[1] AS unique_key, fields[2] AS conversion_id, fields[3] AS customer_id,
       TRY_CAST(fields[4] AS TIMESTAMP) AS demand_date_utc, TRY_CAST(fields[5] AS TIMESTAMP) AS shipped_date_utc,
       TRY_CAST(fields[6] AS TIMESTAMP) AS demand_date, TRY_CAST(fields[7] AS TIMESTAMP) AS shipped_date
FROM {SCRUBBED_LINES} WHERE verdict = 'accepted'
"""


def quarantine_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid landing lines with their rejection reason, and return them."""
    quarantine_table = sandbox.new_daily_table(spark, schemas.QUARANTINED_LINES)
    ingest.quarantine_lines(Snapshot(spark, data_dir).landing_lines, quarantine_table)
    return quarantine_table.read()


QUARANTINE_LANDING_LINES_SQL = f"""
SELECT source_file_name, partition_date, line_no, line_text, reason, bad_field
FROM {SCRUBBED_LINES} WHERE verdict = 'rejected'
"""


def ingest_day_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate daily partitions, publish those that pass, and return each outcome: ok, fixable or blocking error."""
    raw_table = sandbox.new_daily_table(spark, schemas.EXTRACTED_LINES)
    return ingest.ingest_clean_days(Snapshot(spark, data_dir).landing_lines, raw_table)


INGEST_DAY_OUTCOMES_SQL = f"""
SELECT partition_date, count(DISTINCT source_file_name) AS n_files,
       count(*) FILTER (verdict = 'accepted') AS n_accepted, count(*) FILTER (verdict = 'rejected') AS n_rejected,
       count(DISTINCT fields[1]) FILTER (verdict = 'accepted' AND n_copies > 1) AS n_repeated_keys,
       CASE WHEN n_rejected > 0 THEN 'error_others' WHEN n_repeated_keys > 0 THEN 'error_conversion_unique_key'
            ELSE 'ok' END AS outcome
FROM (SELECT *, count(*) OVER (PARTITION BY partition_date, verdict, fields[1]) AS n_copies FROM {SCRUBBED_LINES})
GROUP BY partition_date
"""


def ingest_partitions(
    spark: SparkSession,
    data_dir: str,
    start: date = BACKFILL_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Write the raw table to CSV, JSON and Parquet landing directories, and load a date range from each."""
    raw_df = Snapshot(spark, data_dir).raw_conversions
    ingested_dfs = []
    for file_format in ("csv", "json", "parquet"):
        landing_dir = scratch.new_scratch_path(spark, f"landing-{file_format}")
        landing.LandingZone(spark, landing_dir, file_format).append(raw_df)
        df = landing.ingest_partitions(
            spark, landing_dir, day_range(start, end), schemas.CONVERSIONS, file_format
        )
        ingested_dfs.append(df.select(F.lit(file_format).alias("file_format"), "*"))
    return reduce(DataFrame.unionByName, ingested_dfs)


# Physical file names are nondeterministic, so this SQL covers only the other columns.
INGEST_PARTITIONS_WITHOUT_FILES_SQL = f"""
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, *
FROM raw_conversions WHERE partition_date BETWEEN DATE '{BACKFILL_START}' AND DATE '{BACKFILL_END}'
"""
