"""Detection, diagnosis and removal of duplicate keys in the raw table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.operators import dedup
from idmend.plans import data_tests, publish
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.period import DAY_WITH_DUPLICATES
from idmend.sources.snapshot import Snapshot


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate keys in the raw table. An empty result means the check passes."""
    return data_tests.check_unique_keys(
        Snapshot(spark, data_dir).raw_conversions
    ).failures


DUPLICATE_KEYS_SQL = """
SELECT unique_key, count(*) AS n_rows FROM raw_conversions WHERE unique_key IS NOT NULL GROUP BY ALL HAVING n_rows > 1
"""


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping the earliest loaded row for each key."""
    return dedup.deduplicate(Snapshot(spark, data_dir).raw_conversions)


DEDUPLICATE_SQL = f"SELECT * FROM raw_conversions QUALIFY {sql.IS_FIRST_LOAD}"


def fix_duplicate_keys(
    spark: SparkSession, data_dir: str, day: date = DAY_WITH_DUPLICATES
) -> DataFrame:
    """Delete duplicates from one daily partition of the raw table, and return the full table."""
    raw_table = sandbox.copy_to_daily_table(Snapshot(spark, data_dir).raw_conversions)
    publish.fix_duplicate_keys(raw_table, day)
    return raw_table.read()


FIX_DUPLICATE_KEYS_SQL = f"""
SELECT * FROM raw_conversions r
WHERE partition_date <> DATE '{DAY_WITH_DUPLICATES}' OR NOT EXISTS (
    FROM raw_conversions o
    WHERE o.unique_key = r.unique_key AND (o.partition_date <> r.partition_date OR o.ingest_seq < r.ingest_seq))
"""


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dropped duplicates that conflict with the retained row, and the columns that differ."""
    return dedup.duplicate_conflicts(Snapshot(spark, data_dir).raw_conversions)


_CHANGED = ", ".join(
    f"if(r.{name} IS DISTINCT FROM k.{name}, '{name}', NULL)"
    for name in dedup.CONTENT_COLUMNS
)

DUPLICATE_CONFLICTS_SQL = f"""
SELECT r.ingest_seq, unique_key, k.ingest_seq AS kept_ingest_seq, r.partition_date = k.partition_date AS same_day,
       concat_ws(',', {_CHANGED}) AS changed_columns
FROM raw_conversions r JOIN ({DEDUPLICATE_SQL}) k USING (unique_key)
WHERE changed_columns <> ''
"""


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files redelivered in full under a different name or date, paired with their originals."""
    return dedup.redelivered_files(Snapshot(spark, data_dir).raw_conversions)


REDELIVERED_FILES_SQL = """
SELECT partition_date, source_file_name, first_value(partition_date) OVER alike AS original_date,
       first_value(source_file_name) OVER alike AS original_file_name, len(file_keys) AS n_keys
FROM (SELECT partition_date, source_file_name, list_sort(list(DISTINCT unique_key)) AS file_keys
      FROM raw_conversions WHERE source_file_name IS NOT NULL AND unique_key IS NOT NULL GROUP BY 1, 2)
WINDOW alike AS (PARTITION BY file_keys ORDER BY partition_date, source_file_name)
QUALIFY row_number() OVER alike > 1
"""
