"""Conversion counts, and the id collisions that distort them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idmend.functions.conversions import fallback_date
from idmend.operators import conversions
from idmend.queries import sql_parts as sql
from idmend.sources.snapshot import Snapshot


def distinct_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order lines into the distinct dated conversions used by identity checks."""
    eligible_df = conversions.filter_eligible(Snapshot(spark, data_dir).conversions)
    return conversions.distinct_conversions(eligible_df, fallback_date())


DISTINCT_CONVERSIONS_SQL = f"""
SELECT source_file_name, customer_id AS old_customer_id, conversion_id, sale_date AS effective_date, count(*) AS n_rows
FROM {sql.sales()} WHERE eligible GROUP BY ALL
"""


def total_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct conversion fingerprints."""
    return conversions.total_conversions(Snapshot(spark, data_dir).conversions)


TOTAL_CONVERSIONS_SQL = f"""
SELECT count(DISTINCT {sql.FINGERPRINT}) AS total_count FROM conversions WHERE customer_id <> ''
"""


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints shared by different conversions, which cause the total to undercount."""
    return conversions.fingerprint_collisions(Snapshot(spark, data_dir).conversions)


FINGERPRINT_COLLISIONS_SQL = f"""
SELECT {sql.FINGERPRINT} AS fingerprint, count(DISTINCT (conversion_id, customer_id)) AS n_pairs, count(*) AS n_rows
FROM conversions WHERE customer_id <> '' AND demand_date_utc IS NOT NULL
GROUP BY fingerprint HAVING n_pairs > 1
"""


def conversion_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conversion ids associated with multiple customers or dates."""
    return conversions.conversion_id_conflicts(Snapshot(spark, data_dir).conversions)


CONVERSION_ID_CONFLICTS_SQL = f"""
SELECT conversion_id, count(*) AS n_rows, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT demand_day) AS n_dates, count(DISTINCT source_file_name) AS n_files
FROM {sql.sales()} WHERE conversion_id NOT IN ('', 'test12_order3')
GROUP BY conversion_id HAVING n_customers > 1 OR n_dates > 1
"""
