"""The identity coverage check, and reports on the conversions that fail it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idmend.operators import coverage, gaps
from idmend.plans import data_tests
from idmend.queries import sql_parts as sql
from idmend.sources.snapshot import Snapshot


def coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions with no identity on their UTC demand date. An empty result means the check passes."""
    snapshot = Snapshot(spark, data_dir)
    return data_tests.check_conversion_coverage(
        snapshot.conversions, snapshot.matches
    ).failures


COVERAGE_CHECK_SQL = f"""
SELECT DISTINCT source_file_name, customer_id AS old_customer_id, conversion_id, demand_day AS effective_date
FROM {sql.gaps("demand_day")}
"""


def missing_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversions with no identity on their sale date, numbered in customer and date order."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.missing_report(
        coverage.missing_conversions(snapshot.conversions, snapshot.matches)
    )


MISSING_CONVERSIONS_SQL = f"""
SELECT *, row_number() OVER (
    ORDER BY old_customer_id, effective_date NULLS FIRST, conversion_id, source_file_name NULLS FIRST) AS report_line
FROM (SELECT DISTINCT source_file_name, customer_id AS old_customer_id, conversion_id, sale_date AS effective_date
      FROM {sql.gaps("sale_date")})
"""


def affected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the conversions that fail the coverage check in each affected source file."""
    return coverage.affected_files(coverage_check(spark, data_dir))


AFFECTED_FILES_SQL = f"SELECT source_file_name, count(*) AS n_missing FROM ({COVERAGE_CHECK_SQL}) GROUP BY ALL"


def rows_in_affected_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from files that fail the coverage check, for inspection or a full reload."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.rows_in_affected_files(snapshot.conversions, snapshot.matches)


ROWS_IN_AFFECTED_FILES_SQL = f"""
SELECT ingest_seq, source_file_name, partition_date, conversion_id, customer_id, fails
FROM (SELECT *, eligible AND NOT {sql.is_covered("demand_day")} AS fails FROM {sql.sales()} c)
WHERE source_file_name IS NOT NULL
QUALIFY bool_or(fails) OVER (PARTITION BY source_file_name)
"""


def coverage_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's coverage failure rate and severity level: ok, warn or error."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.coverage_warnings(snapshot.conversions, snapshot.matches)


COVERAGE_WARNINGS_SQL = f"""
SELECT source_file_name, count(*) AS n_total, count(*) FILTER (NOT covered) AS n_missing,
       n_missing / n_total AS missing_rate,
       CASE WHEN n_missing = 0 THEN 'ok' WHEN n_missing * 4 <= n_total THEN 'warn' ELSE 'error' END AS level
FROM (SELECT DISTINCT source_file_name, customer_id, conversion_id, demand_day,
             {sql.is_covered("demand_day")} AS covered
      FROM {sql.sales()} c WHERE eligible)
GROUP BY source_file_name
"""


def utc_only_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per sender, the rows and customers affected if the sale date used only UTC timestamps."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.utc_only_impact(snapshot.conversions, snapshot.matches)


UTC_ONLY_IMPACT_SQL = f"""
SELECT sender, count(*) AS n_rows, count(*) FILTER (covered) AS n_covered, count(*) FILTER (losing) AS n_losing_date,
       count(*) FILTER (covered AND losing) AS n_losing_cover,
       count(DISTINCT customer_id) FILTER (covered AND losing) AS n_customers_hit
FROM (SELECT *, {sql.is_covered("sale_date")} AS covered,
             sale_date IS NOT NULL AND demand_date_utc IS NULL AND shipped_date_utc IS NULL AS losing
      FROM {sql.sales()} c WHERE eligible)
GROUP BY sender
"""


def gap_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each uncovered conversion row by the reason it has no identity."""
    snapshot = Snapshot(spark, data_dir)
    return gaps.gap_reasons(snapshot.conversions, snapshot.matches)


GAP_REASONS_SQL = f"""
WITH spans AS {sql.SPANS}
SELECT ingest_seq, customer_id, sale_date, CASE
    WHEN sale_date IS NULL THEN 'undated'
    WHEN NOT EXISTS (FROM customer_matches m WHERE m.customer_id = c.customer_id) THEN 'unknown_customer'
    WHEN NOT EXISTS (FROM spans s WHERE s.customer_id = c.customer_id) THEN 'unusable_rows'
    WHEN NOT EXISTS (FROM spans s WHERE s.customer_id = c.customer_id AND first_day < sale_date) THEN 'before_first'
    WHEN NOT EXISTS (FROM spans s WHERE s.customer_id = c.customer_id AND last_day > sale_date) THEN 'after_last'
    ELSE 'between_spans' END AS reason
FROM {sql.gaps("sale_date")} c
"""


def nearest_identity_for_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the identity nearest in time for each uncovered customer and day, as an alternative to a self-match."""
    snapshot = Snapshot(spark, data_dir)
    return gaps.nearest_identity_for_gaps(snapshot.conversions, snapshot.matches)


NEAREST_IDENTITY_FOR_GAPS_SQL = f"""
SELECT c.customer_id, sale_date, og_customer_id, greatest(sale_date - last_day, first_day - sale_date) AS distance_days,
       CASE WHEN last_day < sale_date THEN 'before' WHEN first_day > sale_date THEN 'after' END AS side
FROM (SELECT DISTINCT customer_id, sale_date FROM {sql.gaps("sale_date")} WHERE sale_date IS NOT NULL) c
LEFT JOIN {sql.SPANS} s ON s.customer_id = c.customer_id AND og_customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY c.customer_id, sale_date ORDER BY distance_days, side DESC, og_customer_id) = 1
"""


def customer_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids that differ from a mapped id only by case or padding. A repair would treat them as new customers."""
    snapshot = Snapshot(spark, data_dir)
    return gaps.customer_id_variants(snapshot.conversions, snapshot.matches)


CUSTOMER_ID_VARIANTS_SQL = """
SELECT c.customer_id, m.customer_id AS map_customer_id, count(*) AS n_rows
FROM (FROM conversions ANTI JOIN customer_matches USING (customer_id)) c
JOIN (SELECT DISTINCT customer_id FROM customer_matches) m
  ON lower(trim(c.customer_id, ' ')) = lower(trim(m.customer_id, ' '))
WHERE trim(c.customer_id, ' ') <> ''
GROUP BY ALL
"""


def sample_gaps_for_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 20 uncovered rows per sender for manual review before a repair."""
    snapshot = Snapshot(spark, data_dir)
    return gaps.sample_gaps(snapshot.conversions, snapshot.matches)


SAMPLE_GAPS_FOR_REVIEW_SQL = f"""
SELECT ingest_seq, sender, customer_id, conversion_id, sale_date, count(*) OVER (PARTITION BY sender) AS n_gaps
FROM {sql.gaps("sale_date")}
QUALIFY row_number() OVER (PARTITION BY sender ORDER BY md5(CAST(ingest_seq AS TEXT)), ingest_seq) <= 20
"""
