"""Identity map repairs, run against a sandbox copy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idmend.operators import repair
from idmend.operators.history import MAX_DISTANCE_DAYS
from idmend.plans import identity
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.sources.snapshot import Snapshot


def repair_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a one-day self-match for every conversion without an identity, and return the new rows."""
    tables = Snapshot(spark, data_dir)
    return identity.repair_map(
        tables.conversions, sandbox.copy_to_table(tables.matches), "conversion"
    )


# The generated keys are random, so this query selects only the other four columns.
REPAIR_MATCHES_WITHOUT_KEYS_SQL = f"""
SELECT customer_id, customer_id AS og_customer_id, sale_date AS effective_start_date, sale_date AS effective_end_date
FROM (SELECT DISTINCT source_file_name, customer_id, conversion_id, sale_date FROM {sql.gaps("sale_date")})
SEMI JOIN {sql.gaps("demand_day")} USING (source_file_name)
"""


def repair_matches_by_customer_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one self-match per uncovered customer and day, validate the identity map, and return the new rows."""
    tables = Snapshot(spark, data_dir)
    return identity.repair_map(
        tables.conversions, sandbox.copy_to_table(tables.matches), "customer_day"
    )


REPAIR_MATCHES_BY_CUSTOMER_DAY_SQL = sql.daily_patches()


def repair_matches_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each gap from a customer ID variant or a nearby span, falling back to a self-match; return the new rows."""
    tables = Snapshot(spark, data_dir)
    return identity.repair_from_history(
        tables.conversions, sandbox.copy_to_table(tables.matches)
    )


REPAIR_MATCHES_FROM_HISTORY_SQL = f"""
WITH history AS (
    FROM {sql.SPANS} WHERE og_customer_id IS NOT NULL
    AND NOT (customer_id = og_customer_id AND effective_start_date IS NOT DISTINCT FROM effective_end_date)
), candidates AS (
    SELECT p.*, h.og_customer_id AS known, first_day,
           greatest(p.effective_start_date - last_day, first_day - p.effective_start_date, 0) AS distance
    FROM ({sql.daily_patches()}) p
    LEFT JOIN history h ON nullif(lower(trim(h.customer_id, ' ')), '') = lower(trim(p.customer_id, ' '))
     AND p.effective_start_date BETWEEN first_day - {MAX_DISTANCE_DAYS} AND last_day + {MAX_DISTANCE_DAYS}
)
SELECT customer_id, coalesce(known, customer_id) AS og_customer_id, unique_customer_key,
       effective_start_date, effective_end_date,
       CASE WHEN known IS NULL THEN 'self' WHEN distance = 0 THEN 'other_spelling' ELSE 'nearby_span' END AS basis
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY unique_customer_key
    ORDER BY distance, first_day > effective_start_date, if(distance = 0, first_day, NULL) DESC, known) = 1
"""


def repair_and_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check coverage, repair and recheck; report whether each failing row was repaired, or why it cannot be."""
    tables = Snapshot(spark, data_dir)
    return identity.repair_and_recheck(
        tables.conversions, sandbox.copy_to_table(tables.matches)
    )


REPAIR_AND_RECHECK_SQL = f"""
WITH repaired AS (SELECT * FROM customer_matches UNION ALL {sql.daily_patches()})
SELECT ingest_seq, customer_id, sale_date, CASE
    WHEN sale_date IS NULL THEN 'undated'
    WHEN NOT {sql.is_covered("sale_date", "repaired")} THEN 'no_file'
    WHEN demand_date_utc IS NULL THEN 'no_demand_utc'
    ELSE 'repaired' END AS outcome
FROM {sql.gaps("demand_day")} c
"""


def repair_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer-days where overlapping matches or a per-conversion repair cause join fan-out."""
    tables = Snapshot(spark, data_dir)
    return repair.repair_fanout(tables.conversions, tables.matches)


REPAIR_FANOUT_SQL = f"""
WITH days AS (
    SELECT customer_id, sale_date, count(*) AS n_rows,
           count(DISTINCT (source_file_name, conversion_id)) FILTER (eligible AND source_file_name IS NOT NULL) AS n
    FROM {sql.sales()} WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL
), counted AS (
    SELECT *, (SELECT count(*) FROM customer_matches m WHERE {sql.covers("sale_date")}) AS n_covering FROM days c
)
SELECT customer_id, sale_date, n_rows, n_covering, if(n_covering > 0, 0, n) AS n_inserted,
       n_rows * (n_covering + n_inserted) AS n_joined
FROM counted WHERE n_covering + n_inserted >= 2
"""
