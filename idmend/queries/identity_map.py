"""Validation, reporting and maintenance for the identity map."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.operators import map_audit
from idmend.plans import map_jobs
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.period import BACKFILL_END, DAY_BEFORE_BACKFILL
from idmend.sources import schemas
from idmend.sources.snapshot import Snapshot

# Split each customer's timeline at every interval boundary, and join each segment to the rows that cover it.
_PIECES = f"""(
    SELECT p.customer_id, p.first_day, p.last_day, m.og_customer_id, m.unique_customer_key, m.effective_start_date
    FROM (SELECT customer_id, cut AS first_day, lead(cut) OVER (PARTITION BY customer_id ORDER BY cut) - 1 AS last_day
          FROM (SELECT DISTINCT customer_id, unnest([first_day, last_day + 1]) AS cut FROM {sql.SPANS})) p
    JOIN {sql.SPANS} m ON m.customer_id = p.customer_id AND p.first_day BETWEEN m.first_day AND m.last_day)"""


def _with_run_number(table: str, keys: str) -> str:
    """Build gaps-and-islands SQL: overlapping or adjacent intervals with the same `keys` share a `run` number."""
    return f"""(
    SELECT *, count(*) FILTER (reached IS NULL OR first_day > reached + 1)
              OVER (PARTITION BY {keys} ORDER BY first_day) AS run
    FROM (SELECT *, max(last_day) OVER (
              PARTITION BY {keys} ORDER BY first_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
          FROM {table}))"""


def validate_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine map rows that violate a rule that lookups rely on, and return them with the violated rule."""
    quarantine_table = sandbox.new_table(spark, schemas.QUARANTINED_MATCHES)
    return map_jobs.validate(
        Snapshot(spark, data_dir).matches, quarantine_table
    ).failures


VALIDATE_IDENTITY_MAP_SQL = """
SELECT *, 'no_customer' AS rule FROM customer_matches WHERE customer_id IS NULL OR customer_id = ''
UNION ALL SELECT *, 'no_identity' FROM customer_matches WHERE og_customer_id IS NULL OR og_customer_id = ''
UNION ALL SELECT m.*, 'unknown_identity' FROM customer_matches m
          ANTI JOIN customer_matches known ON known.customer_id = m.og_customer_id WHERE m.og_customer_id <> ''
UNION ALL SELECT *, 'no_start' FROM customer_matches WHERE effective_start_date IS NULL
UNION ALL SELECT *, 'reversed' FROM customer_matches WHERE effective_end_date < effective_start_date
UNION ALL SELECT *, 'no_key' FROM customer_matches WHERE unique_customer_key IS NULL
UNION ALL SELECT *, 'repeated_key' FROM customer_matches
          QUALIFY count(unique_customer_key) OVER (PARTITION BY unique_customer_key) > 1
"""


def map_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a customer's map rows overlap, and flag conflicting identities."""
    return map_audit.map_overlaps(Snapshot(spark, data_dir).matches)


MAP_OVERLAPS_SQL = f"""
WITH crowded AS (
    SELECT customer_id, first_day, last_day, count(*) AS n_rows, count(DISTINCT og_customer_id) AS n_identities
    FROM {_PIECES} GROUP BY ALL HAVING n_rows > 1
)
SELECT customer_id, min(first_day) AS first_day, nullif(max(last_day), {sql.OPEN_END}) AS last_day,
       max(n_rows) AS max_rows, max(n_identities) > 1 AS conflicting
FROM {_with_run_number("crowded", "customer_id")} GROUP BY customer_id, run
"""


def map_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each customer's identity history, and count the conversion rows in each gap."""
    snapshot = Snapshot(spark, data_dir)
    return map_audit.map_gaps(snapshot.matches, snapshot.conversions)


MAP_GAPS_SQL = f"""
SELECT customer_id, reached + 1 AS gap_start, first_day - 1 AS gap_end, first_day - reached - 1 AS n_days,
       (SELECT count(*) FROM {sql.sales()} c
        WHERE c.customer_id = s.customer_id AND sale_date > reached AND sale_date < first_day) AS n_rows
FROM {_with_run_number(sql.SPANS, "customer_id")} s WHERE first_day > reached + 1
"""


def identity_snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    before: date = DAY_BEFORE_BACKFILL,
    after: date = BACKFILL_END,
) -> DataFrame:
    """Compare each customer's identity on two dates, and classify it as added, dropped, moved or same."""
    return map_audit.snapshot_diff(Snapshot(spark, data_dir).matches, before, after)


IDENTITY_SNAPSHOT_DIFF_SQL = f"""
SELECT customer_id, b.og_customer_id AS identity_before, a.og_customer_id AS identity_after,
       CASE WHEN b.customer_id IS NULL THEN 'added' WHEN a.customer_id IS NULL THEN 'dropped'
            WHEN identity_before IS DISTINCT FROM identity_after THEN 'moved' ELSE 'same' END AS change
FROM {sql.winners_on(DAY_BEFORE_BACKFILL)} b FULL JOIN {sql.winners_on(BACKFILL_END)} a USING (customer_id)
"""


def compact_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping or adjacent intervals per customer and identity, write the map, and return the intervals."""
    compacted_df = map_jobs.compact(
        Snapshot(spark, data_dir).matches, sandbox.new_table(spark, schemas.MATCHES)
    )
    return compacted_df.drop("unique_customer_key")


COMPACT_IDENTITY_MAP_SQL = f"""
SELECT customer_id, og_customer_id, min(first_day) AS effective_start_date,
       nullif(max(last_day), {sql.OPEN_END}) AS effective_end_date, count(*) AS n_merged
FROM {_with_run_number(sql.SPANS, "customer_id, og_customer_id")} GROUP BY customer_id, og_customer_id, run
"""


def flatten_identity_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map as a timeline with one identity per customer and day, and return it."""
    return map_jobs.flatten(
        Snapshot(spark, data_dir).matches, sandbox.new_table(spark, schemas.TIMELINE)
    )


FLATTEN_IDENTITY_MAP_SQL = f"""
WITH winners AS (
    FROM {_PIECES} m QUALIFY row_number() OVER (PARTITION BY customer_id, first_day ORDER BY {sql.MATCH_PRIORITY_ORDER}) = 1
)
SELECT customer_id, og_customer_id, min(first_day) AS effective_start_date,
       nullif(max(last_day), {sql.OPEN_END}) AS effective_end_date
FROM {_with_run_number("winners", "customer_id, og_customer_id")} GROUP BY customer_id, og_customer_id, run
"""


def prune_self_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the map without undated, superseded or duplicate repair rows, and return a summary of the removals."""
    return map_jobs.prune_self_matches(
        Snapshot(spark, data_dir).matches, sandbox.new_table(spark, schemas.MATCHES)
    )


PRUNE_SELF_MATCHES_SQL = f"""
WITH marked AS (
    SELECT *, coalesce(customer_id = og_customer_id, false)
              AND effective_start_date IS NOT DISTINCT FROM effective_end_date AS is_patch
    FROM customer_matches
),
real_rows AS (FROM marked WHERE NOT is_patch AND og_customer_id IS NOT NULL),
judged AS (
    SELECT customer_id, patch_date,
           CASE WHEN patch_date IS NULL THEN 'undated'
                WHEN {sql.is_covered("patch_date", "real_rows")} THEN 'superseded'
                WHEN n_patches > 1 THEN 'repeated' END AS reason, n_patches
    FROM (SELECT customer_id, effective_start_date AS patch_date, count(*) AS n_patches
          FROM marked WHERE is_patch GROUP BY ALL) c
)
SELECT *, n_patches - if(reason = 'repeated', 1, 0) AS n_removed FROM judged WHERE reason IS NOT NULL
"""


def apply_match_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending updates into the identity map (SCD Type 2), and return its rows as kept, closed or inserted."""
    snapshot = Snapshot(spark, data_dir)
    ignored_table = sandbox.new_table(spark, schemas.MATCH_UPDATES)
    return map_jobs.apply_match_updates(
        snapshot.match_updates, sandbox.copy_to_table(snapshot.matches), ignored_table
    )


APPLY_MATCH_UPDATES_SQL = f"""
WITH counting AS (
    FROM match_updates WHERE customer_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, effective_date ORDER BY update_id DESC) = 1
), old_rows AS (
    SELECT *, effective_start_date < cut AND coalesce(effective_end_date >= cut, true) AS closes
    FROM (SELECT *, (SELECT min(effective_date) FROM counting u WHERE u.customer_id = m.customer_id) AS cut
          FROM customer_matches m)
)
SELECT customer_id, og_customer_id, unique_customer_key, effective_start_date,
       if(closes, cut - 1, effective_end_date) AS effective_end_date, if(closes, 'closed', 'kept') AS action
FROM old_rows WHERE (effective_start_date >= cut) IS NOT TRUE
UNION ALL
SELECT customer_id, og_customer_id, {sql.deterministic_key("update_id", "customer_id", "effective_date")}, effective_date,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) - 1, 'inserted'
FROM counting QUALIFY og_customer_id IS NOT NULL
"""
