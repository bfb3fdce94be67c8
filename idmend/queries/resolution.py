"""Point-in-time identity resolution for conversions, as of the sale date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.operators import buyers, decisions, resolve
from idmend.plans import identity
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.identity_map import APPLY_MATCH_UPDATES_SQL
from idmend.sources import schemas, scratch
from idmend.sources.snapshot import Snapshot

_PURCHASES = f"""(
    SELECT *, coalesce(og_customer_id, customer_id) AS identity_id
    FROM {sql.resolved()} WHERE eligible AND sale_date IS NOT NULL)"""


def resolve_identities(
    spark: SparkSession, data_dir: str, refresh_date: date = identity.FULL_REFRESH
) -> DataFrame:
    """Resolve each conversion to a single identity, write the rows partitioned by load day, and return them."""
    tables = Snapshot(spark, data_dir)
    resolved_table = sandbox.new_daily_table(spark, schemas.RESOLVED_CONVERSIONS)
    identity.refresh_resolved(
        tables.conversions, tables.matches, resolved_table, refresh_date
    )
    return resolved_table.read()


RESOLVE_IDENTITIES_SQL = f"""
SELECT ingest_seq, partition_date, conversion_id, customer_id, sale_date AS effective_date,
       og_customer_id, unique_customer_key
FROM {sql.resolved()} WHERE partition_date >= DATE '{identity.FULL_REFRESH}'
"""


def refresh_changed_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all conversions, then refresh only those affected by pending match updates; return the stored rows."""
    tables = Snapshot(spark, data_dir)
    resolved_table = sandbox.new_daily_table(spark, schemas.RESOLVED_CONVERSIONS)
    identity.refresh_resolved(tables.conversions, tables.matches, resolved_table)
    updated_matches = decisions.apply_updates(
        tables.matches, tables.match_updates
    ).drop("action")
    identity.refresh_changed(
        resolved_table, tables.matches, scratch.stage(updated_matches)
    )
    return resolved_table.read()


REFRESH_CHANGED_IDENTITIES_SQL = f"""
WITH new_map AS ({APPLY_MATCH_UPDATES_SQL})
SELECT ingest_seq, partition_date, conversion_id, customer_id, sale_date AS effective_date,
       og_customer_id, unique_customer_key
FROM {sql.resolved(matches="new_map")} WHERE partition_date >= DATE '{identity.FULL_REFRESH}'
"""


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each conversion to every identity map row that is valid on its sale date."""
    tables = Snapshot(spark, data_dir)
    sales = tables.conversions.select(
        "ingest_seq",
        "conversion_id",
        "customer_id",
        fallback_date().alias("effective_date"),
    )
    return resolve.point_in_time_join(sales, tables.matches, F.col("effective_date"))


POINT_IN_TIME_JOIN_SQL = f"""
SELECT ingest_seq, conversion_id, c.customer_id, sale_date AS effective_date, m.* EXCLUDE (customer_id)
FROM {sql.sales()} c LEFT JOIN customer_matches m ON {sql.covers("sale_date")}
"""


def restated_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published rows whose identity the pending match updates would change."""
    tables = Snapshot(spark, data_dir)
    return decisions.restated_conversions(
        tables.conversions, tables.matches, tables.match_updates
    )


RESTATED_CONVERSIONS_SQL = f"""
SELECT * FROM (
    SELECT ingest_seq, partition_date, c.customer_id, c.og_customer_id AS old_identity,
           u.og_customer_id AS new_identity, update_id
    FROM {sql.resolved()} c JOIN match_updates u ON u.customer_id = c.customer_id AND u.effective_date <= sale_date
    QUALIFY row_number() OVER (PARTITION BY ingest_seq ORDER BY u.effective_date DESC, update_id DESC) = 1)
WHERE old_identity IS DISTINCT FROM new_identity
"""


def identity_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases by resolved identity."""
    tables = Snapshot(spark, data_dir)
    return buyers.identity_purchase_summary(tables.conversions, tables.matches)


IDENTITY_PURCHASE_SUMMARY_SQL = f"""
SELECT identity_id, count(*) AS n_rows, count(DISTINCT conversion_id) AS n_conversions,
       count(DISTINCT customer_id) AS n_customer_ids, min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM {_PURCHASES} GROUP BY identity_id
"""


def new_and_returning_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and returning buyers per day, along with new buyers by unresolved customer ID for comparison."""
    tables = Snapshot(spark, data_dir)
    return buyers.new_and_returning_identities(tables.conversions, tables.matches)


NEW_AND_RETURNING_IDENTITIES_SQL = f"""
SELECT sale_date, count(DISTINCT identity_id) FILTER (sale_date = identity_since) AS n_new,
       count(DISTINCT identity_id) FILTER (sale_date > identity_since) AS n_returning,
       count(DISTINCT customer_id) FILTER (sale_date = customer_since) AS n_new_raw
FROM (SELECT *, min(sale_date) OVER (PARTITION BY identity_id) AS identity_since,
             min(sale_date) OVER (PARTITION BY customer_id) AS customer_since
      FROM {_PURCHASES})
GROUP BY sale_date
"""
