"""Sketch-based estimates. The `EXACT_*_SQL` queries compute the exact values that they approximate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idmend.operators import buyers, key_filter, sketches
from idmend.plans import summaries
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.sources import schemas
from idmend.sources.snapshot import Snapshot


def approx_total_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per partition date, and use the sketches to estimate daily and total distinct conversions."""
    sketch_table = sandbox.new_daily_table(spark, schemas.DAILY_SKETCHES)
    summaries.update_daily_sketches(Snapshot(spark, data_dir).conversions, sketch_table)
    return sketches.estimate_conversions(sketch_table.read())


EXACT_DAILY_CONVERSIONS_SQL = f"""
SELECT partition_date, count(DISTINCT {sql.FINGERPRINT}) AS n_conversions
FROM conversions WHERE customer_id <> '' AND demand_date_utc IS NOT NULL GROUP BY ROLLUP (partition_date)
"""


def approx_rolling_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct resolved buyers over a rolling 30-day window ending on each sale date."""
    snapshot = Snapshot(spark, data_dir)
    return sketches.rolling_identities(
        buyers.customer_purchase_days(snapshot.conversions, snapshot.matches)
    )


EXACT_ROLLING_IDENTITIES_SQL = f"""
WITH bought AS (
    SELECT DISTINCT sale_date, coalesce(og_customer_id, customer_id) AS identity_id
    FROM {sql.resolved()} WHERE eligible AND sale_date IS NOT NULL
)
SELECT d.sale_date, count(DISTINCT identity_id) AS n_identities
FROM (SELECT DISTINCT sale_date FROM bought) d JOIN bought b ON b.sale_date BETWEEN d.sale_date - 29 AND d.sale_date
GROUP BY d.sale_date
"""


def approx_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate demand-to-shipping lag quantiles per sender: the error from using ship time as the sale time."""
    return sketches.shipping_lag_quantiles(Snapshot(spark, data_dir).conversions)


EXACT_SHIPPING_LAGS_SQL = f"""
SELECT sender, list_sort(list((epoch_us(shipped_date_utc) - epoch_us(demand_date_utc)) // 1000000)) AS lags
FROM {sql.sales()} WHERE shipped_date_utc IS NOT NULL AND demand_date_utc IS NOT NULL GROUP BY sender
"""


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: shared or placeholder customer ids that account for at least 0.5% of rows."""
    return sketches.hot_customers(Snapshot(spark, data_dir).conversions)


EXACT_CUSTOMER_ROWS_SQL = """
SELECT customer_id, count(*) AS n_rows FROM conversions WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def approx_seen_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of the published keys, and flag the raw rows that need the exact duplicate check."""
    snapshot = Snapshot(spark, data_dir)
    bloom_filter_table = sandbox.new_table(spark, schemas.KEY_BLOOM_FILTER)
    summaries.store_key_filter(snapshot.conversions, bloom_filter_table)
    return key_filter.flag_maybe_published(
        snapshot.raw_conversions, bloom_filter_table.read()
    )


EXACT_SEEN_KEYS_SQL = """
SELECT ingest_seq, EXISTS (FROM conversions c WHERE c.unique_key = r.unique_key) AS published
FROM raw_conversions r WHERE unique_key IS NOT NULL
"""
