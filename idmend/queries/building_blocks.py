"""The individual rules used by the jobs, each applied to a full table so that its output can be inspected."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.functions import conversions as rules
from idmend.functions import keys, spans
from idmend.operators import conversions, coverage, load_days, repair, resolve
from idmend.operators.joins import HotKeys
from idmend.plans import identity
from idmend.queries import sandbox
from idmend.queries import sql_parts as sql
from idmend.queries.period import BACKFILL_END
from idmend.sources.snapshot import Snapshot


def scan_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversion table with its declared schema."""
    return Snapshot(spark, data_dir).conversions


SCAN_CONVERSIONS_SQL = f"SELECT {sql.CONVERSION_COLUMNS} FROM conversions"


def scan_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the identity map with its declared schema."""
    return Snapshot(spark, data_dir).matches


SCAN_MATCHES_SQL = "SELECT * FROM customer_matches"


def fallback_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each conversion row's sale date from the first non-null of its four timestamps."""
    return Snapshot(spark, data_dir).conversions.select(
        "ingest_seq", rules.fallback_date().alias("effective_date")
    )


FALLBACK_DATE_SQL = f"SELECT ingest_seq, sale_date AS effective_date FROM {sql.sales()}"


def strict_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion row's UTC demand date, which the coverage check uses."""
    return Snapshot(spark, data_dir).conversions.select(
        "ingest_seq", rules.utc_demand_date().alias("effective_date")
    )


STRICT_DATE_SQL = f"SELECT ingest_seq, demand_day AS effective_date FROM {sql.sales()}"


def conversion_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversion row's fingerprint, used to count distinct conversions."""
    fingerprint = rules.conversion_fingerprint().alias("fingerprint")
    return Snapshot(spark, data_dir).conversions.select("ingest_seq", fingerprint)


CONVERSION_FINGERPRINT_SQL = (
    f"SELECT ingest_seq, {sql.FINGERPRINT} AS fingerprint FROM conversions"
)


def surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deterministic surrogate key of a self-match for each conversion row's customer and sale date."""
    key = keys.surrogate_key("customer_id", rules.fallback_date()).alias(
        "unique_customer_key"
    )
    return Snapshot(spark, data_dir).conversions.select("ingest_seq", key)


SURROGATE_KEY_SQL = f"""
SELECT ingest_seq, {sql.deterministic_key("customer_id", "sale_date")} AS unique_customer_key FROM {sql.sales()}
"""


def with_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rows with a non-null customer id, including empty strings."""
    return conversions.drop_null_customers(Snapshot(spark, data_dir).conversions)


WITH_CUSTOMER_SQL = "SELECT * FROM conversions WHERE customer_id IS NOT NULL"


def with_nonblank_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conversion rows whose customer id is neither null nor empty."""
    return conversions.drop_blank_customers(Snapshot(spark, data_dir).conversions)


WITH_NONBLANK_CUSTOMER_SQL = "SELECT * FROM conversions WHERE length(customer_id) > 0"


def exclude_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out test orders and rows with a null conversion id."""
    return conversions.exclude_conversions(Snapshot(spark, data_dir).conversions)


EXCLUDE_CONVERSIONS_SQL = (
    "SELECT * FROM conversions WHERE conversion_id <> 'test12_order3'"
)


def valid_on(spark: SparkSession, data_dir: str, day: date = BACKFILL_END) -> DataFrame:
    """Return the identity map rows that are valid on `day`."""
    return Snapshot(spark, data_dir).matches.filter(spans.is_valid_on(F.lit(day)))


VALID_ON_SQL = f"""SELECT * FROM customer_matches m WHERE {sql.valid_on(f"DATE '{BACKFILL_END}'")}"""


def uncovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all conversion rows, eligible or not, with no identity map row valid on their sale date."""
    snapshot = Snapshot(spark, data_dir)
    return resolve.uncovered(
        snapshot.conversions, snapshot.matches, rules.fallback_date()
    )


UNCOVERED_SQL = f"""SELECT {sql.CONVERSION_COLUMNS} FROM {sql.sales()} c WHERE NOT {sql.is_covered("sale_date")}"""


def in_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repair input: missing conversions whose source file fails the coverage check."""
    snapshot = Snapshot(spark, data_dir)
    missing_df = coverage.missing_conversions(snapshot.conversions, snapshot.matches)
    failing_df = coverage.failing_rows(snapshot.conversions, snapshot.matches)
    return coverage.filter_by_source_files(
        missing_df,
        failing_df,
        hot=HotKeys.measure(snapshot.conversions, "source_file_name"),
    )


IN_FILES_SQL = f"""
SELECT DISTINCT source_file_name, customer_id AS old_customer_id, conversion_id, sale_date AS effective_date
FROM {sql.gaps("sale_date")} SEMI JOIN {sql.gaps("demand_day")} USING (source_file_name)
"""


def order_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversions that fail the coverage check, sorted by customer and date."""
    snapshot = Snapshot(spark, data_dir)
    return coverage.order_missing(
        coverage.coverage_check(snapshot.conversions, snapshot.matches)
    )


ORDER_MISSING_SQL = f"""
SELECT DISTINCT source_file_name, customer_id AS old_customer_id, conversion_id, demand_day AS effective_date
FROM {sql.gaps("demand_day")}
ORDER BY old_customer_id, effective_date NULLS FIRST, conversion_id, source_file_name NULLS FIRST
"""


def self_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the single-day self-match row for each missing conversion without writing it."""
    snapshot = Snapshot(spark, data_dir)
    missing_df = coverage.missing_conversions(snapshot.conversions, snapshot.matches)
    return repair.self_matches(missing_df, keys.surrogate_key(*missing_df.columns))


SELF_MATCHES_SQL = f"""
SELECT DISTINCT customer_id, customer_id AS og_customer_id,
       {sql.deterministic_key("source_file_name", "customer_id", "conversion_id", "sale_date")} AS unique_customer_key,
       sale_date AS effective_start_date, sale_date AS effective_end_date
FROM {sql.gaps("sale_date")}
"""


def append_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a self-match for each uncovered customer and day, and return the full identity map."""
    snapshot = Snapshot(spark, data_dir)
    matches_table = sandbox.copy_to_table(snapshot.matches)
    identity.append_matches(
        repair.repair_matches(
            snapshot.conversions, matches_table.read(), "customer_day"
        ),
        matches_table,
    )
    return matches_table.read()


APPEND_MATCHES_SQL = f"SELECT * FROM customer_matches UNION ALL {sql.daily_patches()}"


def next_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition date after the latest completed one, with its count of pending raw rows."""
    snapshot = Snapshot(spark, data_dir)
    next_partition_df = load_days.next_partition(snapshot.finished_days)
    pending_df = snapshot.raw_conversions.join(
        F.broadcast(next_partition_df), "partition_date", "left_semi"
    )
    pending_count_df = pending_df.groupBy("partition_date").agg(
        F.count("*").alias("n_waiting")
    )
    return next_partition_df.join(pending_count_df, "partition_date", "left").fillna(0)


NEXT_PARTITION_SQL = """
SELECT partition_date, (SELECT count(*) FROM raw_conversions r WHERE r.partition_date = n.partition_date) AS n_waiting
FROM (SELECT max(partition_date) + 1 AS partition_date FROM finished_days) n
"""
