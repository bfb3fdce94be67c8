"""Filters and aggregations that depend only on the conversion table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import (
    TEST_CONVERSION_IDS,
    conversion_fingerprint,
    has_customer,
    is_real_conversion,
    utc_demand_date,
)
from idmend.operators.joins import lookup
from idmend.sources import scratch


def drop_null_customers(conversions: DataFrame) -> DataFrame:
    """Drop rows with a null customer id. Empty ids are kept."""
    return conversions.filter(has_customer())


def drop_blank_customers(conversions: DataFrame) -> DataFrame:
    """Drop rows with a null or empty customer id; nothing is trimmed."""
    return conversions.filter(F.col("customer_id") != "")


def exclude_conversions(
    conversions: DataFrame, excluded_ids: Collection[str] = TEST_CONVERSION_IDS
) -> DataFrame:
    """Drop rows with one of `ids`, or with no conversion id at all."""
    return conversions.filter(is_real_conversion(excluded_ids))


def filter_eligible(
    conversions: DataFrame, excluded_ids: Collection[str] = TEST_CONVERSION_IDS
) -> DataFrame:
    """Return the rows that are required to have an identity."""
    return exclude_conversions(drop_null_customers(conversions), excluded_ids)


def distinct_conversions(conversions: DataFrame, day: Column) -> DataFrame:
    """Aggregate order lines to one row per file, customer, conversion and `day`, with an `n_rows` count."""
    return conversions.groupBy(
        "source_file_name",
        F.col("customer_id").alias("old_customer_id"),
        "conversion_id",
        day.alias("effective_date"),
    ).agg(F.count("*").alias("n_rows"))


def _filter_countable(conversions: DataFrame) -> DataFrame:
    return drop_blank_customers(conversions).filter(
        F.col("demand_date_utc").isNotNull()
    )


def fingerprints(conversions: DataFrame) -> DataFrame:
    """Return the partition date and `fingerprint` of each row that counts toward the total."""
    return _filter_countable(conversions).select(
        "partition_date", conversion_fingerprint().alias("fingerprint")
    )


def total_conversions(conversions: DataFrame) -> DataFrame:
    """Return the exact number of distinct fingerprints as `total_count`."""
    return fingerprints(conversions).agg(
        F.count_distinct("fingerprint").alias("total_count")
    )


def fingerprint_collisions(conversions: DataFrame) -> DataFrame:
    """Find fingerprints shared by multiple (conversion, customer) id pairs, e.g. ("x1", "2G") and ("x12", "G")."""
    return (
        _filter_countable(conversions)
        .groupBy("conversion_id", "customer_id", utc_demand_date().alias("day"))
        .agg(F.count("*").alias("n_rows"))
        .groupBy(conversion_fingerprint(F.col("day")).alias("fingerprint"))
        .agg(F.count("*").alias("n_pairs"), F.sum("n_rows").alias("n_rows"))
        .filter(F.col("n_pairs") > 1)
    )


def conversion_id_conflicts(
    conversions: DataFrame, excluded_ids: Collection[str] = TEST_CONVERSION_IDS
) -> DataFrame:
    """Find conversion ids with multiple customers or dates, which checks count more than once.

    Three distinct counts shuffle each row four times, so the input is first filtered to the few conflicting ids.
    """
    candidates = exclude_conversions(conversions, ["", *excluded_ids])
    has_conflict = (F.min("customer_id") != F.max("customer_id")) | (
        F.min(utc_demand_date()) != F.max(utc_demand_date())
    )
    conflicts = scratch.stage(
        candidates.groupBy("conversion_id")
        .agg(has_conflict.alias("varies"))
        .filter("varies")
    )
    return (
        lookup(candidates, conflicts, "conversion_id", "left_semi")
        .groupBy("conversion_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.count_distinct(utc_demand_date()).alias("n_dates"),
            F.count_distinct("source_file_name").alias("n_files"),
        )
    )
