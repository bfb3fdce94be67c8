"""Repair rows that fill identity gaps: single-day matches from a customer to itself."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import (
    TEST_CONVERSION_IDS,
    fallback_date,
    is_real_conversion,
)
from idmend.functions.keys import surrogate_key
from idmend.operators.conversions import drop_null_customers
from idmend.operators.coverage import gap_rows, missing_conversions
from idmend.operators.joins import NO_HOT_KEYS, HotKeys, lookup
from idmend.operators.resolve import with_coverage, with_covering_count

Grain = Literal["conversion", "customer_day"]


def has_file() -> Column:
    """Check that the row has a source file, which for a gap row implies that the file failed the coverage test.

    Only failed files are repaired. A gap with a UTC demand time fails the test on that same date,
    and a row without one always fails it, so a second scan to find the failed files is unnecessary.
    """
    return F.col("source_file_name").isNotNull()


def is_repairable() -> Column:
    """Check whether a self-match can cover the row."""
    return has_file() & fallback_date().isNotNull()


def self_matches(
    missing: DataFrame, key: Column | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Build a map row from each `old_customer_id` to itself, valid only on its `effective_date`.

    Keys are random unless `key` is given. The columns in `keep` are passed through.
    """
    return missing.select(
        F.col("old_customer_id").alias("customer_id"),
        F.col("old_customer_id").alias("og_customer_id"),
        (surrogate_key() if key is None else key).alias("unique_customer_key"),
        F.col("effective_date").alias("effective_start_date"),
        F.col("effective_date").alias("effective_end_date"),
        *keep,
    )


def customer_day_matches(missing_days: DataFrame) -> DataFrame:
    """Build `self_matches` with a deterministic key derived from the customer and date."""
    return self_matches(
        missing_days, surrogate_key("old_customer_id", "effective_date")
    )


def missing_customer_days(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return the distinct `old_customer_id` and `effective_date` pairs that have a repairable gap."""
    gaps = gap_rows(conversions, matches, excluded_ids).filter(is_repairable())
    return (
        gaps.select("customer_id", "sale_date")
        .toDF("old_customer_id", "effective_date")
        .distinct()
    )


def gap_summary(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Summarize the gaps that a "customer_day" repair can and cannot fill, using a single lookup.

    Each `repairable` row is one of the `missing_customer_days`, attributed to the first load day it
    appears in, with `n_gaps` set to 1. The remaining rows count the unrepairable gaps per load day.
    """
    repairable = F.col("repairable")
    return (
        gap_rows(
            conversions.withColumn("repairable", is_repairable()),
            matches,
            excluded_ids,
            hot=hot,
        )
        .groupBy(
            repairable,
            F.when(repairable, F.col("customer_id")).alias("old_customer_id"),
            F.when(repairable, F.col("sale_date")).alias("effective_date"),
            F.when(~repairable, F.col("partition_date")).alias("own_day"),
        )
        .agg(
            F.min("partition_date").alias("partition_date"),
            F.count("*").alias("n_rows"),
        )
        .withColumn("n_gaps", F.when(repairable, 1).otherwise(F.col("n_rows")))
        .drop("own_day", "n_rows")
    )


def repair_matches(
    conversions: DataFrame,
    matches: DataFrame,
    grain: Grain = "conversion",
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """The rows to add to the map so that conversions have an identity on their sale date.

    At "conversion" grain every missing conversion gets its own row, so a customer's rows for one
    day overlap, and an undated conversion gets a row that covers nothing on every run.
    "customer_day" grain adds one row per customer and day and is safe to repeat.
    """
    if grain == "conversion":
        return self_matches(
            missing_conversions(conversions, matches, excluded_ids).filter(has_file())
        )
    if grain == "customer_day":
        return customer_day_matches(
            missing_customer_days(conversions, matches, excluded_ids)
        )
    raise ValueError(f"Unknown grain: {grain!r}")


def daily_repairs(
    conversions: DataFrame,
    matches: DataFrame,
    run_days: Sequence[date],
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return the rows a per-conversion repair inserts after each of `run_days`, with that day as `partition_date`.

    `conversions` is the table after the last run day; rows from other days are treated as present from
    the start. The result of sequential runs can be derived directly, avoiding one scan per day:
    a customer's sale date is patched on the first day it appears and is covered from then on,
    while an undated conversion is never covered and is patched again on every later day.
    """
    run_day = F.when(
        F.col("partition_date").isin(list(run_days)), F.col("partition_date")
    )
    missing = (
        gap_rows(conversions, matches, excluded_ids)
        .filter(has_file())
        .groupBy(
            "source_file_name",
            "conversion_id",
            F.col("customer_id").alias("old_customer_id"),
            F.col("sale_date").alias("effective_date"),
        )
        .agg(F.min(F.coalesce(run_day, F.lit(min(run_days)))).alias("partition_date"))
    )
    customer_day_cols = ["old_customer_id", "effective_date"]
    patch_days = missing.groupBy(customer_day_cols).agg(
        F.min("partition_date").alias("patch_day")
    )
    first_seen = F.col("partition_date")
    insert_days = F.when(
        F.col("effective_date").isNull(),
        F.filter(F.lit(list(run_days)), lambda day: day >= first_seen),
    ).when(first_seen == F.col("patch_day"), F.array(first_seen))
    hot_keys = HotKeys.measure(
        conversions.withColumn("sale_date", fallback_date()), "customer_id", "sale_date"
    )
    inserts = lookup(
        missing, patch_days, customer_day_cols, hot=hot_keys, nulls_match=True
    ).withColumn("partition_date", F.explode(insert_days))
    key = surrogate_key(
        "partition_date", "source_file_name", "conversion_id", *customer_day_cols
    )
    return self_matches(inserts, key, keep=["partition_date"])


def repair_outcomes(failed_rows: DataFrame, repaired_matches: DataFrame) -> DataFrame:
    """Label each row that failed the coverage test as "repaired", or with the reason it cannot be repaired."""
    with_sale_date = failed_rows.withColumn("sale_date", fallback_date())
    outcome = (
        F.when(F.col("sale_date").isNull(), "undated")
        .when(~F.col("covered"), "no_file")
        .when(F.col("demand_date_utc").isNull(), "no_demand_utc")
        .otherwise("repaired")
    )
    return with_coverage(with_sale_date, repaired_matches, F.col("sale_date")).select(
        "ingest_seq", "customer_id", "sale_date", outcome.alias("outcome")
    )


def repair_fanout(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Find the customer days that would fan out in a point-in-time join after a per-conversion repair."""
    insert_key = F.when(
        has_file() & is_real_conversion(excluded_ids),
        F.struct("source_file_name", "conversion_id"),
    )
    sale_days = (
        drop_null_customers(conversions)
        .filter(fallback_date().isNotNull())
        .groupBy("customer_id", fallback_date().alias("sale_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(insert_key).alias("n_inserted"),
        )
    )
    n_matches = F.col("n_covering") + F.col("n_inserted")
    return (
        with_covering_count(sale_days, matches, F.col("sale_date"), hot=NO_HOT_KEYS)
        .withColumn(
            "n_inserted",
            F.when(F.col("n_covering") == 0, F.col("n_inserted")).otherwise(0),
        )
        .filter(n_matches >= 2)
        .withColumn("n_joined", F.col("n_rows") * n_matches)
        .select(
            "customer_id", "sale_date", "n_rows", "n_covering", "n_inserted", "n_joined"
        )
    )
