"""Aggregate purchases by resolved identity to build a single customer view from the identity map."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import TEST_CONVERSION_IDS, fallback_date
from idmend.operators.conversions import filter_eligible
from idmend.operators.joins import NO_HOT_KEYS, HotKeys
from idmend.operators.resolve import with_identity


def _sales_with_date(
    conversions: DataFrame, excluded_ids: Collection[str]
) -> DataFrame:
    sales = filter_eligible(conversions, excluded_ids).withColumn(
        "sale_date", fallback_date()
    )
    return sales.filter(F.col("sale_date").isNotNull())


def _with_identity_id(
    sales: DataFrame, matches: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Add `identity_id`, falling back to `customer_id` for unresolved customers."""
    resolved = with_identity(sales, matches, F.col("sale_date"), hot=hot_keys)
    return resolved.withColumn(
        "identity_id", F.coalesce("og_customer_id", "customer_id")
    )


def customer_purchase_days(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return one row per `customer_id` and `sale_date`, with the `identity_id` as of that date."""
    purchase_days = (
        _sales_with_date(conversions, excluded_ids)
        .select("customer_id", "sale_date")
        .distinct()
    )
    return _with_identity_id(purchase_days, matches, NO_HOT_KEYS).drop("og_customer_id")


def identity_purchase_summary(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Return each identity's row count, distinct order and customer id counts, and first and last sale dates."""
    return (
        _with_identity_id(_sales_with_date(conversions, excluded_ids), matches)
        .groupBy("identity_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("conversion_id").alias("n_conversions"),
            F.count_distinct("customer_id").alias("n_customer_ids"),
            F.min("sale_date").alias("first_sale"),
            F.max("sale_date").alias("last_sale"),
        )
    )


def new_and_returning_identities(
    conversions: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Count new and returning identities per sale date, along with new buyers by raw customer id."""

    def is_first_purchase_date(id_col: str):
        return F.col("sale_date") == F.min("sale_date").over(Window.partitionBy(id_col))

    return (
        customer_purchase_days(conversions, matches, excluded_ids)
        .withColumn("is_new_raw", is_first_purchase_date("customer_id"))
        .groupBy("identity_id", "sale_date")
        .agg(F.count_if("is_new_raw").alias("n_new_raw"))
        .withColumn("is_new", is_first_purchase_date("identity_id"))
        .groupBy("sale_date")
        .agg(
            F.count_if("is_new").alias("n_new"),
            F.count_if(~F.col("is_new")).alias("n_returning"),
            F.sum("n_new_raw").alias("n_new_raw"),
        )
    )
