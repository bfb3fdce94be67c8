"""The customer master: one contact record for each final identity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.operators.chains import root_identities
from idmend.operators.clusters import MAX_SHARING_CUSTOMERS
from idmend.operators.conversions import drop_blank_customers
from idmend.operators.joins import HotKeys, lookup
from idmend.sources import scratch


def customer_master(
    records: DataFrame,
    matches: DataFrame,
    day: date,
    max_sharing: int = MAX_SHARING_CUSTOMERS,
) -> DataFrame:
    """For each identity at the end of a chain of merges on `day`, the newest usable details of all its ids.

    Each detail comes unchanged from the newest record in which it is neither blank nor an email or
    phone that over `max_sharing` ids hold. The postal code stays with its street. An id whose merges
    run in a circle is its own identity.
    """
    owned = joined = drop_blank_customers(records)
    for contact in ("email", "phone"):
        holders = owned.groupBy(contact).agg(
            (F.count_distinct("customer_id") > max_sharing).alias("is_placeholder")
        )
        # Staged, they are known to be few, and the records need no shuffle to meet them.
        placeholders = scratch.stage(holders.filter("is_placeholder"))
        joined = lookup(joined, placeholders, contact)
        joined = joined.withColumn(
            contact, F.when(F.isnull("is_placeholder"), F.col(contact))
        ).drop("is_placeholder")

    merged = (
        root_identities(matches, day)
        .filter(F.col("hops") > 0)
        .select("customer_id", "root_id")
    )
    return (
        lookup(joined, merged, "customer_id", hot=HotKeys.measure(owned, "customer_id"))
        .groupBy(F.coalesce("root_id", "customer_id").alias("identity_id"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("customer_id").alias("n_customer_ids"),
            F.max("recorded_at").alias("last_recorded_at"),
            *[
                _newest(detail, filled=detail)
                for detail in ("full_name", "email", "phone", "street")
            ],
            _newest("postal_code", filled="street"),
        )
    )


def _newest(detail: str, filled: str) -> Column:
    return F.max_by(
        detail, F.when(F.trim(filled) != "", F.struct("recorded_at", "record_id"))
    ).alias(detail)
