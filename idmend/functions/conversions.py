"""Row-level expressions for conversions: sale date, sender and eligibility for identity checks."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Timestamp columns in fallback order for deriving the sale date.
TIME_COLUMNS = ("demand_date_utc", "shipped_date_utc", "demand_date", "shipped_date")

# Orders that automated tests leave in the conversion table.
TEST_CONVERSION_IDS = ("test12_order3",)


def sale_time() -> Column:
    """Return the first non-null timestamp. Some senders provide only local or only shipping timestamps."""
    return F.coalesce(*TIME_COLUMNS)


def fallback_date() -> Column:
    """Return the sale date used for identity resolution and repair."""
    return sale_time().cast("date")


def utc_demand_date() -> Column:
    """Return the UTC demand date used for coverage tests, with no fallback."""
    return F.col("demand_date_utc").cast("date")


def sender() -> Column:
    """Extract the source channel or store from the first path segment of the file name."""
    return F.substring_index("source_file_name", "/", 1)


def load_order() -> Column:
    """Return a sort key that orders duplicates by partition date, then ingestion sequence."""
    return F.struct("partition_date", "ingest_seq")


def has_customer() -> Column:
    """An empty customer id still counts: it needs a map row like any other."""
    return F.col("customer_id").isNotNull()


def is_real_conversion(excluded_ids: Collection[str] = TEST_CONVERSION_IDS) -> Column:
    """Return true unless the conversion id is null or excluded."""
    conversion_id = F.col("conversion_id")
    return conversion_id.isNotNull() & ~conversion_id.isin(list(excluded_ids))


def is_eligible(excluded_ids: Collection[str] = TEST_CONVERSION_IDS) -> Column:
    """Return whether the row must have an identity. Never null."""
    return has_customer() & is_real_conversion(excluded_ids)


def conversion_fingerprint(day: Column | None = None) -> Column:
    """Concatenate conversion id, customer id and `day` (default: UTC demand date); null if the date is null."""
    return F.concat(
        F.coalesce("conversion_id", F.lit("")),
        F.coalesce("customer_id", F.lit("")),
        (utc_demand_date() if day is None else day).cast("string"),
    )
