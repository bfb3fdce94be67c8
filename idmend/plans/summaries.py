"""Precomputed summaries of the conversions table that let downstream jobs avoid rescanning it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from idmend.operators.key_filter import build_key_filter
from idmend.operators.sketches import daily_conversion_sketches
from idmend.sources.frames import load_days
from idmend.sources.tables import DatePartitionedTable, Table


def update_daily_sketches(
    conversions: DataFrame, sketches: DatePartitionedTable
) -> None:
    """Write a sketch for each partition date in `conversions`, leaving other partitions unchanged."""
    sketches.replace_days(
        daily_conversion_sketches(conversions), load_days(conversions)
    )


def store_key_filter(conversions: DataFrame, key_filter: Table) -> None:
    """Write a new filter of all published keys, sized for the current key count."""
    key_filter.create(build_key_filter(conversions))
