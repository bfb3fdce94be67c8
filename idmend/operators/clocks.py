"""Derive missing UTC timestamps from local ones, using UTC offsets observed in the sender's other rows.

A sender's offset is the most frequent one on the local date, forward-filled for dates without one,
so it tracks daylight saving changes without requiring the sender's time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import sender
from idmend.functions.times import subtract_minutes, seconds_between
from idmend.operators.joins import lookup
from idmend.sources.sizes import is_broadcastable

# No time zone is more than 14 hours from UTC.
MAX_OFFSET_MINUTES = 840
_SENDER_DAY = ["_sender", "_day"]


def observed_offsets(df: DataFrame, *, every_day: bool = False) -> DataFrame:
    """Return the most frequent valid `offset_minutes` per sender and local demand date.

    Ties resolve to the smallest offset. With `every_day`, dates on which the sender's rows have no
    valid offset are included with a null offset.
    """
    offset_minutes = (seconds_between("demand_date_utc", "demand_date") / 60).cast(
        "long"
    )
    is_valid_offset = F.abs(offset_minutes) <= MAX_OFFSET_MINUTES
    most_frequent_first = F.when(
        F.col("offset").isNotNull(), F.struct(-F.col("count"), "offset")
    )
    return (
        _with_sender_day(df if every_day else df.filter(is_valid_offset), "demand_date")
        .groupBy(*_SENDER_DAY, F.when(is_valid_offset, offset_minutes).alias("offset"))
        .count()
        .groupBy(_SENDER_DAY)
        .agg(F.min(most_frequent_first)["offset"].alias("offset_minutes"))
    )


def effective_offsets(df: DataFrame) -> DataFrame:
    """Return the effective `offset_minutes` per sender and local demand date, scanning `df` once."""
    return _forward_fill_offsets(observed_offsets(df, every_day=True))


def with_offset(
    df: DataFrame, offsets: DataFrame, local_time_col: str, *, in_force: bool = False
) -> DataFrame:
    """Add the `offset_minutes` in effect on each row's local date, or null if its sender has none by then.

    Set `in_force` if `offsets` already has the effective offsets for all dates in `df`. This avoids
    scanning `df` to find those dates.
    """
    keyed_rows = _with_sender_day(df, local_time_col)
    if not in_force:
        by_day = offsets.unionByName(
            keyed_rows.select(_SENDER_DAY), allowMissingColumns=True
        ).groupBy(_SENDER_DAY)
        offsets = _forward_fill_offsets(
            by_day.agg(F.max("offset_minutes").alias("offset_minutes"))
        )
    return lookup(keyed_rows, offsets, _SENDER_DAY, nulls_match=True).drop(*_SENDER_DAY)


def fill_utc_dates(raw: DataFrame) -> DataFrame:
    """Return the offset and derived UTC demand time for rows that have only a local demand time."""
    local_only_rows = raw.filter(
        F.col("demand_date_utc").isNull() & F.col("demand_date").isNotNull()
    )
    return with_offset(local_only_rows, observed_offsets(raw), "demand_date").select(
        "ingest_seq",
        sender().alias("sender"),
        "demand_date",
        "offset_minutes",
        subtract_minutes("demand_date", F.col("offset_minutes")).alias(
            "filled_demand_utc"
        ),
    )


def with_utc_demand(
    df: DataFrame, offsets: DataFrame, *, in_force: bool = False
) -> DataFrame:
    """Fill missing UTC demand times from local demand times where possible.

    If `in_force` is set and `offsets` can be broadcast, this takes a single pass. Otherwise `df` is
    split so that only rows without a UTC demand time are shuffled.
    """
    if in_force and is_broadcastable(offsets):
        converted = _convert_to_utc(
            df, offsets, "demand_date", "_in_utc", in_force=True
        )
        return converted.withColumn(
            "demand_date_utc", F.coalesce("demand_date_utc", "_in_utc")
        ).drop("_in_utc")
    is_missing_utc = F.col("demand_date_utc").isNull()
    converted = _convert_to_utc(
        df.filter(is_missing_utc),
        offsets,
        "demand_date",
        "demand_date_utc",
        in_force=in_force,
    )
    return df.filter(~is_missing_utc).unionByName(converted)


def derive_demand_times(missing_utc_rows: DataFrame, offsets: DataFrame) -> DataFrame:
    """Derive the UTC demand time from the first available fallback timestamp and record its `origin`.

    Both columns are null if no fallback is available.
    """
    converted = _convert_to_utc(
        missing_utc_rows, offsets, "demand_date", "local_demand"
    )
    converted = _convert_to_utc(converted, offsets, "shipped_date", "local_shipped")
    sources = {
        "local_demand": "local_demand",
        "shipped_utc": "shipped_date_utc",
        "local_shipped": "local_shipped",
    }
    origin = F.coalesce(
        *[
            F.when(F.col(time_col).isNotNull(), name)
            for name, time_col in sources.items()
        ]
    )
    filled = converted.withColumn("demand_date_utc", F.coalesce(*sources.values()))
    return filled.select(*missing_utc_rows.columns, origin.alias("origin"))


def _with_sender_day(df: DataFrame, local_time_col: str) -> DataFrame:
    return df.withColumns(
        {"_sender": sender(), "_day": F.col(local_time_col).cast("date")}
    )


def _forward_fill_offsets(offsets: DataFrame) -> DataFrame:
    latest_offset = F.last("offset_minutes", ignorenulls=True).over(
        Window.partitionBy("_sender").orderBy("_day")
    )
    return offsets.withColumn("offset_minutes", latest_offset)


def _convert_to_utc(
    df: DataFrame,
    offsets: DataFrame,
    local_time_col: str,
    utc_col: str,
    *,
    in_force: bool = False,
) -> DataFrame:
    utc_ts = subtract_minutes(local_time_col, F.col("offset_minutes"))
    return (
        with_offset(df, offsets, local_time_col, in_force=in_force)
        .withColumn(utc_col, utc_ts)
        .drop("offset_minutes")
    )
