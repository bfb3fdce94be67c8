"""Arithmetic on timezone-naive timestamps (`timestamp_ntz`).

Spark's `timestampdiff` and `date_trunc` convert these values through the session time zone, which
shifts them around daylight saving transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the whole seconds from `start_col` to `end_col`, truncated toward zero."""
    return (F.col(end_col) - F.col(start_col)).cast("long")


def subtract_minutes(timestamp_col: str, minutes: Column) -> Column:
    return F.col(timestamp_col) - F.make_dt_interval(mins=minutes.cast("int"))


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate `timestamp` to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )
