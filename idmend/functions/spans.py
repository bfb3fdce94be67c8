"""Column expressions for the validity intervals of identity map rows. Both bounds are inclusive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel end date for open-ended intervals.
OPEN_END_DATE = "3000-01-01"


def open_end_date() -> Column:
    return F.lit(OPEN_END_DATE).cast("date")


def last_valid_day() -> Column:
    return F.coalesce("effective_end_date", open_end_date())


def is_valid_on(day: Column) -> Column:
    """Return whether the map row is effective on `day`. Never true if `day` or the start date is null."""
    return day.between(F.col("effective_start_date"), last_valid_day())


def has_valid_span() -> Column:
    """Return false or null if the customer id or start date is null, or the interval ends before it starts."""
    return F.col("customer_id").isNotNull() & (
        F.col("effective_start_date") <= last_valid_day()
    )


def is_repair_row() -> Column:
    """Return whether a map row looks repair-generated: a one-day or undated self-match. Never null."""
    is_self_match = F.coalesce(
        F.col("customer_id") == F.col("og_customer_id"), F.lit(False)
    )
    return is_self_match & F.col("effective_start_date").eqNullSafe(
        F.col("effective_end_date")
    )


def stored_bounds() -> list[Column]:
    """Convert `first_day` and `last_day` to the map's effective date columns, with a null end if open-ended."""
    return [
        F.col("first_day").alias("effective_start_date"),
        F.nullif(F.col("last_day"), open_end_date()).alias("effective_end_date"),
    ]


def precedence_key(start_col: str, *tiebreak_cols: str) -> Column:
    """Return a struct sort key whose minimum selects the highest-priority row among overlapping map rows.

    Rows are ordered by `start_col` descending, then by each of `tiebreak_cols` ascending with nulls
    last. The struct includes `tiebreak_cols` under their original names.
    """
    fields = [(-F.unix_date(start_col)).alias("age")]
    for name in tiebreak_cols:
        fields += [F.col(name).isNull().alias(f"{name}_is_null"), F.col(name)]
    return F.struct(*fields)
