"""Point-in-time lookups of conversions against the identity map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import fallback_date
from idmend.operators.joins import HotKeys, lookup, span_join
from idmend.operators.key_filter import prefilter_by_keys
from idmend.operators.timeline import (
    covered_spans,
    coverage_depth_spans,
    valid_spans,
    winning_segments,
)

# Customers with more map rows than this are treated as hot keys, to avoid scanning those rows per conversion.
CROWDED_MAP_ROWS = 1_000
# Columns that a resolved conversion takes from the highest-precedence map row.
ANSWER = ("og_customer_id", "unique_customer_key")


def _prefilter_matches(conversions: DataFrame, matches: DataFrame) -> DataFrame:
    return prefilter_by_keys(matches, conversions, "customer_id")


def covered(conversions: DataFrame, matches: DataFrame, day: Column) -> DataFrame:
    """Return the rows covered by a map row on `day`. Optimized for a small map and a large table."""
    return span_join(
        prefilter_by_keys(conversions, matches, "customer_id"),
        covered_spans(matches),
        day,
        "left_semi",
    )


def uncovered(
    conversions: DataFrame,
    matches: DataFrame,
    day: Column,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Return the rows not covered by any map row on `day`, including those with a null day or customer."""
    return span_join(
        conversions,
        covered_spans(_prefilter_matches(conversions, matches)),
        day,
        "left_anti",
        hot=hot,
    )


def with_coverage(
    conversions: DataFrame,
    matches: DataFrame,
    day: Column,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `covered`: whether any map row covers the customer on `day`."""
    spans = covered_spans(_prefilter_matches(conversions, matches)).withColumn(
        "covered", F.lit(True)
    )
    return span_join(conversions, spans, day, hot=hot).fillna({"covered": False})


def with_covering_count(
    conversions: DataFrame,
    matches: DataFrame,
    day: Column,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `n_covering`: the number of map rows covering the customer on `day`, computed without join fan-out."""
    spans = coverage_depth_spans(_prefilter_matches(conversions, matches))
    # Compute the date before the join so the shuffle carries one column instead of all its source timestamps.
    dated = conversions.withColumn("_day", day)
    return (
        span_join(dated, spans, F.col("_day"), hot=hot)
        .drop("_day")
        .fillna({"n_covering": 0})
    )


def with_identity(
    conversions: DataFrame,
    matches: DataFrame,
    day: Column,
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add `og_customer_id` from the highest-precedence map row on `day`, or null. Preserves the row count."""
    return span_join(
        conversions,
        winning_segments(_prefilter_matches(conversions, matches)),
        day,
        hot=hot,
    )


def resolve_identities(
    conversions: DataFrame, matches: DataFrame, *, hot: HotKeys | None = None
) -> DataFrame:
    """Return one row per input row, with the identity and key of the highest-precedence map row on its sale date."""
    dated = conversions.select(
        "ingest_seq",
        "partition_date",
        "conversion_id",
        "customer_id",
        fallback_date().alias("effective_date"),
    )
    return _join_winning_match(dated, matches, hot)


def _join_winning_match(
    dated: DataFrame, matches: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    return span_join(
        dated,
        winning_segments(_prefilter_matches(dated, matches), ANSWER),
        F.col("effective_date"),
        hot=hot,
    )


def changed_resolutions(resolved: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the `resolve_identities` rows whose identity or key changes under `matches`, with the new values."""
    previous = resolved.withColumn("old_answer", F.struct(*ANSWER)).drop(*ANSWER)
    return (
        _join_winning_match(previous, matches)
        .filter(F.struct(*ANSWER) != F.col("old_answer"))
        .drop("old_answer")
    )


def changed_map_rows(old_map: DataFrame, new_map: DataFrame) -> DataFrame:
    """Return the symmetric difference of two maps. Lookups can differ only on days that these rows cover."""
    combined = old_map.withColumn("is_new", F.lit(False)).unionByName(
        new_map.withColumn("is_new", F.lit(True))
    )
    in_one_map = F.min("is_new") == F.max("is_new")
    return (
        combined.groupBy(old_map.columns)
        .agg(in_one_map.alias("in_one"))
        .filter("in_one")
        .drop("in_one")
    )


def point_in_time_join(
    conversions: DataFrame,
    matches: DataFrame,
    day: Column,
    crowded_rows: int = CROWDED_MAP_ROWS,
) -> DataFrame:
    """Left join each row to every map row that covers its customer on `day`.

    Customers with few map rows use a range join. For a hot customer, that would compare every
    conversion with every map row, so its map rows are first expanded to the sale days they
    cover and then equi-joined on the day.
    """
    spans = valid_spans(matches)
    hot_customers = HotKeys.measure(
        spans, "customer_id", rows_per_salt=crowded_rows, unmeasured_bytes=0
    )
    if not hot_customers:
        return span_join(conversions, spans, day)

    hot_sales, other_sales = hot_customers.split(conversions, "customer_id")
    hot_spans, other_spans = hot_customers.split(spans, "customer_id")
    sales = hot_sales.withColumn("_day", day)
    join_keys = ["customer_id", "_day"]
    spans_by_day = _expand_spans_by_day(
        hot_spans, sales.select(join_keys).distinct(), hot_customers
    )
    # Each of these sales may match many map rows, so use fewer rows per salt than the default.
    hot_days = HotKeys.measure(sales, *join_keys, rows_per_salt=crowded_rows)
    hot_joined = lookup(
        sales, spans_by_day.select(*matches.columns, "_day"), join_keys, hot=hot_days
    ).drop("_day")
    return span_join(other_sales, other_spans, day).unionByName(hot_joined)


def _expand_spans_by_day(
    spans: DataFrame, sale_days: DataFrame, hot: HotKeys
) -> DataFrame:
    """Expand each span to one row per `_day` on which it may match a sale.

    Skew in the map comes from single-day repair rows, which need no expansion. Only the distinct
    bounds of multi-day spans are joined to the customer's sale days.
    """
    is_single_day = F.col("first_day") == F.col("last_day")
    span_keys = ["customer_id", "first_day", "last_day"]
    multi_day = spans.filter(~is_single_day)
    in_span = F.col("_day").between(F.col("first_day"), F.col("last_day"))
    span_days = lookup(
        multi_day.select(span_keys).distinct(),
        sale_days,
        "customer_id",
        "inner",
        where=in_span,
        hot=hot,
    )
    expanded = lookup(multi_day, span_days, span_keys, "inner")
    return (
        spans.filter(is_single_day)
        .withColumn("_day", F.col("first_day"))
        .unionByName(expanded)
    )
