"""Model order-to-shipment lag to estimate the demand time of rows that only have a shipping time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import sender
from idmend.functions.times import subtract_minutes, seconds_between
from idmend.operators.joins import lookup
from idmend.sources import scratch

HOLD_OUT_EVERY = 5
MAX_LAG_HOURS = 720
# Below this sample size, a sender's per-weekday lag is less reliable than its lag across all days.
MIN_WEEKDAY_EXAMPLES = 30
ANY_WEEKDAY = -1


def fit_shipping_lags(conversions: DataFrame) -> DataFrame:
    """Compute median lags, which minimise absolute error, as a `minutes` map keyed by shipping weekday.

    Returns one row per sender and one `overall` row. Medians are exact because they come from a
    per-minute histogram of lags, whose size per sender is bounded by the number of minutes in 30 days.
    """
    lag = F.col("shipped_date_utc") - F.col("demand_date_utc")
    is_valid_lag = lag.between(
        F.make_dt_interval(), F.make_dt_interval(hours=F.lit(MAX_LAG_HOURS))
    )
    examples = conversions.filter(is_valid_lag).select(
        sender().alias("sender"),
        F.weekday(F.col("shipped_date_utc").cast("date")).alias("weekday"),
        F.round(seconds_between("demand_date_utc", "shipped_date_utc") / 60)
        .cast("int")
        .alias("lag"),
    )
    counts = examples.groupBy(examples.columns).count()
    grouping_sets = [["sender", "weekday", "lag"], ["sender", "lag"], ["lag"]]
    group_keys = ["overall", "sender", "weekday"]
    group_window = Window.partitionBy(group_keys)
    return (
        counts.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(F.sum("count").alias("n"), (F.grouping("sender") == 1).alias("overall"))
        .withColumns(
            {
                "n_so_far": F.sum("n").over(group_window.orderBy("lag")),
                "n_examples": F.sum("n").over(group_window),
            }
        )
        .filter(F.col("n_so_far") * 2 >= F.col("n_examples"))
        .filter(
            F.col("weekday").isNull() | (F.col("n_examples") >= MIN_WEEKDAY_EXAMPLES)
        )
        .groupBy(group_keys)
        .agg(F.min("lag").alias("lag"))
        .fillna({"weekday": ANY_WEEKDAY})
        .groupBy("overall", "sender")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("weekday", "lag"))).alias(
                "minutes"
            )
        )
    )


def estimate_demand_times(conversions: DataFrame, lags: DataFrame) -> DataFrame:
    """Add `predicted_lag_hours` and `estimated_demand_utc` to the rows that have a UTC shipping time."""
    overall = lags.filter("overall").first()
    default_minutes = overall.minutes[ANY_WEEKDAY] if overall else 0
    shipped = conversions.filter(F.col("shipped_date_utc").isNotNull()).withColumn(
        "sender", sender()
    )
    lag_minutes = F.coalesce(
        F.try_element_at("minutes", F.weekday(F.col("shipped_date_utc").cast("date"))),
        F.try_element_at("minutes", F.lit(ANY_WEEKDAY)),
        F.lit(default_minutes),
    )
    return lookup(
        shipped, lags.filter(~F.col("overall")), "sender", nulls_match=True
    ).select(
        *conversions.columns,
        (lag_minutes / 60).alias("predicted_lag_hours"),
        subtract_minutes("shipped_date_utc", lag_minutes).alias("estimated_demand_utc"),
    )


def learn_demand_times(conversions: DataFrame) -> DataFrame:
    """Estimate every shipped row's demand time using lags fitted on the rows that are not `held_out`."""
    with_holdout = conversions.withColumn(
        "held_out", F.col("ingest_seq") % HOLD_OUT_EVERY == 0
    )
    lags = scratch.stage(fit_shipping_lags(with_holdout.filter(~F.col("held_out"))))
    estimates = estimate_demand_times(with_holdout, lags)
    return estimates.select(
        "ingest_seq", "held_out", "predicted_lag_hours", "estimated_demand_utc"
    )
