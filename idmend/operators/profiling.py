"""Data profiling for sender deliveries: column completeness, arrival lag and load volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idmend.functions.conversions import (
    TIME_COLUMNS,
    fallback_date,
    sender,
    utc_demand_date,
)

TEXT_COLUMNS = ("unique_key", "conversion_id", "customer_id", "source_file_name")
USAGE_COUNTS = ("n_demand_utc", "n_shipped_utc", "n_demand_local", "n_shipped_local")
BASELINE_DAYS = 7


def profile_load_days(raw: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts and the maximum string length, per load day and column."""
    null_text = F.lit(None).cast("string")
    null_time = F.lit(None).cast("timestamp_ntz")
    column_values = [(name, F.col(name), null_time) for name in TEXT_COLUMNS]
    column_values += [(name, null_text, F.col(name)) for name in TIME_COLUMNS]
    structs = [
        F.struct(
            F.lit(name).alias("column_name"), text.alias("text"), time.alias("time")
        )
        for name, text, time in column_values
    ]
    is_null = F.col("text").isNull() & F.col("time").isNull()
    return (
        raw.select("partition_date", F.inline(F.array(*structs)))
        .groupBy("partition_date", "column_name", "text", "time")
        .agg(F.count("*").alias("n"))
        .groupBy("partition_date", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(is_null, F.col("n")).otherwise(0)).alias("n_null"),
            F.sum(F.when(F.trim("text") == "", F.col("n")).otherwise(0)).alias(
                "n_blank"
            ),
            F.count_if(~is_null).alias("n_distinct"),
            F.max(F.length("text")).cast("long").alias("max_length"),
        )
    )


def date_fallback_usage(conversions: DataFrame) -> DataFrame:
    """Count the rows that take their sale date from each of the four timestamp columns, per source file."""
    fallback_index = F.coalesce(
        *[
            F.when(F.col(name).isNotNull(), index)
            for index, name in enumerate(TIME_COLUMNS)
        ]
    )
    return conversions.groupBy("source_file_name").agg(
        F.count("*").alias("n_rows"),
        *[
            F.count_if(fallback_index == index).alias(name)
            for index, name in enumerate(USAGE_COUNTS)
        ],
        F.count_if(fallback_index.isNull()).alias("n_undated"),
        F.count_if(utc_demand_date() != F.col("demand_date").cast("date")).alias(
            "n_day_differs"
        ),
    )


def late_arrivals(conversions: DataFrame) -> DataFrame:
    """Compute the distribution of the lag in days from sale to load for each sender."""
    sender_window = Window.partitionBy("sender")
    running_total = F.sum("n_rows").over(sender_window.orderBy("lag_days"))
    return (
        conversions.select(
            sender().alias("sender"),
            F.datediff("partition_date", fallback_date())
            .cast("long")
            .alias("lag_days"),
        )
        .filter(F.col("lag_days").isNotNull())
        .groupBy("sender", "lag_days")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "cumulative_share", running_total / F.sum("n_rows").over(sender_window)
        )
    )


def load_volume_outliers(conversions: DataFrame) -> DataFrame:
    """Find days on which a sender's row count is under half or over twice its median for the previous seven days."""
    daily_counts = conversions.groupBy(sender().alias("sender"), "partition_date").agg(
        F.count("*").alias("n_rows")
    )
    calendar = conversions.agg(
        F.sequence(F.min("partition_date"), F.max("partition_date"))
    ).scalar()
    zero_counts = (
        daily_counts.select("sender")
        .distinct()
        .withColumn("days", calendar)
        .select(
            "sender",
            F.explode("days").alias("partition_date"),
            F.lit(0).alias("n_rows"),
        )
    )
    baseline_window = (
        Window.partitionBy("sender")
        .orderBy("partition_date")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    n_rows = F.col("n_rows")
    baseline = F.col("usual_rows")
    finding = F.when(
        n_rows * 2 < baseline, F.when(n_rows == 0, "absent").otherwise("low")
    ).when(n_rows > baseline * 2, "high")
    return (
        daily_counts.unionByName(zero_counts)
        .groupBy("sender", "partition_date")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("week", F.collect_list("n_rows").over(baseline_window))
        .filter(F.size("week") == BASELINE_DAYS)
        .withColumn("usual_rows", F.get(F.sort_array("week"), BASELINE_DAYS // 2))
        .select(
            "sender", "partition_date", "n_rows", "usual_rows", finding.alias("finding")
        )
        .filter(F.col("finding").isNotNull())
    )
