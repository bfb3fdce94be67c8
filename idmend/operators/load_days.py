"""Status reports for load days: pending, clean, interrupted or late."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.conversions import (
    TEST_CONVERSION_IDS,
    is_eligible,
    utc_demand_date,
)
from idmend.operators.dedup import deduplicate
from idmend.operators.joins import HotKeys
from idmend.operators.key_filter import prefilter_by_keys
from idmend.operators.resolve import with_coverage


def _count_by_day(df: DataFrame, count_col: str) -> DataFrame:
    return df.groupBy("partition_date").agg(F.count("*").alias(count_col))


def next_partition(log: DataFrame) -> DataFrame:
    """Return one row with the day after the latest completed load day, or null if the log is empty."""
    return log.agg(F.date_add(F.max("partition_date"), 1).alias("partition_date"))


def pending_partitions(
    log: DataFrame, raw: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the pending load days from `start` through `end`, including gaps in the log, with raw row counts."""
    calendar = log.sparkSession.range(
        0, max((end - start).days + 1, 0), numPartitions=1
    ).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("partition_date"))
    day = F.col("partition_date")
    next_day = next_partition(log).scalar()
    return (
        calendar.join(log, "partition_date", "left_anti")
        .join(
            _count_by_day(raw.filter(day.between(start, end)), "n_waiting"),
            "partition_date",
            "left",
        )
        .withColumns({"is_hole": day < next_day, "is_next": day == next_day})
        .fillna({"n_waiting": 0, "is_hole": False, "is_next": False})
    )


def partition_quality(
    raw: DataFrame,
    matches: DataFrame,
    excluded_ids: Collection[str] = TEST_CONVERSION_IDS,
) -> DataFrame:
    """Assign each load day the first `status` that applies: "duplicate_keys", "missing_identity" or "ok"."""
    loads = raw.select(
        "unique_key",
        "partition_date",
        "ingest_seq",
        "customer_id",
        utc_demand_date().alias("demand_day"),
        is_eligible(excluded_ids).alias("eligible"),
    )
    deduplicated_counts = (
        with_coverage(
            deduplicate(loads),
            matches,
            F.col("demand_day"),
            hot=HotKeys.for_span_join(raw),
        )
        .groupBy("partition_date")
        .agg(
            F.count("*").alias("n_kept"),
            F.count_if(F.col("eligible") & ~F.col("covered")).alias("n_missing"),
        )
    )
    status = (
        F.when(F.col("n_duplicates") > 0, "duplicate_keys")
        .when(F.col("n_missing") > 0, "missing_identity")
        .otherwise("ok")
    )
    return (
        _count_by_day(raw, "n_rows")
        .join(deduplicated_counts, "partition_date", "left")
        .fillna(0)
        .withColumn("n_duplicates", F.col("n_rows") - F.col("n_kept"))
        .select(
            "partition_date",
            "n_rows",
            "n_duplicates",
            "n_missing",
            status.alias("status"),
        )
    )


def reconcile_load_days(
    raw: DataFrame, published: DataFrame, log: DataFrame
) -> DataFrame:
    """Assign a `state` to each load day in any input: "late_rows", "done", "interrupted" or "waiting"."""
    raw_keys = raw.select("partition_date", "unique_key").dropna().distinct()
    published_keys = (
        prefilter_by_keys(published, raw, "unique_key").select("unique_key").distinct()
    )
    unpublished_keys = raw_keys.join(published_keys, "unique_key", "left_anti")
    daily_stats = [
        _count_by_day(raw, "n_raw"),
        _count_by_day(published, "n_published"),
        _count_by_day(unpublished_keys, "n_unpublished_keys"),
        log.groupBy("partition_date").agg(F.lit(True).alias("logged")),
    ]
    state = (
        F.when(F.col("logged") & (F.col("n_unpublished_keys") > 0), "late_rows")
        .when(F.col("logged"), "done")
        .when(F.col("n_published") > 0, "interrupted")
        .otherwise("waiting")
    )
    days = reduce(
        lambda left, right: left.join(right, "partition_date", "full"), daily_stats
    )
    return days.fillna(0).fillna(False).withColumn("state", state)
