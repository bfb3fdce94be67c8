"""Impute missing UTC demand times, which published rows need to pass the coverage test."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.operators.clocks import derive_demand_times, observed_offsets
from idmend.plans.data_tests import DataTest
from idmend.sources import scratch
from idmend.sources.frames import load_days
from idmend.sources.tables import DatePartitionedTable

_DEMAND_TIME_COLUMNS = ["ingest_seq", "partition_date", "demand_date_utc"]


def impute_demand_times(
    conversions: DatePartitionedTable,
    origins: DatePartitionedTable,
    quarantine: DatePartitionedTable,
) -> DataFrame:
    """Impute missing UTC demand times and move rows that cannot be imputed to `quarantine`.

    Imputed times are recorded in `origins` and excluded when inferring a sender's UTC offset.
    Both side tables are written before partitions are overwritten, so an interrupted run loses no data.
    Returns every row's time and `origin`, including "given" and "quarantined", read back from the three tables.
    """
    published = conversions.read()
    is_missing_utc = F.col("demand_date_utc").isNull()
    if days := load_days(published.filter(is_missing_utc)):
        partition_rows = conversions.read_days(days)
        with scratch.ScratchWorkspace(conversions.spark, "derived-times") as workspace:
            offsets = workspace.stage(
                observed_offsets(
                    published.join(origins.read(), _DEMAND_TIME_COLUMNS, "left_anti")
                )
            )
            imputation_results = workspace.stage(
                derive_demand_times(partition_rows.filter(is_missing_utc), offsets)
            )
            origins.append_new(imputation_results.filter(~is_missing_utc))
            quarantine.append_new(imputation_results.filter(is_missing_utc))
            conversions.replace_days(
                partition_rows.unionByName(imputation_results.drop("origin")).filter(
                    ~is_missing_utc
                ),
                days,
            )
        published = conversions.read()
        DataTest(
            "published rows have a UTC demand time", published.filter(is_missing_utc)
        ).require()

    with_origin = (
        published.select(_DEMAND_TIME_COLUMNS)
        .join(origins.read().distinct(), _DEMAND_TIME_COLUMNS, "left")
        .fillna({"origin": "given"})
    )
    return with_origin.union(
        quarantine.read().select(*_DEMAND_TIME_COLUMNS, F.lit("quarantined"))
    )
