"""Sandbox tables in the shared scratch directory, for running jobs on copies. Rows are copied unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idmend.session import run_concurrently
from idmend.sources import scratch
from idmend.sources.tables import DatePartitionedTable, Table
from idmend.sources.warehouse import Warehouse


def new_table(spark: SparkSession, schema: StructType) -> Table:
    return Table(spark, scratch.new_scratch_path(spark, "table"), schema)


def new_daily_table(spark: SparkSession, schema: StructType) -> DatePartitionedTable:
    return DatePartitionedTable(spark, scratch.new_scratch_path(spark, "table"), schema)


def copy_to_table(df: DataFrame) -> Table:
    table = new_table(df.sparkSession, df.schema)
    table.append(df)
    return table


def copy_to_daily_table(df: DataFrame) -> DatePartitionedTable:
    table = new_daily_table(df.sparkSession, df.schema)
    table.append(df)
    return table


def warehouse_with(spark: SparkSession, **seed_data: DataFrame) -> Warehouse:
    """Create a warehouse with the given `landing`, `conversions`, `matches` and `log` data and no other tables."""
    warehouse = Warehouse.under(spark, scratch.new_scratch_path(spark, "warehouse"))
    tables = {**vars(warehouse), "log": warehouse.log.table}
    run_concurrently(
        spark, *[partial(tables[name].append, df) for name, df in seed_data.items()]
    )
    return warehouse


def split_into_mixed_deliveries(df: DataFrame) -> list[DataFrame]:
    """Split `df` by row hash into two batches of mixed days and customers, so a stream can restart between them."""
    in_first_batch = F.xxhash64(*df.columns) < 0
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]


def split_into_ordered_deliveries(df: DataFrame) -> list[DataFrame]:
    """Split `df` into two batches at the approximate median of `ingest_seq`."""
    median_seq = df.agg(F.percentile_approx("ingest_seq", 0.5, 100)).first()[0]
    in_first_batch = F.col("ingest_seq") <= F.lit(median_seq)
    return [df.filter(in_first_batch), df.filter(~in_first_batch)]
