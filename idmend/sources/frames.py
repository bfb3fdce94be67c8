"""Helpers for moving small datasets, such as a list of dates, between DataFrames and the driver."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from `rows` via Arrow. The resulting local relation needs no Python workers to scan."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def load_days(df: DataFrame) -> list[date]:
    """Return the sorted distinct partition dates in `df`. At one row per date, they are safe to collect."""
    return sorted(
        row.partition_date for row in df.select("partition_date").distinct().collect()
    )


def count_rows_by_day(df: DataFrame) -> Counter[date]:
    """Return the row count for each partition date."""
    return Counter(dict(df.groupBy("partition_date").count().collect()))
