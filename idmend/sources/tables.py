"""Tables stored as directories of Parquet files with an explicit schema.

A table that has not been written yet reads as empty. Plain Parquet has no transactions, so each
table supports one writer at a time, and a DataFrame's file listing is fixed when it is created.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from idmend.sources import files, schemas
from idmend.sources.frames import literal_frame

DAY_FOLDER_PREFIX = "partition_date="
NEXT_VERSION_MARKER = ".next-"
PREVIOUS_VERSION_MARKER = ".before-"
# Far more buckets than dates in a write, so two large date partitions rarely hash to the same one.
DAY_BUCKETS = 1024
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_temporary")


def day_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end` inclusive, or an empty list if `start` is after `end`."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def list_day_partitions(
    spark: SparkSession, path: str, days: Iterable[date] | None = None
) -> dict[date, str]:
    """Return the existing partition paths under `path`, keyed and sorted by date and limited to `days` if given."""
    partitions = {
        date.fromisoformat(name.removeprefix(DAY_FOLDER_PREFIX)): f"{path}/{name}"
        for name in files.child_names(spark, path)
        if name.startswith(DAY_FOLDER_PREFIX)
    }
    return {
        day: partitions[day]
        for day in sorted(partitions if days is None else partitions.keys() & set(days))
    }


def write_by_day(df: DataFrame) -> DataFrameWriter:
    """Return a date-partitioned writer, rebalanced so small partitions get one file and large ones use many tasks."""
    return df.hint("rebalance", DAY_BUCKETS, "partition_date").write.partitionBy(
        "partition_date"
    )


def with_append_mode(writer: DataFrameWriter) -> DataFrameWriter:
    """Set append mode with a random attempt ID. The default of 0 would also commit a killed job's leftover output."""
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", secrets.randbelow(2**31 - 1) + 1
    )


def build_stream_reader(
    spark: SparkSession, schema: StructType, max_files_per_batch: int | None
) -> DataStreamReader:
    """Build a file stream reader. Without `max_files_per_batch`, all pending files form one batch."""
    # By default, Spark skips late files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", max_files_per_batch)
        if max_files_per_batch
        else reader
    )


@dataclass(frozen=True)
class Table:
    spark: SparkSession
    path: str
    schema: StructType

    def empty(self) -> DataFrame:
        return literal_frame(self.spark, [], self.schema)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if self.exists():
            return (
                self.spark.read.schema(self.schema)
                .parquet(self.path)
                .select(self.schema.names)
            )
        if pending_versions := files.siblings(
            self.spark, self.path, NEXT_VERSION_MARKER
        ):
            raise FileNotFoundError(
                f"A job stopped while replacing {self.path}. Rename {max(pending_versions)} to it."
            )
        return self.empty()

    def read_files(self, urls: Iterable[str]) -> DataFrame:
        """Read a subset of the table's files, given their `inputFiles` URLs."""
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*map(unquote, sorted(urls)))
        )

    def read_added(self, previous_df: DataFrame) -> DataFrame:
        """Read the files added to the table since `previous_df` was read from it."""
        new_files = set(self.read().inputFiles()) - set(previous_df.inputFiles())
        return self.read_files(new_files) if new_files else self.empty()

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's files in arrival order."""
        return (
            build_stream_reader(self.spark, self.schema, max_files_per_batch)
            .parquet(self.path)
            .select(self.schema.names)
        )

    def create(self, df: DataFrame) -> None:
        """Write a new table. If the path already exists, fail without modifying it."""
        self._writer(df).mode("errorifexists").parquet(self.path)

    def append(self, df: DataFrame) -> None:
        with_append_mode(self._writer(df)).parquet(self.path)

    def append_new(self, df: DataFrame) -> None:
        """Idempotently append the rows of `df` missing from the table, respecting duplicate counts."""
        self.append(
            df.select(self.schema.names).exceptAll(self.read()) if self.exists() else df
        )

    def replace(self, df: DataFrame) -> Table:
        """Overwrite the table with `df`, which may be derived from it, and return the previous version.

        The new version is written to a sibling directory and swapped in only once it is complete.
        The previous version is retained as `PATH.before-TIME` for rollback. Raises FileExistsError
        if the directory contains anything other than table files.
        """
        names = files.child_names(self.spark, self.path)
        if unexpected_names := [
            name for name in names if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
        ]:
            raise FileExistsError(
                f"{self.path} holds more than a table's files, such as {unexpected_names[0]}"
            )
        timestamp = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
        next_version, previous_version = (
            type(self)(
                self.spark, f"{self.path.rstrip('/')}{marker}{timestamp}", self.schema
            )
            for marker in (NEXT_VERSION_MARKER, PREVIOUS_VERSION_MARKER)
        )
        if self.exists():
            next_version.create(df)
            files.rename(self.spark, self.path, previous_version.path)
            files.rename(self.spark, next_version.path, self.path)
        else:
            self.create(df)
        return previous_version

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.select(self.schema.names).write


@dataclass(frozen=True)
class DatePartitionedTable(Table):
    """A table partitioned by load date (`partition_date`)."""

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for `days` without listing files in other partitions."""
        partitions = list_day_partitions(self.spark, self.path, days)
        if not partitions:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partitions.values()).select(self.schema.names)

    def replace_days(self, df: DataFrame, days: Iterable[date]) -> None:
        """Overwrite the partitions for `days` with their rows from `df`, leaving other partitions untouched.

        `df` may be derived from this table: old files are deleted only after the new ones are complete.
        """
        days = list(days)
        self._replace(df.filter(F.col("partition_date").isin(days)), days)

    def replace_since(self, df: DataFrame, first_day: date) -> None:
        """Overwrite all partitions on or after `first_day`. See `replace_days`."""
        existing_days = [
            day
            for day in list_day_partitions(self.spark, self.path)
            if day >= first_day
        ]
        self._replace(df.filter(F.col("partition_date") >= first_day), existing_days)

    def _replace(self, df: DataFrame, days: list[date]) -> None:
        partition_paths = list_day_partitions(self.spark, self.path, days).values()
        old_files = {
            partition_path: files.any_child(self.spark, partition_path)
            for partition_path in partition_paths
        }
        self._writer(df).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        # Dynamic overwrite skips partitions that receive no rows, so clear their old files explicitly.
        for partition_path, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self.empty().drop("partition_date").write.mode("overwrite").parquet(
                    partition_path
                )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return write_by_day(df.select(self.schema.names))


def scan_conversions(spark: SparkSession, path: str) -> DataFrame:
    """Read an unpartitioned or date-partitioned conversions table. Fail if `path` does not exist."""
    return spark.read.schema(schemas.CONVERSIONS).parquet(path)


def scan_matches(spark: SparkSession, path: str) -> DataFrame:
    """Read an identity map. Fail if `path` does not exist."""
    return spark.read.schema(schemas.MATCHES).parquet(path)
