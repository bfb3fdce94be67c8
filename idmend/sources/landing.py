"""Landing folders: extracted rows waiting in `partition_date=YYYY-MM-DD` folders."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idmend.sources import schemas
from idmend.sources.frames import literal_frame
from idmend.sources.tables import (
    DatePartitionedTable,
    with_append_mode,
    list_day_partitions,
    build_stream_reader,
    write_by_day,
)

# Fail on malformed timestamps: a null would make the sale date fall back to a different column.
_STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}
_TIMESTAMP_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# With an empty `nullValue`, Spark reads both quoted and unquoted empty fields as null.
# With Unicode noncharacters as the marker, only unquoted empty fields are null.
_CSV_NULL_MARKER = "\ufdd0null\ufdef"
# Validate the header against the schema; otherwise swapped ID columns would load silently.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    **_STRICT_READ_OPTIONS,
    "nullValue": _CSV_NULL_MARKER,
    "enforceSchema": "false",
}


class FileFormat(NamedTuple):
    source: str
    read_options: Mapping[str, str]
    write_options: Mapping[str, str]


FORMATS = {
    # Values may contain line breaks, so files are not splittable and each is read by a single task.
    "csv": FileFormat(
        "csv",
        {**_CSV_READ_OPTIONS, "multiLine": "true"},
        {**_CSV_OPTIONS, **_TIMESTAMP_WRITE_OPTIONS},
    ),
    # For producers that write one record per line, which makes large files splittable.
    "csv-lines": FileFormat(
        "csv", _CSV_READ_OPTIONS, {**_CSV_OPTIONS, **_TIMESTAMP_WRITE_OPTIONS}
    ),
    "json": FileFormat("json", _STRICT_READ_OPTIONS, _TIMESTAMP_WRITE_OPTIONS),
    "parquet": FileFormat("parquet", {}, {}),
}


def ingest_partitions(
    spark: SparkSession,
    path: str,
    days: Iterable[date],
    schema: StructType = schemas.CONVERSIONS,
    file_format: str = "parquet",
) -> DataFrame:
    """Read the partitions for `days`, adding each row's file name as `landing_file`.

    `partition_date` comes from the directory name. Files in other partitions are not listed, and
    missing partitions are skipped.
    """
    partitions = list_day_partitions(spark, path, days)
    if not partitions:
        return literal_frame(
            spark,
            [],
            StructType([*schema, *schemas.build_schema(landing_file=schemas.STRING)]),
        )
    source, options, _ = FORMATS[file_format]
    reader = spark.read.format(source).schema(schema).options(basePath=path, **options)
    return reader.load(list(partitions.values())).select(
        *schema.names, F.col("_metadata.file_name").alias("landing_file")
    )


@dataclass(frozen=True)
class LandingZone:
    """The date-partitioned landing zone for raw conversions."""

    spark: SparkSession
    path: str
    file_format: str = "parquet"

    def days(self) -> list[date]:
        """Return the existing partition dates in ascending order."""
        return list(list_day_partitions(self.spark, self.path))

    def read_days(self, days: Iterable[date]) -> DataFrame:
        df = ingest_partitions(
            self.spark, self.path, days, schemas.CONVERSIONS, self.file_format
        )
        return df.drop("landing_file")

    def read_stream(self, max_files_per_batch: int | None = None) -> DataFrame:
        """Stream files from all partitions in arrival order."""
        reader = build_stream_reader(
            self.spark, schemas.CONVERSIONS, max_files_per_batch
        )
        source, options, _ = FORMATS[self.file_format]
        return reader.format(source).options(**options).load(self.path)

    def append(self, df: DataFrame) -> None:
        """Append rows as new files in their date partitions."""
        writer = with_append_mode(write_by_day(df.select(schemas.CONVERSIONS.names)))
        source, _, options = FORMATS[self.file_format]
        writer.format(source).options(**options).save(self.path)

    def as_table(self) -> DatePartitionedTable:
        """Return the landing zone as a table that supports partition overwrites (Parquet only)."""
        if self.file_format != "parquet":
            raise ValueError(
                f"Only Parquet landing folders can be rewritten, not {self.file_format}."
            )
        return DatePartitionedTable(self.spark, self.path, schemas.CONVERSIONS)
