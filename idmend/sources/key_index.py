"""A single-column secondary index that lets small batches look up keys without a full table scan.

The index is stored next to its table as `PATH.by-COLUMN`. Each segment indexes a subset of the table's files
and is sorted by hash bucket, so a lookup reads only the Parquet pages for its buckets. Data files are immutable,
so a refresh compares the indexed files with the table's: new files get a segment, and entries for deleted
files are ignored. The index therefore stays correct after writes by any job and after interrupted runs.
"""

from __future__ import annotations

import json
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idmend.sources import files, schemas
from idmend.sources.buckets import bucket_id, build_bucket_filter
from idmend.sources.frames import literal_frame
from idmend.sources.tables import Table

# Above this many segments, the smaller half are compacted into one.
MAX_SEGMENTS = 16

_PLACE = schemas.build_schema(bucket=schemas.LONG, file=schemas.STRING)
_CATALOG_NAME = re.compile(r"catalog-\d+\.json")


@dataclass(frozen=True)
class KeyIndex:
    """An index that stores `columns` for each row of `table` with a non-null `key`."""

    table: Table
    key: str
    columns: tuple[str, ...]

    @classmethod
    def of_conversions(cls, conversions: Table) -> KeyIndex:
        return cls(
            conversions, "unique_key", ("unique_key", "partition_date", "ingest_seq")
        )

    @classmethod
    def of_map(cls, matches: Table) -> KeyIndex:
        """Return an identity map index with the columns needed to check date coverage."""
        return cls(
            matches,
            "customer_id",
            ("customer_id", "effective_start_date", "effective_end_date"),
        )

    @property
    def path(self) -> str:
        return f"{self.table.path.rstrip('/')}.by-{self.key}"

    def holders(self, df: DataFrame) -> DataFrame:
        """Return the index entries of all table rows that share a key with `df`. May include false positives."""
        if not (segments := self.refresh()):
            return self.table.empty().select(*self.columns)
        return (
            self._read(segments)
            .filter(build_bucket_filter(df, self.key))
            .select(*self.columns)
        )

    def refresh(self) -> dict[str, set[str]]:
        """Index the table's new files and return a mapping from each segment to its live data files."""
        spark, unindexed = self.table.spark, set(self.table.read().inputFiles())
        catalogs = sorted(
            filter(_CATALOG_NAME.fullmatch, files.child_names(spark, self.path))
        )
        cataloged = self._load(catalogs[-1]) if catalogs else []
        segments = {
            name: live
            for name in cataloged
            if (live := unindexed & set(self._load(f"{name}.json")))
        }
        if unindexed := unindexed.difference(*segments.values()):
            segments |= self._write(self._entries_of(unindexed), unindexed)
        if len(segments) > MAX_SEGMENTS:
            by_size = sorted(
                segments, key=lambda name: files.size(spark, f"{self.path}/{name}")
            )
            to_compact = {
                name: segments.pop(name) for name in by_size[: MAX_SEGMENTS // 2 + 1]
            }
            segments |= self._write(
                self._read(to_compact), set().union(*to_compact.values())
            )
        if list(segments) != cataloged:
            files.create_text(
                spark,
                f"{self.path}/catalog-{len(catalogs):09d}.json",
                json.dumps(list(segments)),
            )
        return segments

    def _load(self, name: str) -> list[str]:
        return json.loads(files.read_text(self.table.spark, f"{self.path}/{name}"))

    def _entries_of(self, data_files: set[str]) -> DataFrame:
        df = self.table.read_files(data_files).filter(F.col(self.key).isNotNull())
        return df.select(*self.columns, bucket_id(self.key), _file_id().alias("file"))

    def _write(self, entries: DataFrame, data_files: set[str]) -> dict[str, set[str]]:
        name = f"segment-{uuid.uuid4().hex}"
        # The secondary sort on the row hash spreads a hot key across tasks to avoid skew.
        entries.orderBy("bucket", F.xxhash64(*entries.columns)).write.parquet(
            f"{self.path}/{name}"
        )
        files.create_text(
            self.table.spark, f"{self.path}/{name}.json", json.dumps(sorted(data_files))
        )
        return {name: data_files}

    def _read(self, segments: dict[str, set[str]]) -> DataFrame:
        spark = self.table.spark
        fields = [self.table.schema[name] for name in self.columns] + _PLACE.fields
        entries = spark.read.schema(StructType(fields)).parquet(
            *[f"{self.path}/{name}" for name in segments]
        )
        deleted_urls = [
            url
            for name, live in segments.items()
            for url in self._load(f"{name}.json")
            if url not in live
        ]
        deleted_files = literal_frame(
            spark, zip(deleted_urls), schemas.build_schema(url=schemas.STRING)
        )
        return entries.join(
            deleted_files.select(_file_id("url").alias("file")), "file", "left_anti"
        )


def _file_id(url: str = "_metadata.file_path") -> Column:
    """Identify a file by its parent directory and name, which do not depend on how its URL is formatted."""
    return F.substring_index(url, "/", -2)
