"""Idempotent streaming sinks, partitioned by batch ID so that a replayed batch overwrites its own output.

Batch IDs come from the checkpoint, so each table is tied to a single checkpoint.

A table queried by later batches sets `looked_up_by` to its lookup column. Its files are then sorted by a hash
`bucket` of that column, so a read can skip Parquet pages that cannot contain the lookup keys passed in `near`.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idmend.operators.key_filter import prefilter_by_keys
from idmend.sources import files, schemas
from idmend.sources.buckets import bucket_id, build_bucket_filter
from idmend.sources.frames import literal_frame
from idmend.sources.tables import write_by_day

BATCH_FOLDER_PREFIX = "batch_id="


@dataclass(frozen=True)
class _BatchPartitionedSink:
    spark: SparkSession
    path: str
    schema: StructType
    by_day: bool = field(default=False, kw_only=True)
    looked_up_by: str | None = field(default=None, kw_only=True)

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/{BATCH_FOLDER_PREFIX}{batch_id}"

    def _batch_ids(self) -> list[int]:
        """Return the IDs of fully written batches. Only the latest batch can be incomplete."""
        names = [
            name
            for name in files.child_names(self.spark, self.path)
            if name.startswith(BATCH_FOLDER_PREFIX)
        ]
        ids = sorted(int(name.removeprefix(BATCH_FOLDER_PREFIX)) for name in names)
        latest_incomplete = ids and not files.exists(
            self.spark, f"{self._folder(ids[-1])}/_SUCCESS"
        )
        return ids[:-1] if latest_incomplete else ids

    def _read(self, batch_ids: list[int], near: DataFrame | None = None) -> DataFrame:
        schema = StructType(
            [
                *self.schema,
                *schemas.build_schema(bucket=schemas.LONG, batch_id=schemas.LONG),
            ]
        )
        if not batch_ids:
            return literal_frame(self.spark, [], schema).drop("bucket")
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, batch_ids))
        )
        if near is not None and self.looked_up_by:
            # Batches written without a bucket column may contain any key.
            df = df.filter(
                build_bucket_filter(near, self.looked_up_by) | F.col("bucket").isNull()
            )
        return df.drop("bucket")

    def _write(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(self.schema.names)
        if self.looked_up_by:
            df = df.select("*", bucket_id(self.looked_up_by)).sortWithinPartitions(
                "bucket"
            )
        writer = write_by_day(df) if self.by_day else df.write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self._folder(batch_id)
        )


@dataclass(frozen=True)
class AppendSink(_BatchPartitionedSink):
    """An append-only table."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its rows, read back from storage."""
        self._write(df, batch_id)
        return self._read([batch_id]).select(self.schema.names)

    def read(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, limited to batch IDs less than `before` if given."""
        ids = [
            batch_id
            for batch_id in self._batch_ids()
            if before is None or batch_id < before
        ]
        return self._read(ids, near).select(self.schema.names)


@dataclass(frozen=True)
class UpsertSink(_BatchPartitionedSink):
    """A merge-on-read table with one row per `key`, updated by upserts.

    Each batch writes only its own rows, and readers take the latest version of each key. Every
    `compact_every` batches, compaction writes a full snapshot instead, so readers can skip older batches.
    """

    key: str
    compact_every: int = 50

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % self.compact_every == 0:
            updates_df = df.select(self.schema.names).withColumn(
                "batch_id", F.lit(batch_id)
            )
            df = self._newest(updates_df.unionByName(self.versions(before=batch_id)))
        self._write(df, batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before`, whether or not that batch has run."""
        return self._newest(self.versions(before))

    def read_keys(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only the keys present in `keys_df`."""
        latest_df = self._newest(
            prefilter_by_keys(self.versions(before, near=keys_df), keys_df, self.key)
        )
        return latest_df.join(
            keys_df.select(self.key).distinct(), self.key, "left_semi"
        )

    def versions(
        self, before: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Like `read`, but keep superseded row versions, which avoids a shuffle."""
        ids = [
            batch_id
            for batch_id in self._batch_ids()
            if before is None or batch_id < before
        ]
        snapshot_id = max(
            (batch_id for batch_id in ids if batch_id % self.compact_every == 0),
            default=0,
        )
        return self._read(
            [batch_id for batch_id in ids if batch_id >= snapshot_id], near
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        latest_values = F.max_by(
            F.struct(*[name for name in self.schema.names if name != self.key]),
            "batch_id",
        )
        latest_df = versions_df.groupBy(self.key).agg(latest_values.alias("newest"))
        return latest_df.select(self.key, "newest.*").select(self.schema.names)
