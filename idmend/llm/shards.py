"""Utilities for writing a table as deterministic, numbered shard files sorted by id.

Each task writes to a temporary file and renames it on completion. Task retries are idempotent: they
write the same bytes under the same name. The manifest is written last and readers only use the files
it lists, so a folder without a manifest is not a dataset. Folders can be on any file system that both
Spark and PyArrow can access from every node.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.sources import files

MANIFEST = "manifest.jsonl"
TEMPORARY_PREFIX = "_unfinished-"
RANGE_BYTES = 16_000_000
# Cap on the number of ranges, which limits the id sample to 13 MB. Ranges grow beyond `RANGE_BYTES` if needed.
MAX_RANGES = 50_000
SAMPLED_IDS_PER_RANGE = 32


@dataclass(frozen=True)
class DatasetFolder:
    """A dataset folder, identified by a fully qualified URI that is valid on every node."""

    uri: str

    @contextmanager
    def commit(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file, and rename the file to `name` only on success."""
        file_system, path = fs.FileSystem.from_uri(self.uri)
        temp_path = f"{path}/{TEMPORARY_PREFIX}{uuid.uuid4().hex}"
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            yield stream
        file_system.move(temp_path, f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access, using a memory map for local files and range reads otherwise."""
        file_system, path = fs.FileSystem.from_uri(self.uri)
        opener = (
            pa.memory_map
            if isinstance(file_system, fs.LocalFileSystem)
            else file_system.open_input_file
        )
        return opener(f"{path}/{name}")

    def publish(self, entries: Sequence[dict]) -> None:
        with self.commit(MANIFEST) as manifest:
            manifest.write(
                "".join(json.dumps(entry) + "\n" for entry in entries).encode()
            )


def resolve_folder(spark: SparkSession, path: str) -> DatasetFolder:
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    return DatasetFolder(
        file_system.makeQualified(hadoop_path)
        .toUri()
        .toASCIIString()
        .replace("s3a://", "s3://", 1)
    )


def create_folder(spark: SparkSession, path: str) -> DatasetFolder:
    """Create a dataset folder. If `path` is not empty, raise `FileExistsError` without modifying it."""
    if files.child_names(spark, path):
        raise FileExistsError(f"{path} is not empty.")
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)
    return resolve_folder(spark, path)


def read_manifest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the manifest into a DataFrame with one entry per partition."""
    manifest_df = spark.read.schema(f"number int, {schema}").json(
        f"{path}/{MANIFEST}", mode="FAILFAST"
    )
    return manifest_df.repartitionById(max(manifest_df.count(), 1), "number")


def compute_range_boundaries(
    sizes_df: DataFrame, range_bytes: int = RANGE_BYTES
) -> list[int]:
    """Return the boundary ids that split (`id`, `n_bytes`) rows into ranges of about `range_bytes`.

    Spark's range partitioner samples differently on each run. This samples by a hash of the id, with
    probability proportional to row size, so the boundaries are deterministic.
    """
    total_bytes = sizes_df.agg(F.sum("n_bytes")).first()[0] or 0
    range_bytes = max(range_bytes, total_bytes // MAX_RANGES)
    stride = max(range_bytes // SAMPLED_IDS_PER_RANGE, 1)
    sample = (
        sizes_df.filter(F.pmod(F.xxhash64("id"), F.lit(stride)) < F.col("n_bytes"))
        .toArrow()
        .sort_by("id")
    )
    sample_weights = np.maximum(sample["n_bytes"].to_numpy().astype(np.int64), stride)
    range_ids = (np.cumsum(sample_weights) - sample_weights) // range_bytes
    return sample["id"].to_numpy()[np.flatnonzero(np.diff(range_ids)) + 1].tolist()


def range_partition_and_sort(
    df: DataFrame, boundaries: Sequence[int], key: str, *secondary_keys: str
) -> DataFrame:
    """Range-partition by `key` and sort within partitions, adding the partition index as `range_no`."""
    boundary_array = F.from_json(F.lit(json.dumps(list(boundaries))), "array<long>")
    binary_search_steps = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length() + 1))]
    )
    range_id = F.aggregate(
        binary_search_steps,
        F.lit(0),
        lambda low, step: F.when(
            F.try_element_at(boundary_array, low + step) <= F.col(key), low + step
        ).otherwise(low),
    )
    with_range_df = df.withColumn("range_no", range_id)
    return with_range_df.repartitionById(
        len(boundaries) + 1, "range_no"
    ).sortWithinPartitions(key, *secondary_keys)
