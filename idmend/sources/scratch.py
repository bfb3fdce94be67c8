"""Scratch storage for intermediate results in the cluster's shared checkpoint directory.

Unlike cached blocks, data stored here survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from idmend.session import is_local
from idmend.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Large values do not benefit from dictionary encoding, and small row groups limit read and write memory.
BULKY_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(32 * 2**20),
}

_run_folders: dict[str | None, str] = {}
_job_folder: ContextVar[str | None] = ContextVar("job_folder", default=None)


def get_run_folder(spark: SparkSession) -> str:
    """A folder that this run makes for itself below `spark.checkpoint.dir`, and removes when it ends.

    Only a local session may fall back to a temporary folder: executors on other machines could
    not reach it.
    """
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if not shared_dir and not is_local(spark.sparkContext.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    if shared_dir not in _run_folders:
        folder = (
            f"{shared_dir}/idmend-{uuid.uuid4().hex}"
            if shared_dir
            else f"file:{tempfile.mkdtemp(prefix='idmend-')}"
        )
        fs, hadoop_path = files.get_fs_and_path(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _run_folders.setdefault(shared_dir, folder)
    return _run_folders[shared_dir]


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory of the current job or run."""
    return f"{_job_folder.get() or get_run_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def stage(
    rows: DataFrame, folder: str | None = None, *, bulky: bool = False
) -> DataFrame:
    """Materialize `rows` as Parquet and read the result back.

    This truncates the lineage and, unlike a checkpoint, gives downstream plans accurate size
    statistics and column pruning. Set `bulky` for rows with large string or binary values.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_scratch_path(spark, "stage")
    )
    rows.write.options(**(BULKY_OPTIONS if bulky else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`. Use instead of `stage` when partitioning and order must be preserved."""
    context = rows.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(get_run_folder(rows.sparkSession))
    return rows.checkpoint()


class ScratchWorkspace:
    """A scratch directory for temporary tables that is deleted when the `with` block exits.

    On error, all of the run's scratch tables are retained even after the run ends, as they may hold
    the only complete copy of a partition that was being overwritten.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self.folder = new_scratch_path(spark, purpose)

    def stage(self, rows: DataFrame) -> DataFrame:
        return stage(rows, self.folder)

    def __enter__(self) -> ScratchWorkspace:
        return self

    def __exit__(self, kind, error, traceback) -> None:
        if error is None:
            fs, hadoop_path = files.get_fs_and_path(self._spark, self.folder)
            fs.delete(hadoop_path, True)
        else:
            run_folder = get_run_folder(self._spark)
            fs, hadoop_path = files.get_fs_and_path(self._spark, run_folder)
            fs.cancelDeleteOnExit(hadoop_path)
            error.add_note(f"Staged rows are kept in {run_folder}")


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Scope all tables staged inside the block to a single `ScratchWorkspace`.

    Otherwise staged tables are retained until the run ends, because they back the DataFrames that jobs return.
    """
    with ScratchWorkspace(spark, "job") as workspace:
        token = _job_folder.set(workspace.folder)
        try:
            yield
        finally:
            _job_folder.reset(token)
