"""Broadcast and Spark configuration helpers for sending objects and rows to Python workers."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _PickleByValue:
    """Pickles a value with its class definitions, for executors that don't have this package installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast `value`. Each Python worker deserializes it once and reuses it, with its caches, across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def limit_arrow_batch_bytes(
    spark: SparkSession, n_bytes: int = 3_000_000
) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches sent to Python to about `n_bytes`, unless the session already sets a limit.

    With Spark's 64 MB default, each task holds several times that amount outside the executor heap.
    """
    return _temporary_conf_default(spark, BATCH_BYTES_SETTING, n_bytes)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Have Spark delete shuffle files as soon as each write finishes, unless the session is configured otherwise.

    By default they remain until garbage collection, so files from many passes accumulate and fill the disks.
    """
    return _temporary_conf_default(spark, SHUFFLE_CLEANUP_SETTING, True)


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, setting: str, value: int | bool
) -> Iterator[None]:
    was_unset = spark.conf.get(setting, None) is None
    if was_unset:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(setting)
