"""Run a streaming query until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from idmend.session import is_local

# Late rows are never dropped, so state never expires and must be stored on disk rather than on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_settings_lock = Lock()


def process_available_batches(
    stream_df: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since `checkpoint` with `handle_batch`, then stop.

    After a failure, the last micro-batch is replayed with the same rows and batch ID, so `handle_batch`
    must be idempotent.
    """
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    with _state_store_defaults(stream_df.sparkSession):
        query = writer.foreachBatch(handle_batch).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply any unset `STATE_STORE_SETTINGS`. A query copies the session config when it starts."""
    settings = dict(STATE_STORE_SETTINGS)
    sc = spark.sparkContext
    if is_local(sc.master):
        # Each partition has its own state store, and Spark's default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(sc.defaultParallelism)
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
