"""Global row numbering without moving all rows to a single partition."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame

_OFFSETS = schemas.build_schema(_partition=schemas.LONG, _offset=schemas.LONG)


def number_rows(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame as `output_col`.

    Each partition numbers its own rows, offset by the row count of the preceding partitions. The
    checkpoint fixes the partitioning, so the counts remain valid if a task is retried.
    """
    indexed = scratch.checkpoint(
        sorted_df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partitions = sorted(
        indexed.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    start_numbers = accumulate((size for _, _, size in partitions), initial=1)
    offsets = [
        (partition, start - min_id)
        for (partition, min_id, _), start in zip(partitions, start_numbers)
    ]
    # Safe to broadcast: there is only one row per shuffle partition.
    offsets_df = F.broadcast(literal_frame(sorted_df.sparkSession, offsets, _OFFSETS))
    return indexed.join(offsets_df, "_partition").select(
        *sorted_df.columns, (F.col("_place") + F.col("_offset")).alias(output_col)
    )
