"""Spark plan size estimates, used to skip optimizations that only help large inputs. They never affect results."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame


def estimate_size_bytes(df: DataFrame) -> int:
    """Estimate the size of `df` from file sizes without running a job. Greatly overestimates after a join."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def is_broadcastable(df: DataFrame, max_bytes: float = math.inf) -> bool:
    """Return whether the estimated size of `df` is within both the auto-broadcast threshold and `max_bytes`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= min(max_bytes, threshold)
