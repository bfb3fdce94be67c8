"""Hash buckets as a sort order for Parquet files, so that a lookup of a few keys reads only a few pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_BUCKETS = 4096
# Buckets this close are read as one range, which bounds the length of the filter.
MIN_GAP_BUCKETS = 8


def bucket_id(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(N_BUCKETS)).alias("bucket")


def build_bucket_filter(rows: DataFrame, key: str) -> Column:
    """A filter on the stored column `bucket` that passes every `key` of `rows`. It takes one job over `rows`."""
    buckets = sorted(
        bucket for (bucket,) in rows.select(bucket_id(key)).distinct().collect()
    )
    return F.expr(_build_range_predicate(_bucket_ranges(buckets)))


def _bucket_ranges(buckets: list[int]) -> list[list[int]]:
    ranges = []
    for bucket in buckets:
        if ranges and bucket - ranges[-1][1] <= MIN_GAP_BUCKETS:
            ranges[-1][1] = bucket
        else:
            ranges.append([bucket, bucket])
    return ranges


def _build_range_predicate(ranges: list[list[int]]) -> str:
    """A balanced tree of comparisons. Parquet skips pages by those, but only coarsely by a list of values."""
    if len(ranges) > 1:
        return f"({_build_range_predicate(ranges[: len(ranges) // 2])} OR {_build_range_predicate(ranges[len(ranges) // 2 :])})"
    return (
        f"(bucket >= {ranges[0][0]} AND bucket <= {ranges[0][1]})"
        if ranges
        else "false"
    )
