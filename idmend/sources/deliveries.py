"""Delivered text files, as senders drop them below `partition_date=YYYY-MM-DD` folders."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idmend.sources import files, schemas, scratch
from idmend.sources.frames import literal_frame
from idmend.sources.tables import DAY_FOLDER_PREFIX, list_day_partitions

_DELIVERY_PATH_PATTERN = rf"(?s).*/{DAY_FOLDER_PREFIX}([\d-]+)/(.+)"


def read_delivered_lines(
    spark: SparkSession, path: str, days: Iterable[date]
) -> DataFrame:
    """Read every line delivered for `days`, with its `line_no` and its file path relative to the partition.

    Large files are split into blocks read by separate tasks. Each task numbers its own lines, which are
    then offset by the line counts of the preceding blocks. Spark silently skips names that start with a
    dot or an underscore, so any such name other than the `_SUCCESS` marker raises a ValueError.
    """
    partition_dirs = list_day_partitions(spark, path, days)
    if not partition_dirs:
        return literal_frame(spark, [], schemas.LANDING_LINES)
    if hidden := [
        entry
        for directory in partition_dirs.values()
        for entry in _hidden_paths(spark, directory)
    ]:
        raise ValueError(
            f"Rename these deliveries so that they can be read: {', '.join(hidden)}"
        )
    lines = scratch.stage(
        spark.read.text(list(partition_dirs.values()), recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("url"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line_text"),
        )
    )
    last_line_no = F.sum("n_lines").over(Window.partitionBy("url").orderBy("block"))
    # Escape literal plus signs so that url_decode doesn't turn them into spaces.
    file_path = F.url_decode(F.replace("url", F.lit("+"), F.lit("%2B")))
    block_offsets = scratch.stage(
        lines.groupBy("url", "block")
        .agg(F.max("place").alias("last_place"), F.count("*").alias("n_lines"))
        .select(
            "url",
            "block",
            F.regexp_extract(file_path, _DELIVERY_PATH_PATTERN, 1)
            .cast("date")
            .alias("partition_date"),
            F.regexp_extract(file_path, _DELIVERY_PATH_PATTERN, 2).alias(
                "source_file_name"
            ),
            (last_line_no - F.col("last_place")).alias("offset"),
        )
    )
    numbered = lines.join(block_offsets, ["url", "block"]).withColumn(
        "line_no", F.col("place") + F.col("offset")
    )
    return numbered.select(schemas.LANDING_LINES.names)


def _hidden_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    dir_glob = directory
    while files.any_match(spark, f"{dir_glob}/*"):
        yield from (
            path
            for path in files.glob_paths(spark, f"{dir_glob}/[._]*")
            if not path.endswith("/_SUCCESS")
        )
        dir_glob += "/*"
