"""Input handling rules shared by all corpus operators.

- Rows with a null id are dropped, because results could not reference them.
- Rows are deduplicated by id, keeping the one with the greatest content (nulls sort lowest).
- Null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD.
- Texts are never truncated, and empty input produces an empty result.
- Operators read only the columns they specify, so other columns may have any name.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.sources import scratch

# Cache of DataFrames whose key is known to be unique, so a filter and its operator run the check only once.
_unique_keys: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Return one row per non-null id, with all columns. If few ids are duplicated, only their full rows are shuffled."""
    valid_rows = df.filter(F.col(key).isNotNull())
    duplicate_ids = (
        valid_rows.groupBy(key).count().filter(F.col("count") > 1).select(key)
    )
    if _unique_keys.get(df) == key or not duplicate_ids.count():
        _unique_keys[df] = key
        return valid_rows
    row_structs = valid_rows.select(key, F.struct("*").alias("row"))
    duplicate_ids = scratch.stage(duplicate_ids)
    sort_key = F.struct(F.col("row")[content_column], F.col("row").cast("string"))
    deduplicated = (
        row_structs.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        row_structs.join(duplicate_ids, key, "left_anti")
        .unionByName(deduplicated)
        .select("row.*")
    )


def sanitize_text(column: str = "text") -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Return the `doc_id` and sanitized `text` of each document. Neither column contains nulls."""
    return deduplicate_by_id(documents).select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `rejected`, with their columns unchanged.

    The ids are staged first so that Spark knows their size and, if they are few, avoids shuffling the texts.
    """
    rejected_ids = scratch.stage(rejected.select("doc_id"))
    row_structs = deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    return row_structs.join(rejected_ids, "doc_id", "left_anti").select("row.*")
