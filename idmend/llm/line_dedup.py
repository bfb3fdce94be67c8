"""Deduplicate runs of consecutive lines across the corpus.

Every sliding window of three lines is hashed. The first occurrence of a window, ordered by `doc_id` and
line number, is kept. Later occurrences are removed, including those in the same document. Lines are split
on line feeds and trimmed of spaces, tabs and carriage returns before comparison. Blank lines are excluded
from windows, and are removed only when they fall inside a removed window. Texts shorter than one window
are unchanged. See `corpus` for input handling rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.llm.corpus import deduplicate_by_id, select_texts, sanitize_text
from idmend.llm.words import map_sliding_windows
from idmend.operators.joins import lookup
from idmend.sources import scratch

WINDOW_LINES = 3
_TRIM_CHARACTERS = " \t\r"


def repeated_line_spans(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return the spans to remove, as `doc_id` and zero-based `first_line` and `last_line`.

    Overlapping and adjacent spans are merged. Only hashes are shuffled. Duplicate windows are
    aggregated map-side before the first shuffle, and are salted in the join.
    """
    windows = scratch.stage(_hash_line_windows(select_texts(documents), window_lines))
    position = F.struct("doc_id", "first_line")
    hash_columns = ["high_hash", "low_hash"]
    window_counts = windows.groupBy(hash_columns).agg(
        F.min(position).alias("original"), F.count("*").alias("n_copies")
    )
    duplicate_hashes = window_counts.filter(F.col("n_copies") > 1).drop("n_copies")
    duplicate_windows = lookup(
        windows,
        duplicate_hashes,
        hash_columns,
        "left_semi",
        where=position != F.col("original"),
    )

    window_spec = Window.partitionBy("doc_id").orderBy("first_line")
    continues_span = F.col("first_line") <= F.lag("last_line").over(window_spec) + 1
    return (
        duplicate_windows.withColumn(
            "opens_span", F.when(continues_span, 0).otherwise(1)
        )
        .withColumn("span", F.sum("opens_span").over(window_spec))
        .groupBy("doc_id", "span")
        .agg(
            F.min("first_line").alias("first_line"),
            F.max("last_line").alias("last_line"),
        )
        .drop("span")
    )


def deduplicate_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Return each document's `doc_id`, remaining `text`, original `n_lines` (0 if empty), `n_removed` and removed `spans`."""
    texts = select_texts(documents).join(
        _spans_per_document(documents, window_lines), "doc_id", "left"
    )
    spans = F.coalesce("spans", F.array())
    n_removed = F.aggregate(
        spans,
        F.lit(0),
        lambda total, span: total + span["last_line"] - span["first_line"] + 1,
    )
    return texts.withColumn("lines", F.split("text", "\n")).select(
        "doc_id",
        F.when(F.col("spans").isNull(), F.col("text"))
        .otherwise(_remaining_text())
        .alias("text"),
        F.when(F.col("text") == "", 0)
        .otherwise(F.size("lines"))
        .cast("long")
        .alias("n_lines"),
        n_removed.cast("long").alias("n_removed"),
        spans.alias("spans"),
    )


def drop_repeated_lines(
    documents: DataFrame, window_lines: int = WINDOW_LINES
) -> DataFrame:
    """Remove repeated lines, keeping the same columns. Documents that become blank as a result are dropped.

    If an `n_chars` column exists, it is recomputed for each modified text.
    """
    row_structs = deduplicate_by_id(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    rows_with_spans = row_structs.join(
        _spans_per_document(documents, window_lines), "doc_id", "left"
    )
    is_unchanged = F.col("spans").isNull()
    updated_row = F.col("row").withField("text", F.col("rest"))
    if "n_chars" in documents.columns:
        updated_row = updated_row.withField(
            "n_chars", F.length("rest").cast(documents.schema["n_chars"].dataType)
        )
    return (
        rows_with_spans.withColumn(
            "lines", F.when(~is_unchanged, F.split(sanitize_text("row.text"), "\n"))
        )
        .withColumn("rest", _remaining_text())
        .filter(is_unchanged | (F.btrim("rest", F.lit(_TRIM_CHARACTERS + "\n")) != ""))
        .select(F.when(is_unchanged, F.col("row")).otherwise(updated_row).alias("row"))
        .select("row.*")
    )


def _hash_line_windows(texts: DataFrame, window_lines: int) -> DataFrame:
    """Hash each window of non-blank lines to 128 bits, so collisions are negligible even among trillions."""

    def to_indexed_line(line: Column, line_number: Column) -> Column:
        return F.struct(
            F.btrim(line, F.lit(_TRIM_CHARACTERS)).alias("content"),
            line_number.alias("number"),
        )

    def hash_window(lines: Column) -> Column:
        return F.struct(
            F.xxhash64(F.lit(0), lines["content"]).alias("high_hash"),
            F.xxhash64(F.lit(1), lines["content"]).alias("low_hash"),
            lines[0]["number"].alias("first_line"),
            lines[window_lines - 1]["number"].alias("last_line"),
        )

    non_blank_lines = F.filter(
        F.transform(F.split("text", "\n"), to_indexed_line),
        lambda line: line["content"] != "",
    )
    lines = texts.select("doc_id", non_blank_lines.alias("lines"))
    return lines.select(
        "doc_id", F.inline(map_sliding_windows("lines", window_lines, hash_window))
    )


def _spans_per_document(documents: DataFrame, window_lines: int) -> DataFrame:
    sorted_spans = F.array_sort(F.collect_list(F.struct("first_line", "last_line")))
    return scratch.stage(
        repeated_line_spans(documents, window_lines)
        .groupBy("doc_id")
        .agg(sorted_spans.alias("spans"))
    )


def _remaining_text() -> Column:
    """Rebuild the text from the `lines` that fall outside the `spans`."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform("spans", lambda span: span["last_line"] + 1)
    )
    stops = F.concat(F.col("spans.first_line"), F.array(F.size("lines")))
    retained_slices = F.zip_with(
        starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
    )
    return F.array_join(F.flatten(retained_slices), "\n")
