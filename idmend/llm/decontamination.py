"""Detect and remove documents that contain benchmark passages. See `corpus` for input handling rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.llm.corpus import exclude_documents
from idmend.llm.phrase_index import build_index, indexed_documents, search_phrases
from idmend.sources import scratch

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is covered by an exact match.
WORDS_PER_HIT = 20
SLOP = 2


def measure_contamination(
    index: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `contaminated`, `item_ids` and `near_item_ids` per indexed document.

    `n_hit` counts the words covered by an exact match of a benchmark window, and `item_ids` lists the items
    with such a match. `near_item_ids` lists items with only proximity matches, which are for review and do not
    affect `contaminated`. Items with a null id count towards `n_hit` but appear in neither list. A text with no
    words is never contaminated.
    """
    is_exact = F.col("exact")
    hit_spans = F.array_sort(
        F.collect_set(F.when(is_exact, F.struct("first_word", "last_word")))
    )
    matches = (
        search_phrases(index, benchmark, window_words, slop)
        .groupBy("doc_id")
        .agg(
            _count_covered_words(hit_spans).alias("n_hit"),
            F.collect_set(F.when(is_exact, F.col("item_id"))).alias("exact_ids"),
            F.collect_set("item_id").alias("all_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    return (
        indexed_documents(index)
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            ((n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words"))).alias(
                "contaminated"
            ),
            F.coalesce(F.array_sort("exact_ids"), F.array()).alias("item_ids"),
            F.coalesce(
                F.array_sort(F.array_except("all_ids", "exact_ids")), F.array()
            ).alias("near_item_ids"),
        )
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Run `measure_contamination` on a temporary index that is deleted afterwards."""
    with scratch.ScratchWorkspace(documents.sparkSession, "phrase-index") as workspace:
        index = build_index(documents, workspace.folder)
        return scratch.stage(
            measure_contamination(index, benchmark, window_words, slop)
        )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the uncontaminated documents, with their columns unchanged."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, window_words, slop=0).filter(
            "contaminated"
        ),
    )


def _count_covered_words(sorted_spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        stop = F.greatest(acc["stop"], span["last_word"] + 1)
        n_new_words = stop - F.greatest(acc["stop"], span["first_word"])
        return F.struct(
            (acc["n_words"] + n_new_words).alias("n_words"), stop.alias("stop")
        )

    zero = F.lit(0).cast("long")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("n_words"), zero.alias("stop")), merge_span
    )["n_words"]
