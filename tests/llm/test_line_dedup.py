"""Test line deduplication against a sequential reference implementation."""

import random

import pytest
from pyspark.sql import functions as F

from idmend.llm.line_dedup import (
    deduplicate_lines,
    drop_repeated_lines,
    repeated_line_spans,
)
from tests.helpers import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus_df, expected_texts_by_id


def reference_line_dedup(texts, window_size):
    seen = set()
    for doc_id, text in texts.items():
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank) - window_size + 1):
            line_numbers, window = zip(*non_blank[start : start + window_size])
            if window in seen:
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(window)
        deduped_text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
        yield doc_id, deduped_text, len(lines) if text else 0, len(removed)


@pytest.mark.parametrize("size", [1, 3])
def test_matches_sequential_reference(spark, salted, sample_rows, size):
    rng = random.Random(2)
    lines = ["a", "b", " a\r", "ab", "", "  ", "é", "c", "d", "e", "f"]
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *[(5000 + n, "\n".join(rng.choices(lines, k=n % 12))) for n in range(300)],
    ]
    deduped_df = deduplicate_lines(make_corpus_df(spark, rows), size).drop("spans")
    assert sorted(collect_rows(deduped_df)) == list(
        reference_line_dedup(expected_texts_by_id(rows), size)
    )


def test_merges_overlapping_and_adjacent_windows_into_one_span(spark):
    rows = [
        (1, "a\nb\nc\nd"),
        (2, "x\ny\nz"),
        (3, "new\na\nb\n\nc\nd\nx\ny\nz\nown\nx\ny\nz"),
    ]
    rows += [(4, "ab\nc\nd"), (5, "q\n" * 6)]
    assert sorted(collect_rows(repeated_line_spans(make_corpus_df(spark, rows)))) == [
        (3, 1, 8),
        (3, 10, 12),
        (5, 1, 5),
    ]


def test_preserves_schema_and_drops_only_documents_emptied_by_deduplication(spark):
    rows = [
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "a\nb\nc\nöwn"),
        (4, None),
        (5, ""),
        (5, ""),
        (None, "x"),
    ]
    documents_df = make_corpus_df(spark, rows).withColumn(
        "n_chars", F.lit(99).cast("long")
    )
    deduped_df = drop_repeated_lines(documents_df)
    assert deduped_df.dtypes == documents_df.dtypes
    assert sorted(collect_rows(deduped_df, "doc_id", "text", "n_chars", "spans")) == [
        (1, "a\nb\nc", 99, "extra"),
        (3, "öwn", 3, "extra"),
        (4, None, 99, "extra"),
        (5, "", 99, "extra"),
    ]
