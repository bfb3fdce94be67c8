"""Test license scanning against a brute-force word-by-word search."""

import pytest

from idmend.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from idmend.llm.licenses import (
    MAX_TEMPLATE_CHARACTERS,
    find_license_spans,
    find_ngram_hits,
    scan_licenses,
)
from idmend.llm.queries import license_scan
from idmend.llm.words import tokenize_words
from idmend.sources import scratch
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
    tokenize,
)

LICENSE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}
MIT_WORDS = tokenize(
    next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit")
)
EDITED_MIT = " ".join(
    [
        *MIT_WORDS[:15],
        "two",
        "more",
        *MIT_WORDS[15:30],
        *MIT_WORDS[33:50],
        "changed",
        *MIT_WORDS[51:],
    ]
)
LICENSE_ROWS = [
    (5001, "MIT-license mit LICENSE,\nApache  License"),
    (5002, "mit licensed general public, license"),
    (5003, "MİT license; submit license; general license"),
    (5004, f"{generate_text(1, 40)} {EDITED_MIT} {generate_text(2, 40)}"),
    (5005, " ".join(MIT_WORDS[:20])),
    (5006, "Licensed under CC BY-NC 4.0. All rights reserved."),
    (5007, "mit license " * 3000),
    (5008, "mit"),
]


@pytest.fixture(scope="module")
def scanned(spark, tmp_path_factory, sample_rows):
    documents_df = make_corpus_df(spark, [*sample_rows, *EDGE_CASE_ROWS, *LICENSE_ROWS])
    return collect_by_id(
        license_scan(
            spark,
            write_tables(tmp_path_factory.mktemp("licenses"), documents=documents_df),
        )
    )


def test_finds_all_occurrences_of_base_license_names(scanned, sample_rows):
    texts = expected_texts_by_id([*sample_rows, *EDGE_CASE_ROWS, *LICENSE_ROWS])
    assert scanned.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = tokenize(text), scanned[doc_id]
        phrases = (
            (start, tuple(words[start : start + size]))
            for start in range(len(words))
            for size in (2, 3)
        )
        matches = {
            start: LICENSE_NAMES[phrase]
            for start, phrase in phrases
            if phrase in LICENSE_NAMES
        }
        expected = (
            len(words),
            len(matches),
            min(matches, default=None),
            max(matches, default=None),
        )
        assert (
            row["n_words"],
            row["n_base"],
            row["first_word"],
            row["last_word"],
        ) == expected
        assert row["base_labels"] == ",".join(sorted(set(matches.values())))
        assert set(matches.values()) <= set(row["labels"].split(","))
        assert 0 <= row["score"] <= 1 and (row["score"] > 0) == bool(row["labels"])


def test_detects_edited_notice_but_not_fragment(scanned):
    assert scanned[5004]["labels"] == "mit" and 0.6 < scanned[5004]["score"] < 1
    assert scanned[5005]["labels"] == ""
    assert scanned[5006]["labels"] == "all-rights-reserved,cc-by-nc"


def test_merges_only_nearby_diagonals_into_one_span(spark, salted):
    templates = [
        LicenseTemplate("mit", " ".join(MIT_WORDS)),
        LicenseTemplate("short", "Kept", exact=True),
        LicenseTemplate("none", "?"),
    ]
    n_edited = len(EDITED_MIT.split())
    spans_df = find_license_spans(
        make_corpus_df(spark, [(1, f"kept {EDITED_MIT} {' '.join(MIT_WORDS)}")]),
        templates,
    )
    assert sorted(collect_rows(spans_df, "first_word", "last_word", "label")) == [
        (0, 0, "short"),
        (1, n_edited, "mit"),
        (n_edited + 1, n_edited + len(MIT_WORDS), "mit"),
    ]


def test_candidates_from_single_repeated_ngram_fail_verification(spark):
    repetitive_template = LicenseTemplate(
        "stutter", "so so so so so and then some other words follow"
    )
    assert find_license_spans(
        make_corpus_df(spark, [(1, "so " * 50)]), [repetitive_template]
    ).isEmpty()


def test_word_count_does_not_rescan_text_column(spark):
    plan = get_query_plan(
        scan_licenses(scratch.stage(make_corpus_df(spark, LICENSE_ROWS)))
    )
    # The only remaining scan of the text column is for candidate verification.
    assert (
        sum(
            line.startswith("ReadSchema") and "text:" in line
            for line in plan.splitlines()
        )
        == 1
    )


def test_ngram_hashing_avoids_higher_order_functions(spark):
    plan = get_query_plan(
        find_ngram_hits(scratch.stage(make_corpus_df(spark, LICENSE_ROWS)))
    )
    assert "xxhash64" in plan and "lambdafunction" not in plan


def test_counts_short_trailing_ngrams_once_and_retains_edge_case_rows(spark):
    templates = [
        LicenseTemplate(text, text, exact=True) for text in ("c", "b c", "a b c")
    ]
    rows = [
        (1, "A b C"),
        (2, "c"),
        (2, "c"),
        (3, None),
        (4, ""),
        (5, "?"),
        (6, "a b"),
        (None, "c"),
    ]
    results_by_id = collect_by_id(scan_licenses(make_corpus_df(spark, rows), templates))
    actual = {
        doc_id: (row["n_words"], [span["label"] for span in row["spans"]])
        for doc_id, row in results_by_id.items()
    }
    assert actual == {
        1: (3, ["a b c", "b c", "c"]),
        2: (1, ["c"]),
        3: (0, []),
        4: (0, []),
        5: (0, []),
        6: (2, []),
    }


def test_word_separators_and_lowercasing_are_ascii_only(spark):
    rows = [
        (codepoint, f"I{chr(codepoint)}Z")
        for codepoint in [*range(400), 0x212A, 0x2028, 0x1F600]
    ]
    tokenized_df = make_corpus_df(spark, rows).select("doc_id", tokenize_words("text"))
    assert dict(collect_rows(tokenized_df)) == {
        codepoint: tokenize(text) for codepoint, text in rows
    }


def test_rejects_templates_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="at most"):
        find_license_spans(
            make_corpus_df(spark, []),
            [LicenseTemplate("huge", "x" * (MAX_TEMPLATE_CHARACTERS + 1))],
        )
