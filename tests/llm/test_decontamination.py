"""Test phrase search against a brute-force scan of every position."""

import hashlib
import random
from collections import defaultdict

import pyarrow.parquet as pq

from idmend.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    measure_contamination,
)
from idmend.llm.phrase_index import build_index, search_phrases
from idmend.llm.queries import benchmark_contamination
from tests.helpers import collect_rows, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
    tokenize,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(rows, items, ngram_size):
    """Yield each document's ID, word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + ngram_size])].add(item_id)
    lengths = set(map(len, item_ids_by_ngram))
    for doc_id, text in expected_texts_by_id(rows).items():
        words, matched_positions, matched_items = tokenize(text), set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_items |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), matched_items


def test_report_matches_brute_force_scan(spark, tmp_path, sample_dir, sample_rows):
    items = [
        tuple(item.values())
        for item in pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    ]
    items += [
        (100, None),
        (101, "?"),
        (102, "Comes, TWICE"),
        (102, "Comes, TWICE"),
        (9, "row that"),
        (None, "huge id"),
    ]
    rows = [*sample_rows, *EDGE_CASE_ROWS]
    data_dir = write_tables(
        tmp_path,
        documents=make_corpus_df(spark, rows),
        benchmark=make_corpus_df(spark, items, ITEMS_SCHEMA),
    )

    def hash_item_ids(item_ids):
        return hashlib.sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest()

    assert sorted(
        collect_rows(benchmark_contamination(spark, data_dir).drop("n_near_items"))
    ) == [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hash_item_ids(item_ids),
            n_matched > 0 and 20 * n_matched >= n_words,
        )
        for doc_id, n_words, n_matched, item_ids in reference_contamination(
            rows, items, 13
        )
    ]


def test_small_segments_and_blocks_match_reference_when_all_words_are_frequent(
    spark, tmp_path
):
    rng = random.Random(6)
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(30)))) for n in range(150)]
    items = [
        (n % 17, " ".join(rng.choices("abcd", k=rng.randrange(2, 12))))
        for n in range(30)
    ]
    index = build_index(
        make_corpus_df(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    matched_positions = defaultdict(set)
    matched_items = defaultdict(set)
    matches_df = search_phrases(
        index, make_corpus_df(spark, items, ITEMS_SCHEMA), 5, slop=1, block_bytes=150
    )
    for doc_id, item_id, first, last, _ in collect_rows(matches_df.filter("exact")):
        matched_positions[doc_id].update(range(first, last + 1))
        matched_items[doc_id].add(item_id)
    assert [(len(matched_positions[n]), matched_items[n]) for n, _ in rows] == [
        row[2:] for row in reference_contamination(rows, items, 5)
    ]


def test_proximity_matches_are_reported_but_not_counted_as_contamination(
    spark, tmp_path
):
    texts = [
        "x one two three four",
        "one two y y three four",
        "one two y y y three four",
        "one two",
        "three four",
    ]
    index = build_index(
        make_corpus_df(spark, list(enumerate(texts))).coalesce(1),
        str(tmp_path / "index"),
    )
    items_df = make_corpus_df(
        spark, [("q", "one two three four")], "item_id string, text string"
    )
    assert sorted(collect_rows(search_phrases(index, items_df, 13, slop=2))) == [
        (0, "q", 1, 4, True),
        (1, "q", 0, 5, False),
    ]
    report_df = measure_contamination(index, items_df).filter("doc_id < 2")
    assert sorted(collect_rows(report_df)) == [
        (0, 5, 4, True, ["q"], []),
        (1, 6, 0, False, [], ["q"]),
    ]


def test_five_percent_contamination_threshold_is_inclusive(spark):
    passage = " ".join(f"w{n}" for n in range(13))
    rows = [
        (1, f"{generate_text(1, 247)} {passage}"),
        (2, f"{generate_text(1, 248)} {passage}"),
        (3, None),
        (3, None),
    ]
    documents_df = make_corpus_df(spark, rows)
    clean_df = drop_contaminated(
        documents_df, make_corpus_df(spark, [(1, passage)], ITEMS_SCHEMA)
    )
    assert clean_df.dtypes == documents_df.dtypes and values(clean_df, "doc_id") == [
        2,
        3,
    ]


def test_empty_benchmark_produces_no_matches(spark):
    report_df = find_contamination(
        make_corpus_df(spark, [(1, "two words"), (2, None)]),
        make_corpus_df(spark, [], ITEMS_SCHEMA),
    )
    assert sorted(collect_rows(report_df)) == [
        (1, 2, 0, False, [], []),
        (2, 0, 0, False, [], []),
    ]
