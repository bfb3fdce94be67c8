"""Test SimHash clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from idmend.llm.queries import simhash_classes
from idmend.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
    simhash_fingerprints,
)
from tests.helpers import collect_rows, session_settings, values
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
    tokenize,
)


def reference_simhash(text):
    words = tokenize(text, r"[^\x20\x09-\x0D]+")
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= 4
    ]


def test_lowercasing_and_word_splitting_are_ascii_only(spark):
    texts = [
        "É İ ẞ Σ A",
        "a\xa0b\x85c\u2003d e f g h",
        "a\x1cb\x00c d\x0be\x0cf\rg",
        " \t\n",
        "",
        "w " * 200_000,
    ]
    result = simhash_fingerprints(make_corpus_df(spark, list(enumerate(texts))))
    assert [value % 2**64 for _, value in sorted(collect_rows(result))] == [
        reference_simhash(text) for text in texts
    ]


def test_single_shingle_fingerprint_matches_sql_xxhash64(spark):
    documents = make_corpus_df(
        spark, [(1, "one"), (2, "é 字"), (3, "four words are " + "long" * 20)]
    )
    assert sorted(collect_rows(simhash_fingerprints(documents))) == sorted(
        collect_rows(documents.selectExpr("doc_id", "xxhash64(text)"))
    )


def test_fingerprints_and_clusters_match_brute_force(spark, tmp_path, sample_rows):
    base_words = generate_text("base", 600).split()
    sliding_window_rows = [
        (5000 + n, " ".join(base_words[n:] + generate_text(0, 60).split()[:n]))
        for n in range(60)
    ]
    rows = [
        *sample_rows,
        *EDGE_CASE_ROWS,
        *sliding_window_rows,
        (6000, "A b"),
        (6001, "a\tB"),
        (6002, "one two three four five"),
    ]
    fingerprints = {
        doc_id: reference_simhash(text)
        for doc_id, text in expected_texts_by_id(rows).items()
    }
    components = find_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    result = simhash_classes(
        spark, write_tables(tmp_path, documents=make_corpus_df(spark, rows))
    )
    assert sorted(collect_rows(result)) == [
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_masks_cover_all_differences_within_hamming_radius(radius):
    differences = np.array(
        [sum(bits) for bits in combinations([1 << bit for bit in range(64)], radius)],
        np.uint64,
    )
    assert np.any(
        [differences & np.uint64(mask) == 0 for mask in covering_masks(radius)], axis=0
    ).all()


def test_refined_masks_leave_few_free_bits():
    refined_masks = [
        mask | extra_mask
        for mask in covering_masks(4)
        for extra_mask in covering_masks(4, ~mask)
    ]
    assert min(mask.bit_count() for mask in refined_masks) >= 48


@pytest.mark.parametrize("crowded_bucket", [10, 100_000])
def test_edges_preserve_connected_components_without_listing_all_pairs(
    spark, crowded_bucket
):
    rng, fingerprints = random.Random(4), set()
    for centre in (0, -1, 0x1234_5678_9ABC_DEF0):
        bit_flips = (rng.sample(range(0, 63, 2), rng.randint(0, 7)) for _ in range(400))
        fingerprints |= {centre ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        df = make_corpus_df(
            spark, [(value,) for value in fingerprints], "value long"
        ).selectExpr("value AS fingerprint")
        edges = collect_rows(find_fingerprint_edges(df, 4, crowded_bucket).distinct())
    pairs = find_near_duplicate_pairs({value: value for value in fingerprints})
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, pairs
    )
    assert crowded_bucket == 10 or len(edges) < len(pairs) / 2


def test_deduplication_keeps_lowest_doc_id_per_cluster(spark):
    rows = [
        (3, "same words"),
        (2, "Same  words"),
        (2, "Same  words"),
        (5, None),
        (6, ""),
        (7, "other"),
    ]
    documents = make_corpus_df(spark, rows)
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes and values(
        deduplicated, "doc_id"
    ) == [2, 5, 7]
