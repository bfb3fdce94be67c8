"""Test that sequence packing preserves all tokens, respects all limits and fills sequences efficiently."""

import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from idmend.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    pack_examples,
    assign_chunks_to_sequences,
)
from idmend.llm.queries import sequence_packing
from tests.helpers import collect_multiset, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
)

SIZES_SCHEMA = "doc_id long, begin long, length long, n_loss long"


def group_pieces(chunks, group_key, offset_key):
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_key]):
        groups[chunk[group_key]].append(chunk)
    for group in groups.values():
        assert [chunk[offset_key] for chunk in group] == [
            0,
            *accumulate(chunk["length"] for chunk in group[:-1]),
        ]
    return groups


def make_sizes_df(spark, sizes):
    df = make_corpus_df(
        spark, [(n, 0, *size) for n, size in enumerate(sizes)], SIZES_SCHEMA
    )
    return df.withColumn("start", df.begin)


def test_assigns_each_token_to_one_chunk_and_fills_sequences(
    spark, tmp_path, sample_rows, plain_ids
):
    rows = [*sample_rows, *EDGE_CASE_ROWS]
    chunks = (
        sequence_packing(
            spark, write_tables(tmp_path, documents=make_corpus_df(spark, rows))
        )
        .toArrow()
        .to_pylist()
    )
    texts = expected_texts_by_id(rows)
    chunks_by_doc = group_pieces(chunks, "doc_id", "start")
    assert chunks_by_doc.keys() == texts.keys()
    for doc_id, doc_chunks in chunks_by_doc.items():
        ids = np.array(plain_ids(texts[doc_id]), "<u4")
        assert sum(chunk["length"] for chunk in doc_chunks) == len(ids) and len(
            doc_chunks
        ) == -(-len(ids) // 4096)
        for chunk in doc_chunks:
            assert chunk["doc_tokens"] == len(ids)
            assert chunk["ids_crc32"] == zlib.crc32(
                ids[chunk["start"] :][: chunk["length"]]
            )

    sizes = [
        sum(chunk["length"] for chunk in group)
        for group in group_pieces(chunks, "sequence_id", "offset").values()
    ]
    assert max(sizes) <= 4096 and sum(sizes) > 0.99 * 4096 * len(sizes)


def test_instruction_packing_respects_all_limits_and_preserves_loss_masks(
    spark, encoder, plain_ids
):
    rng = random.Random(1)
    limits = SequenceLimits(tokens=128, segments=3, loss_tokens=48)
    # Prompts and answers are synthetic.
    rows = [
        (n, generate_text(n, rng.randint(1, 40)), generate_text(-n, rng.randint(1, 15)))
        for n in range(80)
    ] + [(99, None, None)]
    examples_df = make_corpus_df(
        spark, rows, "doc_id long, question string, text string"
    )
    sequences_df = assemble_sequences(
        pack_examples(examples_df, encoder, limits, "question", pool_pieces=50)
    )

    actual = defaultdict(dict)
    for sequence in sequences_df.toArrow().to_pylist():
        ids, segments = (
            np.frombuffer(sequence["ids"], "<u4").tolist(),
            sequence["segments"],
        )
        assert (
            len(ids) <= 128
            and len(segments) <= 3
            and sum(segment["n_loss"] for segment in segments) <= 48
        )
        for segment in segments:
            for pos in range(segment["length"]):
                is_loss_token = pos >= segment["length"] - segment["n_loss"]
                actual[segment["doc_id"]][segment["start"] + pos] = (
                    ids[segment["offset"] + pos],
                    is_loss_token,
                )
    for doc_id, prompt, answer in rows:
        expected = [(n, False) for n in plain_ids(prompt or "")[:-1]] + [
            (n, True) for n in plain_ids(answer or "")
        ]
        assert actual[doc_id] == dict(enumerate(expected))


def test_packs_examples_constrained_by_different_limits_together(spark):
    # Packing by token count alone would pair the two short examples and exceed the loss token limit.
    assignments_df = assign_chunks_to_sequences(
        make_sizes_df(spark, [(60, 5), (60, 5), (40, 40), (40, 40)]),
        SequenceLimits(100, 8, 50),
    )
    assert sorted(collect_rows(assignments_df, "sequence_id", "doc_id")) == [
        (0, 0),
        (0, 2),
        (1, 1),
        (1, 3),
    ]


def test_assignment_of_equal_sized_chunks_is_independent_of_partitioning(spark):
    chunks_df = make_sizes_df(spark, [(30, 30)] * 300)
    assignments = [
        collect_multiset(
            assign_chunks_to_sequences(df, SequenceLimits(100, 8, 100), 64)
        )
        for df in (chunks_df, chunks_df.repartition(7))
    ]
    assert assignments[0] == assignments[1]


def test_rejects_invalid_limits_and_oversized_chunks(spark):
    with pytest.raises(ValueError, match="at least 1"):
        SequenceLimits(segments=0)
    with pytest.raises(Exception, match="exceeds the limits"):
        assign_chunks_to_sequences(
            make_sizes_df(spark, [(101, 1)]), SequenceLimits(100, 8, 100)
        ).collect()
