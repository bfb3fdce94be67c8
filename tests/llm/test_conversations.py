"""Test conversation packing against direct tokenizer output. All chat turns defined here are synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from idmend.llm.__main__ import main
from idmend.llm.conversations import CHAT_LIMITS, pack_conversations
from idmend.llm.packing import SequenceLimits, assemble_sequences
from tests.helpers import collect_rows
from tests.llm.corpora import make_corpus_df, generate_text

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def masked_tokens(turns, plain_ids):
    tokens = defaultdict(list)
    for conv_id, _, role, text in sorted(turns, key=lambda turn: turn[:2]):
        tokens[conv_id] += [
            (token, False) for token in plain_ids(f"{role or ''}:")[:-1]
        ]
        tokens[conv_id] += [
            (token, role == "assistant") for token in plain_ids(text or "")
        ]
    return tokens


def unpack_sequences(sequences, limits):
    chunks, tokens = [], defaultdict(list)
    for sequence in sequences:
        masked = list(
            zip(
                np.frombuffer(sequence["ids"], "<u4").tolist(),
                sequence["loss_mask"],
                strict=True,
            )
        )
        assert (
            len(masked) <= limits.tokens
            and len(sequence["segments"]) <= limits.segments
        )
        assert (
            sum(sequence["loss_mask"])
            == sum(seg["n_loss"] for seg in sequence["segments"])
            <= limits.loss_tokens
        )
        for seg in sequence["segments"]:
            chunks.append(
                (
                    seg["conv_id"],
                    seg["turn"],
                    seg["start"],
                    masked[seg["offset"] :][: seg["length"]],
                )
            )
    for conv_id, _, _, masked in sorted(chunks):
        tokens[conv_id] += masked
    return tokens


def test_sample_round_trips_with_near_optimal_packing(
    spark, tmp_path, large_dir, plain_ids
):
    main(
        [
            "write_chat_sequences",
            "--tables",
            large_dir,
            "--output",
            f"{tmp_path}/chats",
        ],
        spark,
    )
    sequences = pq.read_table(f"{tmp_path}/chats").to_pylist()
    turns = pq.read_table(
        f"{large_dir}/conversations.parquet",
        columns=["conv_id", "turn", "role", "text"],
    )
    expected = masked_tokens(zip(*turns.to_pydict().values()), plain_ids)
    assert unpack_sequences(sequences, CHAT_LIMITS) == expected

    loss_mask = [
        is_loss_token for tokens in expected.values() for _, is_loss_token in tokens
    ]
    assert len(sequences) <= 1.05 * max(
        len(loss_mask) / CHAT_LIMITS.tokens, sum(loss_mask) / CHAT_LIMITS.loss_tokens
    )


def test_preserves_tokens_for_edge_case_turns_and_long_conversations(
    spark, encoder, plain_ids
):
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=24)
    valid = [
        (1, 0, None, None),
        (1, 1, "assistant", ""),
        (1, -3, "system", "字😀"),
        (2, 7, "assistant", "rival b"),
    ]
    valid += [
        (3, 0, "user", generate_text(1, 3000)),
        (3, 1, "assistant", generate_text(2, 3000)),
    ]
    valid += [
        (4, turn, ("user", "assistant")[turn % 2], "the same words")
        for turn in range(500)
    ]
    dropped = [(2, 7, "user", "rival a"), (2, 7, "assistant", "rival b")]
    dropped += [(None, 0, "user", "x"), (1, None, "user", "x")]
    packed_df = pack_conversations(
        make_corpus_df(spark, valid + dropped, TURNS_SCHEMA),
        encoder,
        limits,
        pool_pieces=200,
    )
    assert unpack_sequences(
        assemble_sequences(packed_df).toArrow().to_pylist(), limits
    ) == masked_tokens(valid, plain_ids)


def test_splits_conversations_at_turn_boundaries(spark, encoder):
    # Each turn has five tokens; in an assistant turn, three of them are loss tokens.
    turns_df = make_corpus_df(
        spark,
        [(1, turn, ("user", "assistant")[turn % 2], "good day") for turn in range(6)],
        TURNS_SCHEMA,
    )
    packed_df = pack_conversations(
        turns_df, encoder, SequenceLimits(tokens=100, segments=8, loss_tokens=7)
    )
    assert sorted(collect_rows(packed_df, "turn", "start", "length", "n_loss")) == [
        (0, 0, 25, 6),
        (5, 0, 5, 3),
    ]


def test_empty_input_produces_no_sequences(spark, encoder):
    assert (
        assemble_sequences(
            pack_conversations(make_corpus_df(spark, [], TURNS_SCHEMA), encoder)
        ).collect()
        == []
    )
