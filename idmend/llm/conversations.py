"""Convert conversations into training examples for `packing`, with loss on the responses only.

Each turn is encoded as its role and a colon, followed by its text and the EOS token. Rows with a null
`conv_id` or `turn` are dropped, and duplicates on that key resolve to the row with the greatest text.
A null role or text is treated as empty. Texts are never truncated, other columns are ignored, and
empty input produces no chunks.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.llm.arrays import bounded_slices, sizes_to_offsets
from idmend.llm.corpus import deduplicate_by_id, sanitize_text
from idmend.llm.packing import (
    CHUNKS_PER_POOL,
    SequenceLimits,
    assign_chunks_to_sequences,
)
from idmend.llm.shipping import broadcast, limit_arrow_batch_bytes
from idmend.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder
from idmend.sources import scratch

CHAT_LIMITS = SequenceLimits(tokens=4096, segments=16, loss_tokens=3072)
RESPONSE_ROLES = ("assistant",)

_CHUNK_KEY = ["conv_id", "turn", "start"]
_CHUNK_SCHEMA = "conv_id long, turn long, start long, length long, n_loss long, ids binary, loss_mask binary"


def pack_conversations(
    turns: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits = CHAT_LIMITS,
    response_roles: Collection[str] = RESPONSE_ROLES,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Split `turns` (`conv_id`, `turn`, `role`, `text`) into chunks and assign each a `sequence_id` and `offset`.

    A chunk begins `start` tokens into its first `turn`, and has `length`, `n_loss`, `ids` and a `loss_mask` of one
    byte per token. Loss applies to the text and EOS token of turns from `response_roles`. A conversation that exceeds
    the sequence limits is split at turn boundaries, and within a turn only if that turn alone is too large. It is also
    split before each turn number that is a multiple of the token limit, so no task collects an unbounded conversation.
    """
    turn_key = F.struct(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
    )
    valid_turns = turns.select("conv_id", "turn", "role", "text").dropna(
        subset=["conv_id", "turn"]
    )
    keyed_turns = valid_turns.select(
        turn_key.alias("place"),
        sanitize_text("role").alias("role"),
        sanitize_text().alias("text"),
    )
    turn = F.struct(
        F.col("place.turn"),
        F.concat("role", F.lit(":")).alias("heading"),
        F.col("text"),
        F.col("role").isin(*response_roles).alias("is_answer"),
    )
    examples = (
        deduplicate_by_id(keyed_turns, "place")
        .groupBy(
            "place.conv_id",
            F.floor(F.col("place.turn") / limits.tokens).alias("stretch"),
        )
        .agg(
            F.array_sort(F.collect_list(turn)).alias("turns"),
            F.sum(F.octet_length("text")).alias("n_bytes"),
        )
    )
    with limit_arrow_batch_bytes(turns.sparkSession):
        chunks = scratch.stage(
            _tokenize_and_chunk(examples, encoder, limits), bulky=True
        )
    return chunks.join(
        assign_chunks_to_sequences(chunks, limits, pool_pieces, _CHUNK_KEY), _CHUNK_KEY
    )


def _tokenize_and_chunk(
    examples: DataFrame, encoder: Encoder, limits: SequenceLimits
) -> DataFrame:
    broadcast_encoder = broadcast(examples.sparkSession, encoder)

    def chunk_batch(batch: pa.RecordBatch) -> Iterator[dict]:
        turn_numbers, role_prefixes, texts, response_flags = (
            batch["turns"].flatten().flatten()
        )
        encoded = broadcast_encoder.value.encode(
            role_prefixes
        ), broadcast_encoder.value.encode_documents(texts)
        turns = zip(turn_numbers.to_pylist(), *encoded, response_flags.to_pylist())
        for conv_id, n_turns in zip(
            batch["conv_id"].to_pylist(), batch["turns"].value_lengths().to_pylist()
        ):
            yield from _iter_chunks(conv_id, list(islice(turns, n_turns)), limits)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["n_bytes"].to_numpy(), BATCH_BYTES):
                yield pa.RecordBatch.from_pylist(list(chunk_batch(batch[row_slice])))

    return examples.mapInArrow(chunk_partition, _CHUNK_SCHEMA)


def _iter_chunks(
    conv_id: int, turns: list[tuple[int, bytes, bytes, bool]], limits: SequenceLimits
) -> Iterator[dict]:
    turn_numbers, role_prefixes, texts, response_flags = zip(*turns)
    parts = list(chain.from_iterable(zip(role_prefixes, texts)))
    ids = np.frombuffer(b"".join(parts), ID_TYPE)
    sizes = np.array([len(part) for part in parts]) // ID_TYPE.itemsize
    loss_mask = np.repeat(
        [(False, is_response) for is_response in response_flags], sizes
    )
    turn_starts = sizes_to_offsets(sizes)[::2]
    loss_offsets = sizes_to_offsets(loss_mask)
    start = 0
    while start < len(ids):
        loss_limit_stop = (
            np.searchsorted(
                loss_offsets, loss_offsets[start] + limits.loss_tokens, "right"
            )
            - 1
        )
        max_stop = min(start + limits.tokens, loss_limit_stop)
        first_turn, last_turn = (
            np.searchsorted(turn_starts, [start, max_stop], "right") - 1
        )
        stop = turn_starts[last_turn] if last_turn > first_turn else max_stop
        yield {
            "conv_id": conv_id,
            "turn": turn_numbers[first_turn],
            "start": start - turn_starts[first_turn],
            "length": stop - start,
            "n_loss": loss_offsets[stop] - loss_offsets[start],
            "ids": ids[start:stop].tobytes(),
            "loss_mask": loss_mask[start:stop].tobytes(),
        }
        start = stop
