"""Pack examples into training sequences subject to multiple capacity limits.

Each example consumes tokens, one segment, and loss tokens, so this is a vector bin packing problem. It is
solved with the dot-product heuristic (Panigrahy et al., "Heuristics for Vector Bin Packing") within
hash-assigned pools of a few thousand chunks. Only chunk sizes are shuffled to the pools, and the result is
independent of the input partitioning. See `corpus` for how invalid rows are handled.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.llm.arrays import bounded_slices
from idmend.llm.corpus import deduplicate_by_id, sanitize_text
from idmend.llm.shipping import broadcast, limit_arrow_batch_bytes
from idmend.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder
from idmend.sources import scratch

CHUNKS_PER_POOL = 2000
# A sequence id stores its index within the pool in this many low bits, and the pool id in the high bits.
POOL_BITS = 24

_CHUNK_SCHEMA = "doc_id long, start long, length long, n_loss long, doc_tokens long, ids_crc32 long, ids binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError("Every limit must be at least 1.")


def pack_examples(
    examples: DataFrame,
    encoder: Encoder,
    limits: SequenceLimits = SequenceLimits(),
    prompt_column: str | None = None,
    pool_pieces: int = CHUNKS_PER_POOL,
) -> DataFrame:
    """Tokenize and pack examples, returning one row per chunk with its `sequence_id` and `offset` in that sequence.

    An example consists of its prompt (if `prompt_column` is set), its `text` and the EOS token, so an empty
    example is one token long. All tokens except the prompt count toward the loss. An example is split only
    if it exceeds the limits of a single sequence. Each chunk has `doc_id`, `start`, `length`, `n_loss`
    (the number of trailing loss tokens), `doc_tokens`, `ids` and their checksum `ids_crc32`.
    """
    prompt = sanitize_text(prompt_column) if prompt_column else F.lit("")
    texts = examples.select(
        F.col("doc_id").cast("long"),
        prompt.alias("prompt"),
        sanitize_text().alias("text"),
    )
    with limit_arrow_batch_bytes(examples.sparkSession):
        chunks = scratch.stage(
            _tokenize_and_chunk(deduplicate_by_id(texts), encoder, limits), bulky=True
        )
    return chunks.join(
        assign_chunks_to_sequences(chunks, limits, pool_pieces), ["doc_id", "start"]
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    pool_pieces: int = CHUNKS_PER_POOL,
    key_columns: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Assign each chunk a `sequence_id` and `offset` based on its `length` and `n_loss`.

    The `key_columns` must be of type long. Ties are broken in favour of the smaller key.
    """
    n_pools = max(math.ceil(chunks.count() / pool_pieces), 1)
    pool = F.pmod(F.xxhash64(*key_columns), F.lit(n_pools)).alias("pool")

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by([(name, "ascending") for name in key_columns])
        sizes = np.stack(
            [
                table["length"].to_numpy(),
                np.ones(len(table), int),
                table["n_loss"].to_numpy(),
            ]
        )
        bins, offsets = _dot_product_packing(sizes, np.array(astuple(limits)))
        sequence_ids = table["pool"].to_numpy() << POOL_BITS | bins
        return pa.table(
            {name: table[name] for name in key_columns}
            | {"sequence_id": sequence_ids, "offset": offsets}
        )

    pools = chunks.select(*key_columns, "length", "n_loss", pool).groupBy("pool")
    return pools.applyInArrow(
        pack_pool,
        ", ".join(f"{name} long" for name in (*key_columns, "sequence_id", "offset")),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its unpadded `ids`, `loss_mask` (if the chunks have one) and `segments`.

    `segments` holds the remaining chunk columns in offset order, from which attention and loss masks can be derived.
    """
    token_columns = [name for name in ("ids", "loss_mask") if name in packed.columns]
    chunk_struct = F.struct("offset", *packed.drop("sequence_id", "offset").columns)

    def concat_chunks(name: str) -> Column:
        return F.aggregate(
            F.col("pieces")[name], F.lit(b""), lambda acc, x: F.concat(acc, x)
        ).alias(name)

    sequences = packed.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(chunk_struct)).alias("pieces")
    )
    segments = F.transform(
        "pieces", lambda chunk: chunk.dropFields(*token_columns)
    ).alias("segments")
    return sequences.select("sequence_id", *map(concat_chunks, token_columns), segments)


def _tokenize_and_chunk(
    texts: DataFrame, encoder: Encoder, limits: SequenceLimits
) -> DataFrame:
    encoder_bc = broadcast(texts.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.add(
                pc.binary_length(batch["prompt"]), pc.binary_length(batch["text"])
            ).to_numpy()
            for sub_batch in (
                batch[row_slice] for row_slice in bounded_slices(sizes, BATCH_BYTES)
            ):
                prompts = encoder_bc.value.encode(sub_batch["prompt"])
                completions = encoder_bc.value.encode_documents(sub_batch["text"])
                examples = zip(sub_batch["doc_id"].to_pylist(), prompts, completions)
                yield pa.RecordBatch.from_pylist(
                    [
                        chunk
                        for example in examples
                        for chunk in _iter_chunks(*example, limits)
                    ]
                )

    return texts.mapInArrow(tokenize_batches, _CHUNK_SCHEMA)


def _iter_chunks(
    doc_id: int, prompt: bytes, completion: bytes, limits: SequenceLimits
) -> Iterator[dict]:
    ids = np.frombuffer(prompt + completion, ID_TYPE)
    n_prompt = len(prompt) // ID_TYPE.itemsize
    start = 0
    while start < len(ids):
        loss_start = max(start, n_prompt)
        stop = min(len(ids), start + limits.tokens, loss_start + limits.loss_tokens)
        yield {
            "doc_id": doc_id,
            "start": start,
            "length": stop - start,
            "n_loss": max(stop - loss_start, 0),
            "doc_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids[start:stop]),
            "ids": ids[start:stop].tobytes(),
        }
        start = stop


def _dot_product_packing(
    sizes: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index of each item (a column of `sizes`) and its token offset within that bin.

    Bins are filled one at a time. Of the items that fit, each step adds the one with the largest dot product
    with the remaining capacity, weighting each dimension by its average demand. A new bin is opened when none fit.
    """
    if (sizes > capacity[:, None]).any():
        raise ValueError("A piece exceeds the limits of a sequence.")
    normalized_sizes = sizes / capacity[:, None]
    weighted_sizes = (
        normalized_sizes * (normalized_sizes.mean(axis=1) / capacity)[:, None]
    )
    bins = np.full(sizes.shape[1], -1)
    offsets = np.zeros(sizes.shape[1], np.int64)
    current_bin, remaining = 0, capacity.copy()
    while (unassigned := bins < 0).any():
        fits = unassigned & (sizes <= remaining[:, None]).all(axis=0)
        if not fits.any():
            current_bin = current_bin + 1
            remaining = capacity.copy()
            fits = unassigned
        best = np.argmax((remaining @ weighted_sizes) * fits)
        bins[best], offsets[best] = current_bin, capacity[0] - remaining[0]
        remaining -= sizes[:, best]
    return bins, offsets
