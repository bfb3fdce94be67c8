"""Near-duplicate clustering with SimHash fingerprints and covering locality-sensitive hashing (LSH).

For any two fingerprints within the Hamming radius, at least one mask excludes all the bits in which they
differ, so there are no false negatives (Pagh, "Locality-sensitive Hashing without False Negatives").
Invalid and duplicate rows are handled as described in `corpus`.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from idmend.llm.arrays import rebatch_by_text_bytes, sizes_to_offsets
from idmend.llm.corpus import select_texts, exclude_documents
from idmend.llm.shipping import limit_arrow_batch_bytes
from idmend.operators.components import connected_components
from idmend.operators.joins import HotKeys, lookup
from idmend.sources import scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BITS = 64
# Matches the seed of Spark's `xxhash64`, so the hashes can be reproduced in SQL.
HASH_SEED = 42
# There are 2 ** (radius + 1) - 1 masks, and each must retain some of the fingerprint's bits.
MAX_RADIUS = 7
# Bytes of text per hashing batch, small enough to keep the hashes in the CPU cache.
HASH_BATCH_BYTES = 300_000
LARGE_BUCKET_SIZE = 20_000
# Comparisons are vectorized across buckets up to this size. Larger buckets are processed individually.
SMALL_BUCKET_SIZE = 4


def simhash_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's `doc_id` and `fingerprint`, the bitwise strict majority of its shingles' XXH64 hashes.

    Every occurrence of a shingle counts. A text shorter than a shingle is one shingle; a text with no words gives 0.
    """
    return select_texts(documents).mapInArrow(
        partial(_compute_fingerprints, shingle_words), "doc_id long, fingerprint long"
    )


def covering_masks(radius: int, allowed_bits: int = 2**BITS - 1) -> list[int]:
    """Build masks over `allowed_bits` such that any set of `radius` bits is excluded by at least one mask.

    Each bit is assigned a non-zero vector over GF(2) with `radius + 1` dimensions. Each non-zero vector defines a
    mask of the bits that are not orthogonal to it. Any `radius` vectors share a non-zero orthogonal vector.
    """
    n_masks = 2 ** (radius + 1) - 1
    bits = [bit for bit in range(BITS) if allowed_bits >> bit & 1]
    vectors = np.resize(
        np.random.default_rng(0).permutation(n_masks) + 1, len(bits)
    ).tolist()
    return [
        sum(
            1 << bit
            for bit, vector in zip(bits, vectors)
            if (vector & selector).bit_count() % 2
        )
        for selector in range(1, n_masks + 1)
    ]


def find_fingerprint_edges(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    hot_bucket_threshold: int = LARGE_BUCKET_SIZE,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connectivity as all distinct `fingerprint` pairs within `max_distance` bits.

    Each bucket emits about one edge per member instead of all pairs. Buckets larger than `hot_bucket_threshold`
    are split with a second set of masks over the half of the bits that the first mask excludes. Members then share
    about 48 bits, which caps a bucket at roughly 2 ** 16 fingerprints regardless of duplication in the corpus.
    """
    if not 0 <= max_distance <= MAX_RADIUS:
        raise ValueError(f"max_distance must be from 0 to {MAX_RADIUS}.")
    masks = covering_masks(max_distance)
    entries_df = fingerprints_df.select(
        "fingerprint", F.posexplode(_long_array_literal(masks)).alias("table", "mask")
    )
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("mask"))
    bucketed_df = entries_df.withColumn("bucket", F.xxhash64("mask", masked_bits))
    if hot_buckets := HotKeys.measure(
        bucketed_df, "bucket", rows_per_salt=hot_bucket_threshold, unmeasured_bytes=0
    ):
        refined_masks = F.array(
            *[
                _long_array_literal(
                    [mask | extra for extra in covering_masks(max_distance, ~mask)]
                )
                for mask in masks
            ]
        )
        row_masks = F.when(F.col("_n_salts").isNull(), F.array("mask")).otherwise(
            refined_masks[F.col("table")]
        )
        entries_df = hot_buckets.mark(bucketed_df, "bucket").select(
            "fingerprint", F.explode(row_masks).alias("mask")
        )
    members_df = entries_df.select(
        F.xxhash64("mask", masked_bits).alias("bucket"), "fingerprint"
    )
    sorted_df = members_df.repartition("bucket").sortWithinPartitions(
        "bucket", "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_iter_bucket_edges, max_distance), "a long, b long"
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` and `component_id` (the smallest `doc_id` in its cluster).

    Fingerprints are deduplicated before the search. Texts with no words all join the cluster of fingerprint 0.
    """
    with limit_arrow_batch_bytes(documents.sparkSession):
        fingerprints_df = scratch.stage(simhash_fingerprints(documents, shingle_words))
    components_df = connected_components(
        find_fingerprint_edges(
            fingerprints_df.select("fingerprint").distinct(), max_distance
        )
    )
    joined_df = lookup(
        fingerprints_df, components_df.toDF("fingerprint", "component"), "fingerprint"
    )
    members_df = scratch.stage(
        joined_df.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    component_ids_df = members_df.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup(members_df, component_ids_df, "component").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with its columns unchanged."""
    clusters_df = cluster_near_duplicates(documents, shingle_words, max_distance)
    return exclude_documents(
        documents, clusters_df.filter(F.col("doc_id") != F.col("component_id"))
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, HASH_BATCH_BYTES):
        hashes = [
            _shingle_hashes(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        fingerprints = _majority_bits(
            np.concatenate(hashes), np.array([len(doc_hashes) for doc_hashes in hashes])
        )
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": fingerprints.view(np.int64)}
        )


def _shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Hash each word shingle. Lowercasing and whitespace splitting are ASCII-only because `text` is bytes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)


def _majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bitwise strict majority of each consecutive group of `hashes`, given the group `sizes`."""
    fingerprints = np.zeros(len(sizes), np.uint64)
    non_empty = np.flatnonzero(sizes)
    starts = sizes_to_offsets(sizes)[non_empty]
    for bit in range(BITS // 2):
        # Count two bit positions per sum, one in each 32-bit half.
        sums = np.add.reduceat(hashes >> bit & (1 << 32 | 1), starts)
        for position, counts in ((bit, sums & 0xFFFFFFFF), (bit + 32, sums >> 32)):
            fingerprints[non_empty[2 * counts > sizes[non_empty]]] |= 1 << position
    return fingerprints


def _long_array_literal(unsigned: list[int]) -> Column:
    return F.expr(
        f"array({', '.join(f'{value}L' for value in np.array(unsigned, np.uint64).view(np.int64))})"
    )


def _iter_bucket_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buckets = np.empty(0, np.int64)
    fingerprints = np.empty(0, np.uint64)
    for batch in batches:
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate(
            [fingerprints, batch["fingerprint"].to_numpy().view(np.uint64)]
        )
        # Buffer the last bucket, since it may continue in the next batch.
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield _build_edge_batch(
            buckets[:last_bucket_start], fingerprints[:last_bucket_start], max_distance
        )
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield _build_edge_batch(buckets, fingerprints, max_distance)


def _build_edge_batch(
    buckets: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    is_large = sizes > SMALL_BUCKET_SIZE
    edges = [
        star_edges
        for start, size in zip(starts[is_large], sizes[is_large])
        for star_edges in _iter_star_edges(
            fingerprints[start : start + size], max_distance
        )
    ]
    in_small_bucket = np.repeat(~is_large, sizes)
    for step in range(1, SMALL_BUCKET_SIZE):
        a, b = fingerprints[:-step], fingerprints[step:]
        is_neighbor = (
            in_small_bucket[step:]
            & (buckets[:-step] == buckets[step:])
            & (np.bitwise_count(a ^ b) <= max_distance)
        )
        edges.append(np.stack([a[is_neighbor], b[is_neighbor]]))
    a, b = np.concatenate(edges, axis=1).view(np.int64)
    return pa.record_batch({"a": a, "b": b})


def _iter_star_edges(unvisited: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield edges from the first member of each connected component to its other members.

    The breadth-first search only compares against unvisited members, so dense components take few iterations.
    """
    while len(unvisited) > 1:
        root = unvisited[0]
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            is_neighbor = (
                np.bitwise_count(frontier[:16, None] ^ unvisited) <= max_distance
            ).any(axis=0)
            neighbors = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            frontier = np.concatenate([frontier[16:], neighbors])
            if len(neighbors):
                yield np.stack([np.full(len(neighbors), root), neighbors])
