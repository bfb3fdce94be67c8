"""Positional inverted index with phrase and proximity search.

The index is a document-partitioned table, as in a search engine: each task inverts segments of a few
megabytes of text, so building it requires no shuffle and posting lists stay short. Each row holds the
positions of one term in one segment. An extra row, with an empty term, lists the segment's documents.
See `corpus` for how invalid rows are handled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.llm.arrays import (
    bounded_slices,
    rebatch_by_text_bytes,
    sizes_to_offsets,
    concat_ranges,
)
from idmend.llm.corpus import select_texts, sanitize_text
from idmend.llm.shipping import broadcast, limit_arrow_batch_bytes
from idmend.llm.words import split_words
from idmend.sources import scratch

SEGMENT_BYTES = 6_000_000
# Bytes of query text to broadcast and search for in each pass over the index.
BLOCK_BYTES = 2_000_000
# Number of candidate matches that a task evaluates per batch.
CANDIDATE_BATCH_SIZE = 250_000

INDEX_SCHEMA = "segment long, term string, n_postings int, gaps binary, documents array<struct<doc_id long, n_words long>>"
_DOCUMENTS_TERM = ""
_GAP_TYPE = np.dtype("<i4")


def build_index(
    documents: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Write the inverted index to a new Parquet directory and return it as a DataFrame."""

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_build_postings, rebatch_by_text_bytes(batches, segment_bytes))

    postings = select_texts(documents).mapInArrow(index_batches, INDEX_SCHEMA)
    # A batch is only flushed after a row takes it to the size limit, so leave headroom for that last row.
    with limit_arrow_batch_bytes(documents.sparkSession, segment_bytes * 9 // 10):
        postings.write.options(**scratch.BULKY_OPTIONS).parquet(path)
    return documents.sparkSession.read.schema(INDEX_SCHEMA).parquet(path)


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return `doc_id` and `n_words` for every indexed document, including those with no words."""
    return index.filter(F.col("documents").isNotNull()).select(F.inline("documents"))


def search_phrases(
    index: DataFrame,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search the index for sliding word windows taken from `items` (`item_id`, `text`).

    Returns `doc_id`, `item_id`, `first_word`, `last_word` and `exact`. Word positions are zero-based.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter; an item
    with no words has no windows. A match is `exact` if the words are consecutive in the document. Otherwise
    it is a proximity match, where each word occurs at most `slop` positions after its expected position
    in the phrase. Overlapping matches with the same item and match type are merged into one span.

    Rows that share an `item_id`, including null, are parts of one item. Texts are hash-partitioned into
    blocks of about `block_bytes` that are searched sequentially, so test sets of any size are supported.
    """
    spark = index.sparkSession
    queries = items.select("item_id", sanitize_text().alias("text")).distinct()
    n_blocks = math.ceil(
        (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / block_bytes
    )
    paths = [scratch.new_scratch_path(spark, "matches") for _ in range(n_blocks)]
    for block_id, path in enumerate(paths):
        block = queries.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        )
        matches = _search_block(index, block, window_words, slop)
        matches.write.parquet(path)
    return spark.read.schema(matches.schema).parquet(*paths)


def _build_postings(segment: pa.RecordBatch) -> pa.RecordBatch:
    """Build the posting lists for one segment. Positions are relative to the segment and delta-encoded."""
    words, n_words = split_words(segment["text"])
    term_ids = words.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(words))) & 0xFFFFFFFF
    sizes = np.append(np.bincount(term_ids), 0)
    offsets = sizes_to_offsets(sizes)
    gaps = np.diff(positions, prepend=0).astype(_GAP_TYPE)
    gaps[offsets[:-2]] = positions[offsets[:-2]]
    buffers = [
        None,
        pa.py_buffer((offsets * _GAP_TYPE.itemsize).astype(np.int32)),
        pa.py_buffer(gaps),
    ]
    doc_lengths = pa.StructArray.from_arrays(
        [segment["doc_id"], pa.array(n_words)], ["doc_id", "n_words"]
    )
    documents = pa.ListArray.from_arrays([0, len(segment)], doc_lengths)
    return pa.record_batch(
        {
            "segment": pa.repeat(segment["doc_id"][0], len(sizes)),
            "term": pa.concat_arrays([words.dictionary, pa.array([_DOCUMENTS_TERM])]),
            "n_postings": sizes.astype(np.int32),
            "gaps": pa.Array.from_buffers(pa.binary(), len(sizes), buffers),
            "documents": pa.concat_arrays(
                [pa.nulls(len(sizes) - 1, documents.type), documents]
            ),
        }
    )


@dataclass(frozen=True)
class _QueryWindows:
    """The item index, term ids and term offsets of each query window, with terms ordered rarest first."""

    item_ids: pa.Array
    items: np.ndarray
    terms: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls,
        item_ids: pa.Array,
        terms: np.ndarray,
        n_words: np.ndarray,
        term_counts: np.ndarray,
        window_words: int,
    ) -> _QueryWindows:
        """Build deduplicated query windows, padding short ones by repeating the last word.

        Windows containing a term that is absent from the corpus cannot match and are dropped.
        """
        encoded_ids = item_ids.dictionary_encode(null_encoding="encode")
        n_windows = np.maximum(n_words - window_words + 1, np.minimum(n_words, 1))
        offsets = np.minimum(
            np.arange(window_words), np.repeat(n_words, n_windows)[:, None] - 1
        ).astype(np.int32)
        window_terms = terms[
            concat_ranges(sizes_to_offsets(n_words)[:-1], n_windows)[:, None] + offsets
        ]
        items = np.repeat(encoded_ids.indices.to_numpy(), n_windows)
        _, keep_idx = np.unique(
            np.column_stack([items, offsets[:, -1], window_terms]),
            axis=0,
            return_index=True,
        )
        keep_idx = keep_idx[term_counts[window_terms[keep_idx]].all(axis=1)]
        rarest_first = np.argsort(
            term_counts[window_terms[keep_idx]], axis=1, kind="stable"
        )
        ordered = (
            np.take_along_axis(values[keep_idx], rarest_first, axis=1)
            for values in (window_terms, offsets)
        )
        return cls(encoded_ids.dictionary, items[keep_idx].astype(np.int64), *ordered)


def _search_block(
    index: DataFrame, block: DataFrame, window_words: int, slop: int
) -> DataFrame:
    spark = index.sparkSession
    queries = block.toArrow()
    words, n_words = split_words(queries["text"].combine_chunks())
    terms = pa.concat_arrays([words.dictionary, pa.array([_DOCUMENTS_TERM])])
    term_lookup = spark.createDataFrame(
        pa.table({"term": terms, "term_no": np.arange(len(terms))})
    )
    postings = index.join(F.broadcast(term_lookup), "term").drop("term")

    totals = (
        postings.groupBy("term_no").agg(F.sum("n_postings").alias("total")).toArrow()
    )
    term_counts = np.bincount(
        totals["term_no"].to_numpy(), totals["total"].to_numpy(), len(terms)
    )
    windows = _QueryWindows.of(
        queries["item_id"].combine_chunks(),
        words.indices.to_numpy(),
        n_words,
        term_counts,
        window_words,
    )
    windows_bc = broadcast(spark, windows)

    def search_segment(segment: pa.Table) -> pa.Table:
        return _SegmentPostings(segment).search(windows_bc.value, slop)

    item_type = block.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {item_type}, first_word long, last_word long, exact boolean"
    return postings.groupBy("segment").applyInArrow(search_segment, schema)


class _SegmentPostings:
    """Postings of the query terms in one segment, stored as sorted keys of the form `term_id << 32 | position`."""

    def __init__(self, postings: pa.Table):
        postings = postings.sort_by("term_no")
        documents = pc.list_flatten(postings["documents"]).combine_chunks()
        self._doc_ids = documents.field("doc_id")
        self._doc_starts = sizes_to_offsets(documents.field("n_words").to_numpy())
        sizes = postings["n_postings"].to_numpy()
        prefix_sums = sizes_to_offsets(
            np.frombuffer(b"".join(postings["gaps"].to_pylist()), _GAP_TYPE)
        )
        list_bases = (postings["term_no"].to_numpy() << 32) - prefix_sums[
            sizes_to_offsets(sizes)[:-1]
        ]
        self._keys = np.append(
            prefix_sums[1:] + np.repeat(list_bases, sizes), np.iinfo(np.int64).max
        )

    def search(self, windows: _QueryWindows, slop: int) -> pa.Table:
        rarest_terms = windows.terms[:, 0].astype(np.int64)
        starts, stops = np.searchsorted(
            self._keys, [rarest_terms << 32, (rarest_terms + 1) << 32]
        )
        sizes = stops - starts
        matches = [np.empty((2, 0), np.int64)]
        for batch_slice in bounded_slices(sizes, CANDIDATE_BATCH_SIZE):
            window_idx = np.repeat(
                np.arange(batch_slice.start, batch_slice.stop), sizes[batch_slice]
            )
            anchor = (
                self._keys[concat_ranges(starts[batch_slice], sizes[batch_slice])]
                & 0xFFFFFFFF
            )
            matches += [
                _merge_overlapping_spans(
                    self._intersect(windows, window_idx, anchor, shift, slop)
                )
                for shift in range(slop + 1)
            ]
        spans = _merge_overlapping_spans(np.concatenate(matches, axis=1))
        match_key, (first, last) = spans[0] >> 32, spans & 0xFFFFFFFF
        doc_idx = self._document_at(first)
        return pa.table(
            {
                "doc_id": self._doc_ids.take(doc_idx),
                "item_id": windows.item_ids.take(match_key >> 1),
                "first_word": first - self._doc_starts[doc_idx],
                "last_word": last - self._doc_starts[doc_idx],
                "exact": match_key & 1 == 1,
            }
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._doc_starts, positions, "right") - 1

    def _intersect(
        self,
        windows: _QueryWindows,
        window_idx: np.ndarray,
        anchor: np.ndarray,
        shift: int,
        slop: int,
    ) -> np.ndarray:
        """Find matches whose rarest term is at `anchor`, `shift` positions after its expected position.

        Candidates are intersected with each remaining term's posting list, adjusted for its offset; most are
        pruned by the second term. Returns packed keys for the first and last word of each match.
        """
        doc_idx = self._document_at(anchor)
        base = anchor - windows.offsets[window_idx, 0] - shift
        exact = np.ones_like(anchor)
        state = np.stack([window_idx, doc_idx, base, anchor, anchor, exact])
        for rank in range(1, windows.terms.shape[1]):
            window_idx, doc_idx, base, first, last, exact = state
            term = windows.terms[window_idx, rank].astype(np.int64) << 32
            expected = base + windows.offsets[window_idx, rank]
            position = (
                self._keys[
                    np.searchsorted(
                        self._keys,
                        term + np.maximum(expected, self._doc_starts[doc_idx]),
                    )
                ]
                - term
            )
            in_range = (position <= expected + slop) & (
                position < self._doc_starts[doc_idx + 1]
            )
            state[3:] = (
                np.minimum(first, position),
                np.maximum(last, position),
                exact & (position == expected + shift),
            )
            state = state[:, in_range]
        window_idx, _, _, first, last, exact_bit = state
        # A span shorter than its window must have matched the same word twice.
        is_full_length = last - first >= windows.offsets[window_idx].max(axis=1)
        return (
            ((windows.items[window_idx] << 1 | exact_bit) << 32)
            + np.stack([first, last])
        )[:, is_full_length]


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans, given as starts in row 0 and inclusive ends in row 1."""
    first, last = spans[:, np.argsort(spans[0])]
    max_end = np.maximum.accumulate(last)
    is_new_span = np.ones(len(first), bool)
    is_new_span[1:] = first[1:] > max_end[:-1]
    return np.stack([first[is_new_span], max_end[np.roll(is_new_span, -1)]])
