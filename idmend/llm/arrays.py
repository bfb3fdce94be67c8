"""Small helpers for the NumPy and Arrow code inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of its size, one after another."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most `limit`. A larger element is a slice of its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `limit` bytes of `text`, which bounds the memory to work on them."""
    for batch in batches:
        for rows in bounded_slices(pc.binary_length(batch["text"]).to_numpy(), limit):
            yield batch[rows]


def iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    """The rows as dictionaries, without converting a whole batch at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()
