"""Read and write token ids as flat binary files that a training job can memory-map.

A dataset is a sequence of shards sorted by `doc_id`. Each has three headerless files of little-endian integers:

- `NAME.tokens`: the documents' token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- `NAME.offsets`: each document's start offset in that file, plus the final end offset, in tokens, as uint64.
- `NAME.doc_ids`: the document ids, as int64.

The manifest records each shard's `token_base` and `document_base`, the cumulative counts of the preceding shards.
Invalid and duplicate rows are handled as described in `corpus`. An empty text encodes to just the end-of-document id.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.llm.arrays import bounded_slices, rebatch_by_text_bytes, iter_rows
from idmend.llm.corpus import select_texts
from idmend.llm.shards import (
    RANGE_BYTES,
    DatasetFolder,
    create_folder,
    resolve_folder,
    compute_range_boundaries,
    read_manifest,
    range_partition_and_sort,
)
from idmend.llm.shipping import broadcast
from idmend.llm.tokens import BATCH_BYTES, ID_TYPE, Encoder
from idmend.sources import scratch

OFFSET_TYPE = np.dtype("<u8")
DOC_ID_TYPE = np.dtype("<i8")
READ_BATCH_TOKENS = 2_000_000

_SHARD_SCHEMA = "name string, token_type string, n_documents long, n_tokens long"


def write_token_files(
    documents: DataFrame, encoder: Encoder, path: str, shard_bytes: int = RANGE_BYTES
) -> list[dict]:
    """Write tokenized documents to a new folder, with about `shard_bytes` of text per shard, and return the manifest."""
    spark = documents.sparkSession
    texts_df = select_texts(documents)
    folder = create_folder(spark, path)
    broadcast_encoder = broadcast(spark, encoder)
    index_bytes = OFFSET_TYPE.itemsize + DOC_ID_TYPE.itemsize
    sizes_df = scratch.stage(
        texts_df.select("doc_id", F.octet_length("text") + index_bytes).toDF(
            "id", "n_bytes"
        )
    )
    sorted_df = range_partition_and_sort(
        texts_df, compute_range_boundaries(sizes_df, shard_bytes), "doc_id"
    )
    shards_df = sorted_df.mapInArrow(
        lambda batches: _write_shard(folder, broadcast_encoder.value, batches),
        _SHARD_SCHEMA,
    )

    manifest, n_tokens, n_documents = [], 0, 0
    for index, shard in enumerate(sorted(shards_df.collect())):
        manifest.append(
            {
                "number": index,
                **shard.asDict(),
                "token_base": n_tokens,
                "document_base": n_documents,
            }
        )
        n_tokens = n_tokens + shard.n_tokens
        n_documents = n_documents + shard.n_documents
    folder.publish(manifest)
    return manifest


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, global `start` offset, `n_tokens` and `ids`. Truncated files raise an error."""
    shards_df = read_manifest(spark, path, f"{_SHARD_SCHEMA}, token_base long")
    read_partition = partial(_read_shards, resolve_folder(spark, path))
    return shards_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_shard(
    folder: DatasetFolder, encoder: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if (first_batch := next(batches, None)) is None:
        return
    name = f"shard-{first_batch['range_no'][0].as_py():06d}"
    token_type = "<u2" if encoder.largest_id < 2**16 else "<u4"
    n_documents = n_tokens = 0
    with (
        folder.commit(f"{name}.tokens") as token_file,
        folder.commit(f"{name}.offsets") as offset_file,
        folder.commit(f"{name}.doc_ids") as doc_id_file,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in rebatch_by_text_bytes(chain([first_batch], batches), BATCH_BYTES):
            encoded = encoder.encode_documents(batch["text"])
            end_offsets = n_tokens + np.cumsum(
                [len(ids) // ID_TYPE.itemsize for ids in encoded]
            )
            token_file.write(
                np.frombuffer(b"".join(encoded), ID_TYPE).astype(token_type)
            )
            offset_file.write(end_offsets.astype(OFFSET_TYPE))
            doc_id_file.write(batch["doc_id"].to_numpy().astype(DOC_ID_TYPE))
            n_documents, n_tokens = n_documents + len(batch), int(end_offsets[-1])
    shard = {
        "name": name,
        "token_type": token_type,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    yield pa.RecordBatch.from_pylist([shard])


def _read_shards(
    folder: DatasetFolder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in iter_rows(batches):
        name = shard["name"]
        token_type = np.dtype(shard["token_type"])
        with (
            folder.open(f"{name}.tokens") as token_file,
            folder.open(f"{name}.offsets") as offset_file,
            folder.open(f"{name}.doc_ids") as doc_id_file,
        ):
            offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).astype(
                np.int64
            )
            doc_ids = np.frombuffer(doc_id_file.read_buffer(), DOC_ID_TYPE).copy()
            actual_counts = (
                len(doc_ids),
                len(offsets) - 1,
                token_file.size() / token_type.itemsize,
            )
            if actual_counts != (
                shard["n_documents"],
                shard["n_documents"],
                shard["n_tokens"],
            ):
                raise OSError(
                    f"The files of {name} don't have the sizes that the manifest gives."
                )
            for rows in bounded_slices(np.diff(offsets), READ_BATCH_TOKENS):
                batch_offsets = offsets[rows.start : rows.stop + 1]
                token_file.seek(batch_offsets[0] * token_type.itemsize)
                ids = np.frombuffer(
                    token_file.read_buffer(
                        (batch_offsets[-1] - batch_offsets[0]) * token_type.itemsize
                    ),
                    token_type,
                )
                byte_offsets = (
                    (batch_offsets - batch_offsets[0]) * ID_TYPE.itemsize
                ).astype(np.int32)
                buffers = [
                    None,
                    pa.py_buffer(byte_offsets),
                    pa.py_buffer(ids.astype(ID_TYPE)),
                ]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[rows],
                        "start": shard["token_base"] + batch_offsets[:-1],
                        "n_tokens": np.diff(batch_offsets),
                        "ids": pa.Array.from_buffers(
                            pa.binary(), len(batch_offsets) - 1, buffers
                        ),
                    }
                )
