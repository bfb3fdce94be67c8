"""Toxicity scoring with a bag-of-subwords classifier.

Spark samples the labelled documents, counts their n-grams and builds the n-gram bags. Only the bags, at most
`max_examples` times `vocabulary_size` values, are collected to the driver to fit the model. Scoring is a single
pass over the full texts, with no shuffle. Invalid and duplicate rows are handled as described in `corpus`.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.llm.arrays import rebatch_by_text_bytes, sizes_to_offsets
from idmend.llm.corpus import deduplicate_by_id, select_texts, sanitize_text
from idmend.llm.subwords import (
    BUCKET_BITS,
    N_CLASSES,
    NgramBags,
    SubwordModel,
    Subwords,
    TrainingConfig,
    fit_subword_model,
)
from idmend.sources import scratch

THRESHOLD = 0.5
# Materializing every n-gram takes about 100 times the text's size in memory.
NGRAM_BATCH_BYTES = 500_000

_BAG_TYPE = np.dtype("<i4")


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vocabulary_size: int = 2048,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a classifier for `labels.toxic` on at most `max_examples` labelled documents, sampled by id hash.

    The `vocabulary_size` n-grams most associated with the label get embeddings. Labels other than 0 and
    1 are ignored. Duplicate texts are merged into one example, and label ties resolve to toxic.
    With only one class, the model always predicts that class; with no examples, it always predicts clean.
    """
    texts_df = select_texts(documents)
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("double")).filter(
        F.col("toxic").isin(0, 1)
    )
    doc_labels_df = (
        valid_labels_df.groupBy("doc_id")
        .agg(F.avg("toxic").alias("toxic"))
        .join(texts_df, "doc_id", "left_semi")
    )
    sample_df = doc_labels_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    label = (F.avg("toxic") >= 0.5).cast("int").alias("label")
    with scratch.ScratchWorkspace(documents.sparkSession, "toxicity") as workspace:
        examples_df = workspace.stage(
            texts_df.join(F.broadcast(sample_df), "doc_id").groupBy("text").agg(label)
        )
        vocabulary, feature_scores = _select_informative_ngrams(
            examples_df, vocabulary_size
        )
        keyed_df = examples_df.withColumn("key", F.xxhash64("text"))
        schema = "key long, label int, n_grams long, bag binary"
        table = (
            keyed_df.mapInArrow(partial(_build_ngram_bags, vocabulary), schema)
            .toArrow()
            .sort_by("key")
        )
    return fit_subword_model(
        vocabulary,
        feature_scores,
        _decode_bags(table),
        table["label"].to_numpy(),
        config,
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return each document's `doc_id` and `score` (0 to 1). Empty texts score like fully out-of-vocabulary ones."""
    return select_texts(documents).select(
        "doc_id", _score(model, F.col("text")).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the documents that score below `threshold`, with their columns unchanged."""
    return deduplicate_by_id(documents).filter(
        _score(model, sanitize_text()) < threshold
    )


def _score(model: SubwordModel, text: Column) -> Column:
    @F.arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return toxicity(text)


def _select_informative_ngrams(
    examples_df: DataFrame, vocabulary_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets whose presence best predicts the label, sorted by bucket, and their G-test statistics."""
    class_counts = dict(examples_df.groupBy("label").count().collect())
    if len(class_counts) < N_CLASSES:
        return np.empty(0, np.int64), np.empty(0)

    def log_likelihood(n_clean: Column, n_toxic: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / (n_clean + n_toxic))).otherwise(0)
            for count in (n_clean, n_toxic)
        )

    n_clean = F.sum("n_clean")
    n_toxic = F.sum("n_toxic")
    total_clean = F.lit(class_counts[0])
    total_toxic = F.lit(class_counts[1])
    split_log_likelihood = log_likelihood(n_clean, n_toxic) + log_likelihood(
        total_clean - n_clean, total_toxic - n_toxic
    )
    top_ngrams = (
        examples_df.mapInArrow(
            _count_document_frequencies, "bucket long, n_clean int, n_toxic int"
        )
        .groupBy("bucket")
        .agg(
            (
                2 * (split_log_likelihood - log_likelihood(total_clean, total_toxic))
            ).alias("evidence")
        )
        .filter(F.col("evidence") > 0)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(vocabulary_size)
        .toArrow()
        .sort_by("bucket")
    )
    return top_ngrams["bucket"].to_numpy(), top_ngrams["evidence"].to_numpy()


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_counts = np.zeros((N_CLASSES, 2**BUCKET_BITS), np.int32)
    for batch in rebatch_by_text_bytes(batches, NGRAM_BATCH_BYTES):
        text_indices, buckets, _ = Subwords(batch["text"]).counts()
        np.add.at(
            doc_counts.ravel(),
            batch["label"].to_numpy()[text_indices] << BUCKET_BITS | buckets,
            np.int32(1),
        )
    seen_buckets = np.flatnonzero(doc_counts.any(axis=0))
    yield pa.record_batch(
        {
            "bucket": seen_buckets,
            "n_clean": doc_counts[0, seen_buckets],
            "n_toxic": doc_counts[1, seen_buckets],
        }
    )


def _build_ngram_bags(
    vocabulary: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_bytes(batches, NGRAM_BATCH_BYTES):
        ngrams = Subwords(batch["text"])
        text_indices, buckets, counts = ngrams.counts(vocabulary)
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(batch)))
        vocab_indices = np.searchsorted(vocabulary, buckets)
        bags = [
            _encode_bag(vocab_indices[start:stop], counts[start:stop])
            for start, stop in pairwise(offsets)
        ]
        bag_sizes = pa.array(ngrams.bag_sizes()).cast(pa.int64())
        yield pa.record_batch(
            {
                "key": batch["key"],
                "label": batch["label"],
                "n_grams": bag_sizes,
                "bag": bags,
            }
        )


def _encode_bag(vocab_indices: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a bag as delta-encoded indices and counts. Both are small integers, so they compress well."""
    return zlib.compress(
        np.stack([np.diff(vocab_indices, prepend=0), counts]).astype(_BAG_TYPE)
    )


def _decode_bags(table: pa.Table) -> NgramBags:
    bags = [
        np.frombuffer(zlib.decompress(bag), _BAG_TYPE).reshape(2, -1)
        for bag in table["bag"].to_pylist()
    ]
    sizes = np.array([bag.shape[1] for bag in bags], np.int32)
    empty = np.empty(0, np.int32)
    vocab_indices = np.concatenate(
        [empty, *(deltas.cumsum(dtype=np.int32) for deltas, _ in bags)]
    )
    counts = np.concatenate([empty, *(counts for _, counts in bags)])
    return NgramBags(
        sizes,
        vocab_indices,
        (counts / np.repeat(table["n_grams"].to_numpy(), sizes)).astype(np.float32),
    )
