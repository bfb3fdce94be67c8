"""A text classifier on bags of character n-grams (Joulin et al., "Bag of Tricks for Efficient Text Classification").

Each text is represented by the mean embedding of its words' n-grams, which a linear softmax layer maps
to class probabilities. A misspelled word shares most n-grams, and so most embeddings, with the correct spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from idmend.llm.arrays import bounded_slices, sizes_to_offsets, concat_ranges
from idmend.llm.words import split_words

GRAM_SIZES = range(3, 7)
BUCKET_BITS = 22
# Pad every bag with zero vectors (about 20 words' worth) so one spurious n-gram can't dominate a very short text.
PADDING_GRAMS = 400
# Bytes of text per scoring batch.
BATCH_BYTES = 2_000_000
N_CLASSES = 2

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Subwords:
    """Hashed n-grams for a batch of texts, computed once per distinct word with boundary markers (`<word>`)."""

    def __init__(self, texts: pa.Array):
        words, words_per_text = split_words(pc.utf8_lower(texts))
        self.n_texts = len(texts)
        self._n_words = len(words.dictionary)
        self._word_of_token = words.indices.to_numpy()
        self._text_of_token = np.repeat(np.arange(self.n_texts), words_per_text)

        delimited_words = "".join(f"<{word}>" for word in words.dictionary.to_pylist())
        code_points = np.frombuffer(delimited_words.encode("utf-32-le"), "<u4")
        char_word_ids = np.repeat(
            np.arange(self._n_words, dtype=np.int32),
            pc.utf8_length(words.dictionary).to_numpy() + 2,
        )
        rolling_hashes = code_points * _HASH_MULTIPLIER
        buckets = []
        ngram_word_ids = []
        for size in range(2, GRAM_SIZES.stop):
            rolling_hashes = (
                rolling_hashes[:-1] ^ code_points[size - 1 :]
            ) * _HASH_MULTIPLIER
            if size in GRAM_SIZES:
                in_same_word = (
                    char_word_ids[: len(rolling_hashes)] == char_word_ids[size - 1 :]
                )
                buckets.append(
                    (
                        rolling_hashes[in_same_word] >> np.uint64(64 - BUCKET_BITS)
                    ).astype(np.int32)
                )
                ngram_word_ids.append(
                    char_word_ids[: len(rolling_hashes)][in_same_word]
                )
        self.buckets = np.concatenate(buckets)
        self._word_of_gram = np.concatenate(ngram_word_ids)

    def bag_sizes(self) -> np.ndarray:
        return self.totals(np.ones(len(self.buckets))) + PADDING_GRAMS

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum `values` over each text's n-grams. `values` must be aligned with `buckets`."""
        word_totals = np.bincount(self._word_of_gram, values, self._n_words)
        return np.bincount(
            self._text_of_token, word_totals[self._word_of_token], self.n_texts
        )

    def counts(
        self, vocabulary: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sorted (text index, bucket, count) triples as arrays, limited to `vocabulary` buckets if given."""
        selection = (
            slice(None)
            if vocabulary is None
            else np.isin(self.buckets, vocabulary, kind="table")
        )
        ngram_word_ids = self._word_of_gram[selection]
        buckets = self.buckets[selection][np.argsort(ngram_word_ids, kind="stable")]
        ngrams_per_word = np.bincount(ngram_word_ids, minlength=self._n_words)
        ngrams_per_token = ngrams_per_word[self._word_of_token]
        ngrams = buckets[
            concat_ranges(
                sizes_to_offsets(ngrams_per_word)[self._word_of_token], ngrams_per_token
            )
        ]
        pairs, counts = np.unique(
            np.repeat(self._text_of_token << BUCKET_BITS, ngrams_per_token) | ngrams,
            return_counts=True,
        )
        return pairs >> BUCKET_BITS, pairs & (2**BUCKET_BITS - 1), counts


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. `embeddings` has one row per `vocabulary` bucket; other n-grams map to the zero vector."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each text. Texts with no words are scored from the bias alone."""
        # The output layer is linear, so it can be applied to each embedding before averaging.
        margins = np.zeros(2**BUCKET_BITS, np.float32)
        margins[self.vocabulary] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        log_odds = np.full(len(texts), float(self.bias[1] - self.bias[0]))
        for rows in bounded_slices(pc.binary_length(texts).to_numpy(), BATCH_BYTES):
            ngrams = Subwords(texts[rows])
            log_odds[rows] += (
                ngrams.totals(margins[ngrams.buckets]) / ngrams.bag_sizes()
            )
        return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class NgramBags:
    """A sparse matrix of relative n-gram frequencies, with one row per text and one column per vocabulary entry."""

    sizes: np.ndarray
    entries: np.ndarray
    shares: np.ndarray

    def dense(self, rows: np.ndarray, n_features: int) -> np.ndarray:
        indices = concat_ranges(sizes_to_offsets(self.sizes)[rows], self.sizes[rows])
        matrix = np.zeros((len(rows), n_features), np.float32)
        matrix[
            np.repeat(np.arange(len(rows)), self.sizes[rows]), self.entries[indices]
        ] = self.shares[indices]
        return matrix


@dataclass(frozen=True)
class TrainingConfig:
    dimensions: int = 16
    steps: int = 800
    batch_size: int = 128
    learning_rate: float = 0.02
    weight_decay: float = 1e-4
    seed: int = 0


def fit_subword_model(
    vocabulary: np.ndarray,
    feature_scores: np.ndarray,
    bags: NgramBags,
    labels: np.ndarray,
    config: TrainingConfig,
) -> SubwordModel:
    """Jointly train the embeddings and the softmax layer with Adam on the cross-entropy loss.

    Features are scaled during training: up for n-grams with a low relative frequency, and down for those
    with low `feature_scores`, so the embeddings of spurious n-grams seen in only a few texts stay near zero.
    """
    rng = np.random.default_rng(config.seed)
    n_features = len(vocabulary)
    bias = np.log(np.bincount(labels, minlength=N_CLASSES) + [1.0, 0.5]).astype(
        np.float32
    )
    weights = rng.normal(
        0, config.dimensions**-0.5, (config.dimensions, N_CLASSES)
    ).astype(np.float32)
    embeddings = np.zeros((n_features, config.dimensions), np.float32)
    if not n_features:
        return SubwordModel(vocabulary, embeddings, weights, bias)

    mean_frequency = np.bincount(bags.entries, bags.shares, n_features) / np.bincount(
        bags.entries, minlength=n_features
    )
    feature_scales = (feature_scores / feature_scores.max() / mean_frequency).astype(
        np.float32
    )
    targets = np.eye(N_CLASSES, dtype=np.float32)[labels]
    optimizer = _Adam([embeddings, weights, bias])
    for step in range(config.steps):
        rows = rng.integers(len(labels), size=config.batch_size)
        inputs = bags.dense(rows, n_features) * feature_scales
        text_embeddings = inputs @ embeddings
        errors = (_softmax(text_embeddings @ weights + bias) - targets[rows]) / len(
            rows
        )
        gradients = [
            inputs.T @ (errors @ weights.T) + config.weight_decay * embeddings,
            text_embeddings.T @ errors + config.weight_decay * weights,
            errors.sum(axis=0),
        ]
        optimizer.step(gradients, config.learning_rate * (1 - step / config.steps))
    return SubwordModel(vocabulary, embeddings * feature_scales[:, None], weights, bias)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


class _Adam:
    """Adam optimizer that updates `parameters` in place."""

    def __init__(self, parameters: list[np.ndarray]):
        self._state = [
            (parameter, np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        self._steps = 0

    def step(self, gradients: list[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        for (parameter, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            parameter -= (
                learning_rate / (1 - 0.9**self._steps) * first_moment / denominator
            )
