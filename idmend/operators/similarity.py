"""Fuzzy matching of customer records on name and street.

Texts are deduplicated first. MinHash LSH then assigns similar texts to the same buckets, and
exact similarity is computed only for texts that share a bucket. Each text is shuffled once per
band, so the band count is capped: large tables subdivide their buckets within each task instead.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idmend.functions.contacts import jaccard, trigrams
from idmend.operators.joins import HotKeys, lookup
from idmend.sources import scratch

# Pickle this module by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SIMILARITY_THRESHOLD = 0.7
# False negative rate for a pair exactly at the threshold. It drops quickly at higher similarities.
MISS_RATE = 0.005
# Buckets with more texts than this are split before pairwise comparison.
LARGE_BUCKET_THRESHOLD = 400
BUCKET_SAMPLE_FRACTION = 0.05
# More hashes per band would require more bands, and so more copies of each text in the shuffle.
MAX_HASHES_PER_BAND = 5
# Buckets up to this size are subdivided within a task. Larger ones are split before the shuffle.
MAX_SUBDIVIDED_BUCKET_SIZE = 20_000
# Small enough for a task to sort in memory.
MEMBERS_PER_TASK = 1_000_000
# Pairs with more trigrams than this in total saturate their bitmap signatures, which weakens the filter.
SIGNATURE_BITS = 128


@dataclass(frozen=True)
class _TrigramBatch:
    """The trigrams of a batch of texts, stored as a flat integer array with a start offset per text.

    Spark would interpret higher-order functions per element; numpy vectorizes each hash over the batch.
    """

    values: np.ndarray
    starts: np.ndarray
    _sets: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def of(cls, texts: pa.Array) -> _TrigramBatch:
        codepoints = np.frombuffer(
            "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        ends = np.cumsum(pc.utf8_length(texts).to_numpy())
        grams = np.delete(
            codepoints << 42 | np.roll(codepoints, -1) << 21 | np.roll(codepoints, -2),
            [ends - 1, ends - 2],
        )
        return cls(grams, np.append(0, ends[:-1]) - 2 * np.arange(len(texts)))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.values))

    def mixed(
        self, multipliers: np.ndarray, seeds: np.ndarray | None = None
    ) -> _TrigramBatch:
        """Return a batch of hashed trigrams, optionally using per-text `seeds`."""
        values = (
            self.values
            if seeds is None
            else self.values ^ np.repeat(seeds, self.counts)
        )
        for multiplier in multipliers:
            values = (values ^ values >> 31) * multiplier
        return _TrigramBatch(values, self.starts)

    def min_hash(self, multipliers: np.ndarray) -> np.ndarray:
        """Return one hash per text, combining its MinHash values for all `multipliers`."""
        return sum(
            np.minimum.reduceat(self.values * factor, self.starts) * factor
            for factor in multipliers
        )

    def outlines(self) -> list[np.ndarray]:
        """Return a 128-bit bitmap signature per text as two 64-bit words. Each trigram sets one bit."""
        bits = 1 << (self.values >> 57 & 63)
        is_high = self.values >> 63
        return [
            np.bitwise_or.reduceat(bits * (is_high == word), self.starts)
            for word in (0, 1)
        ]

    def similarity(self, a: int, b: int) -> float:
        """Return the exact Jaccard similarity of the texts at indices `a` and `b`."""
        for index in (a, b):
            if index not in self._sets:
                end = self.starts[index + 1] if index + 1 < len(self.starts) else None
                self._sets[index] = np.unique(self.values[self.starts[index] : end])
        n_shared = len(np.intersect1d(self._sets[a], self._sets[b], assume_unique=True))
        return n_shared / (len(self._sets[a]) + len(self._sets[b]) - n_shared)


def _hash_multipliers(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(
        2**64, size=shape, dtype=np.uint64
    ) | np.uint64(1)


def _required_trials(collision_prob: float, miss_rate: float) -> int:
    return math.ceil(
        math.log(miss_rate) / math.log1p(-min(collision_prob, 1 - miss_rate))
    )


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Tasks subdivide each large bucket with extra hashes, in `n_partings` rounds."""

    n_bands: int
    hashes_per_band: int
    n_partings: int = 0
    hashes_per_parting: int = 0

    @classmethod
    def fit(cls, n_texts: int, threshold: float) -> Banding:
        """Choose enough bands and subdivision rounds to keep the false negative rate within `MISS_RATE`.
        Unrelated texts collide on about one hash in ten, so each tenfold increase in texts needs one more
        hash to keep random collisions per text constant. Hashes go to the bands first, then to subdivision.
        """
        n_hashes = max(4, math.floor(math.log10(max(n_texts, 1))))
        per_band = min(n_hashes, MAX_HASHES_PER_BAND)
        n_bands = _required_trials(threshold**per_band, MISS_RATE)
        # The fraction of bucket collisions that subdivision may lose for a pair at the threshold.
        miss_budget = 1 - (1 - MISS_RATE ** (1 / n_bands)) / threshold**per_band
        if n_hashes == per_band or miss_budget <= 0:
            return cls(n_bands, per_band)
        # One extra hash offsets the additional random collisions from running multiple rounds.
        per_round = n_hashes - per_band + 1
        return cls(
            n_bands,
            per_band,
            _required_trials(threshold**per_round, miss_budget),
            per_round,
        )

    def members(self, texts: DataFrame) -> DataFrame:
        """Return one row per text and band with its `bucket`. Each `text` must have at least three code points."""
        multipliers = _hash_multipliers(0, self.n_bands, self.hashes_per_band)

        @F.arrow_udf("array<bigint>")
        def compute_buckets(batch: pa.Array) -> pa.Array:
            grams = _TrigramBatch.of(batch).mixed(multipliers[0])
            buckets = np.stack([grams.min_hash(band) for band in multipliers], axis=1)
            offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(multipliers)
            return pa.ListArray.from_arrays(offsets, buckets.ravel().view(np.int64))

        return texts.select(
            "id", "text", F.explode(compute_buckets("text")).alias("bucket")
        )

    def meetings(
        self, members: pa.RecordBatch, threshold: float
    ) -> Iterator[pa.RecordBatch]:
        """Yield candidate text pairs from `members`, which must hold complete buckets sorted by bucket."""
        _, sizes = np.unique(members["bucket"].to_numpy(), return_counts=True)
        sizes = np.repeat(sizes, sizes)
        needs_subdivision = (sizes > LARGE_BUCKET_THRESHOLD) & (self.n_partings > 0)
        for subdivide in (False, True):
            selected = members.filter((sizes > 1) & (needs_subdivision == subdivide))
            if not selected.num_rows:
                continue
            texts, buckets = selected["text"], selected["bucket"].to_numpy().view(
                np.uint64
            )
            # Seed by bucket so that a pair's subdivision collisions are independent across bands.
            grams = _TrigramBatch.of(texts).mixed(_hash_multipliers(1, 2), buckets)
            multipliers = _hash_multipliers(2, self.n_partings, self.hashes_per_parting)
            groupings = (
                [buckets + grams.min_hash(factors) for factors in multipliers]
                if subdivide
                else [buckets]
            )
            for index_pairs in _candidate_index_pairs(grams, groupings, threshold):
                yield pa.record_batch(
                    [texts.take(side) for side in index_pairs], ["text_a", "text_b"]
                )


def _candidate_index_pairs(
    grams: _TrigramBatch, groupings: list[np.ndarray], threshold: float
) -> Iterator[np.ndarray]:
    """Yield index pairs of texts that collide in any of `groupings`, pruning those that can't reach `threshold`.

    The bitmap filter removes nearly all random collisions. Shared trigrams set the same signature
    bits, so the Hamming distance is a lower bound on the number of unshared trigrams.
    (Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins".)
    Long texts saturate their signatures, so they are compared exactly here, before pairs are shuffled.
    """
    n_grams = grams.counts
    features = [*grams.outlines(), n_grams * ((1 - threshold) / (1 + threshold))]
    buffered, n_buffered = [], 0
    for round_index, groups in enumerate(groupings):
        order = np.argsort(groups)
        low, high, mismatch_budget = (feature[order] for feature in features)
        a, offset = np.arange(len(order)), 1
        n_following = np.searchsorted(groups[order], groups[order], "right") - a - 1
        while len(a := a[n_following[a] >= offset]):
            b, offset = a + offset, offset + 1
            hamming_distance = np.bitwise_count(low[a] ^ low[b]) + np.bitwise_count(
                high[a] ^ high[b]
            )
            is_candidate = (
                hamming_distance < mismatch_budget[a] + mismatch_budget[b] + 1
            )
            if not is_candidate.any():
                continue
            pairs = order[np.stack([a[is_candidate], b[is_candidate]])]
            for prior_groups in groupings[:round_index]:
                pairs = pairs[:, prior_groups[pairs[0]] != prior_groups[pairs[1]]]
            keep_mask = n_grams[pairs].sum(axis=0) <= SIGNATURE_BITS
            keep_mask[~keep_mask] = [
                grams.similarity(*pair) >= threshold
                for pair in pairs[:, ~keep_mask].T.tolist()
            ]
            buffered.append(pairs[:, keep_mask])
            n_buffered += keep_mask.sum()
            if n_buffered > len(order):
                yield np.hstack(buffered)
                buffered, n_buffered = [], 0
    if n_buffered:
        yield np.hstack(buffered)


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk `batches`, which must be sorted by bucket, so that no bucket spans two batches."""
    remainder = []
    for batch in batches:
        members = pa.concat_batches([*remainder, batch])
        buckets = members["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield members.slice(0, last_bucket_start)
        remainder = [members.slice(last_bucket_start)]
    yield from remainder


def similar_records(
    records: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Return cross-customer record pairs whose name and street reach `threshold` trigram Jaccard similarity."""
    name = F.trim("full_name")
    street = F.trim("street")
    valid_records = records.filter(
        F.col("customer_id").isNotNull() & (name != "") & (street != "")
    ).select(
        "record_id",
        "customer_id",
        F.lower(F.concat_ws(" ", name, street)).alias("text"),
    )
    is_shared = F.min("customer_id") != F.max("customer_id")
    texts = scratch.stage(
        valid_records.groupBy("text").agg(
            F.min("record_id").alias("id"), is_shared.alias("shared")
        )
    )
    exact_matches = texts.filter("shared").select("text", "text", F.lit(1.0))
    return _record_pairs(
        valid_records, similar_texts(texts, threshold).union(exact_matches)
    )


def _record_pairs(records: DataFrame, text_pairs: DataFrame) -> DataFrame:
    """Expand text pairs into pairs of records from different customers.

    Each record is joined first to the other customers that have the paired text, and then to their
    records. This avoids comparing one customer's duplicates of a text with each other.
    """
    side_a, side_b = (
        records.toDF(f"record_{side}", f"customer_{side}", f"text_{side}")
        for side in "ab"
    )
    hot_texts = HotKeys.measure(records, "text", rows_per_salt=LARGE_BUCKET_THRESHOLD)
    matched_customers = lookup(
        side_b.drop("record_b").distinct(), text_pairs, "text_b", "inner", hot=hot_texts
    )
    customer_a = F.col("customer_a")
    customer_b = F.col("customer_b")
    condition = F.when(
        F.col("text_a") == F.col("text_b"), customer_a < customer_b
    ).otherwise(customer_a != customer_b)
    record_customer_pairs = lookup(
        side_a, matched_customers, "text_a", "inner", where=condition, hot=hot_texts
    )
    return lookup(
        side_b, record_customer_pairs, ["text_b", "customer_b"], "inner"
    ).select(
        F.least("record_a", "record_b").alias("record_id_a"),
        F.greatest("record_a", "record_b").alias("record_id_b"),
        "similarity",
    )


def similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return similar unordered pairs (`text_a`, `text_b`, `similarity`) of the distinct `texts` (`id`, `text`)."""
    with scratch.ScratchWorkspace(texts.sparkSession, "buckets") as workspace:
        pairs = _candidate_text_pairs(texts, threshold, workspace)
        similarity = jaccard(trigrams(F.col("text_a")), trigrams(F.col("text_b")))
        # Materialize before filtering, or Spark would compute the similarity for both the filter and the output.
        scored = scratch.stage(
            pairs.select("text_a", "text_b", similarity.alias("similarity"))
        )
    return scored.filter(F.col("similarity") >= threshold)


def _candidate_text_pairs(
    texts: DataFrame, threshold: float, workspace: scratch.ScratchWorkspace
) -> DataFrame:
    spark, n_texts = texts.sparkSession, texts.count()
    banding = Banding.fit(n_texts, threshold)
    members = banding.members(texts)
    # The sample is only used to choose the cheaper of two search strategies for each bucket.
    sampled_sizes = (
        banding.members(texts.sample(BUCKET_SAMPLE_FRACTION, seed=0))
        .groupBy("bucket")
        .count()
    )
    max_bucket_size = (
        MAX_SUBDIVIDED_BUCKET_SIZE if banding.n_partings else LARGE_BUCKET_THRESHOLD
    )
    hot_buckets = workspace.stage(
        sampled_sizes.filter(F.col("count") > max_bucket_size * BUCKET_SAMPLE_FRACTION)
    )
    if not hot_buckets.isEmpty():
        hot_members = workspace.stage(
            lookup(members, hot_buckets, "bucket", "left_semi")
        )
        rebucketed = _split_by_rare_grams(hot_members, texts, threshold, workspace)
        members = lookup(members, hot_buckets, "bucket", "left_anti").unionByName(
            rebucketed
        )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_buckets(batches):
            yield from banding.meetings(batch, threshold)

    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_texts * banding.n_bands / MEMBERS_PER_TASK),
    )
    return (
        members.select("bucket", "text")
        .repartition(n_tasks, "bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_candidates, "text_a string, text_b string")
        .filter(F.col("text_a") != F.col("text_b"))
        .select(
            F.least("text_a", "text_b").alias("text_a"),
            F.greatest("text_a", "text_b").alias("text_b"),
        )
        .distinct()
    )


def _split_by_rare_grams(
    members: DataFrame,
    texts: DataFrame,
    threshold: float,
    workspace: scratch.ScratchWorkspace,
) -> DataFrame:
    """Use prefix filtering to split buckets skewed by a common street or name, without losing similar pairs.

    Two texts at the threshold lack at most 1 - threshold of each other's trigrams. With trigrams
    sorted by ascending frequency, their prefixes must therefore overlap. Texts that share only
    the bucket's frequent trigrams are separated.
    """
    gram = F.explode(trigrams(F.col("text"))).alias("gram")
    grams = workspace.stage(texts.join(members, "id", "left_semi").select("id", gram))
    n_grams = F.size("ranked")
    prefix_length = (n_grams - F.floor(n_grams * threshold) + 1).cast("int")
    rare_grams = (
        lookup(grams, grams.groupBy("gram").count(), "gram", "inner")
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "gram")))["gram"].alias(
                "ranked"
            )
        )
        .select("id", F.slice("ranked", 1, prefix_length).alias("gram"))
    )
    return (
        members.join(rare_grams, "id")
        .withColumn("gram", F.explode("gram"))
        .withColumn("bucket", F.xxhash64("bucket", "gram"))
        .drop("gram")
    )
