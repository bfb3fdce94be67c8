"""Bloom filters stored as tables with one row per 64-bit word, so they can be built and probed in parallel.

All bits for a key fall in the same word, so a probe is an equi-join on the word index.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.operators.joins import lookup
from idmend.sources.sizes import estimate_size_bytes, is_broadcastable

# Three keys per word at six bits each gives a false positive rate of about 0.15 percent.
KEYS_PER_WORD = 3
BITS_PER_KEY = 6
# Memory limit for a broadcast filter, at about 40 bytes per word in a hash table.
MAX_FILTER_BYTES_SETTING = "spark.idmend.maxFilterBytes"
DEFAULT_MAX_FILTER_BYTES = 160_000_000
BYTES_PER_WORD = 40
# At this load, the filter still rejects five in six absent keys.
MAX_KEYS_PER_WORD = 12
# Prefilter only when the larger table is at least this many times the size of the smaller.
MIN_SIZE_RATIO = 4


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_words))


def _bit_mask(key: str) -> Column:
    bit_hash = F.xxhash64(F.lit("bits"), key)
    positions = [
        F.shiftright(bit_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(BITS_PER_KEY)
    ]
    bits = [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in positions
    ]
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _might_contain(key: str) -> Column:
    return F.bitwise_not("bits").bitwiseAND(_bit_mask(key)).eqNullSafe(0)


def _build_filter_words(keys: DataFrame, key: str, n_words: int) -> DataFrame:
    return keys.groupBy(_word_index(key, n_words).alias("word_no")).agg(
        F.bit_or(_bit_mask(key)).alias("bits")
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, *, filtered: bool = False
) -> DataFrame:
    """Use a Bloom filter to drop most rows whose `key` isn't in `keys_df`, without shuffling `df`.

    Matching rows are always kept. A daily load or batch is tiny compared with the published keys or the
    identity map, so filtering those during the scan reduces the input to the exact join that must follow.
    Nothing is dropped if `keys_df` is too large for a broadcast filter, or not much smaller than `df`.

    Sizes are estimated from files. Set `filtered` if `keys_df` is a subset of a larger table, to count rows instead.
    """
    build_keys = keys_df.select(key).dropna()
    probe_keys = df.select(key)
    if is_broadcastable(probe_keys) or (
        not filtered
        and estimate_size_bytes(probe_keys)
        < MIN_SIZE_RATIO * estimate_size_bytes(build_keys)
    ):
        return df
    max_bytes = int(
        df.sparkSession.conf.get(
            MAX_FILTER_BYTES_SETTING, str(DEFAULT_MAX_FILTER_BYTES)
        )
    )
    n_keys = build_keys.count()
    max_words = max(max_bytes // BYTES_PER_WORD, 1)
    if n_keys > max_words * MAX_KEYS_PER_WORD or (
        filtered and probe_keys.count() < MIN_SIZE_RATIO * n_keys
    ):
        return df
    n_words = min(n_keys // KEYS_PER_WORD + 1, max_words)
    in_filter = (_word_index(key, n_words) == F.col("word_no")) & _might_contain(key)
    return df.join(
        F.broadcast(_build_filter_words(build_keys, key, n_words)),
        in_filter,
        "left_semi",
    )


def build_key_filter(published: DataFrame) -> DataFrame:
    """Build a Bloom filter of the published keys for storage, using under three bytes per key."""
    keys = published.select("unique_key").dropna()
    n_words = keys.count() // KEYS_PER_WORD + 1
    return _build_filter_words(keys, "unique_key", n_words).withColumn(
        "n_words", F.lit(n_words).cast("long")
    )


def flag_maybe_published(raw: DataFrame, key_filter: DataFrame) -> DataFrame:
    """Flag each keyed raw row with `maybe_published`. False is definitive; true requires an exact check."""
    first_row = key_filter.select("n_words").first()
    word_index = _word_index("unique_key", first_row.n_words if first_row else 1).alias(
        "word_no"
    )
    probed = lookup(
        raw.select("ingest_seq", "unique_key", word_index).dropna(),
        key_filter,
        "word_no",
    )
    return probed.select(
        "ingest_seq",
        "unique_key",
        _might_contain("unique_key").alias("maybe_published"),
    )
