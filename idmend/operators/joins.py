"""Skew-resistant joins, for data in which one key holds a large share of the rows.

A walk-in account, a placeholder key or one huge file would otherwise land in a single task.
Adaptive query execution can't be relied on to split it, because it skips joins whose other side is
already grouped by the key, which applies to nearly every join here. Instead, hot keys are detected
by sampling and salted: their rows are distributed over several salts, and the matching rows on the
other side are replicated to each. Sampling affects only the partitioning, never the result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.sources import schemas
from idmend.sources.frames import literal_frame, count_rows_by_day
from idmend.sources.sizes import is_broadcastable

ROWS_PER_SALT_SETTING = "spark.idmend.rowsPerSalt"
DEFAULT_ROWS_PER_SALT = 20_000
SAMPLED_ROWS_PER_SALT = 40
# Skip sampling for key columns this small (a few hundred thousand rows): a single-task join is just as fast.
UNMEASURED_BYTES = 2_500_000
# In a span join each row may be compared with thousands of spans, so far fewer rows can stall a task.
UNMEASURED_SPAN_JOIN_BYTES = 250_000
# Bounds the broadcast list of hot keys to a few megabytes. Any key beyond it holds under 0.001 percent of the rows.
MAX_HOT_KEYS = 100_000
# Salts are hash-partitioned, so an even load needs several per partition. More would only increase replication.
SALTS_PER_PARTITION = 8
DAY_SLOTS = 32

_SALTS = schemas.build_schema(_key_hash=schemas.LONG, _n_salts=schemas.LONG)


@dataclass(frozen=True)
class HotKeys:
    """The number of salts for each hot key, indexed by key hash. Falsy if there are no hot keys."""

    salts: DataFrame | None = None

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        *keys: str,
        rows_per_salt: int | None = None,
        unmeasured_bytes: int = UNMEASURED_BYTES,
    ) -> HotKeys:
        """Sample the key columns to detect keys with more than `rows_per_salt` rows. Small inputs are skipped."""
        if is_broadcastable(df.select(*keys), unmeasured_bytes):
            return cls()
        if rows_per_salt is None:
            rows_per_salt = int(
                df.sparkSession.conf.get(
                    ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT)
                )
            )
        max_salts = SALTS_PER_PARTITION * _shuffle_partitions(df)
        sampled_per_salt = min(rows_per_salt, SAMPLED_ROWS_PER_SALT)
        salt_counts = (
            df.select(*keys)
            .sample(sampled_per_salt / rows_per_salt, seed=0)
            .groupBy(F.xxhash64(*keys))
            .agg(
                F.least(
                    F.ceil(F.count("*") / sampled_per_salt), F.lit(max_salts)
                ).alias("n_salts")
            )
            .filter(F.col("n_salts") > 1)
            .orderBy(F.desc("n_salts"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        return (
            cls(literal_frame(df.sparkSession, salt_counts, _SALTS))
            if salt_counts
            else cls()
        )

    @classmethod
    def for_span_join(cls, df: DataFrame, on: str = "customer_id") -> HotKeys:
        return cls.measure(df, on, unmeasured_bytes=UNMEASURED_SPAN_JOIN_BYTES)

    def __bool__(self) -> bool:
        return self.salts is not None

    def mark(self, df: DataFrame, *keys: str) -> DataFrame:
        """Add `_n_salts`, which is null unless the row's key is hot."""
        return self._join(df, keys, "left").drop("_key_hash")

    def split(self, df: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with a hot key and all remaining rows."""
        return self._join(df, keys, "left_semi"), self._join(df, keys, "left_anti")

    def _join(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.salts), F.xxhash64(*keys) == F.col("_key_hash"), how
        )


# For inputs already aggregated to a bounded number of rows per key, such as one per day.
NO_HOT_KEYS = HotKeys()


def day_totals_and_hot_customers(
    df: DataFrame, n_days: int
) -> tuple[Counter[date], HotKeys]:
    """Compute exact row counts for the `n_days` load days in `df`, and `HotKeys.for_span_join`, in one scan."""
    if is_broadcastable(df.select("customer_id"), UNMEASURED_SPAN_JOIN_BYTES):
        return count_rows_by_day(df), NO_HOT_KEYS
    rows_per_salt = int(
        df.sparkSession.conf.get(ROWS_PER_SALT_SETTING, str(DEFAULT_ROWS_PER_SALT))
    )
    max_salts = SALTS_PER_PARTITION * _shuffle_partitions(df)
    sampled_per_salt = min(rows_per_salt, SAMPLED_ROWS_PER_SALT)
    sampled_key = F.when(
        F.rand(0) < sampled_per_salt / rows_per_salt, F.xxhash64("customer_id")
    )
    is_day_total = F.col("partition_date").isNotNull()
    groups = (
        df.withColumn("key_hash", sampled_key)
        .groupingSets([["partition_date"], ["key_hash"]], "partition_date", "key_hash")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "n_salts",
            F.least(F.ceil(F.col("n_rows") / sampled_per_salt), F.lit(max_salts)),
        )
        .filter(is_day_total | (F.col("key_hash").isNotNull() & (F.col("n_salts") > 1)))
        .orderBy(is_day_total.desc(), F.desc("n_salts"))
        .limit(n_days + MAX_HOT_KEYS)
        .collect()
    )
    totals = Counter(
        {group.partition_date: group.n_rows for group in groups if group.partition_date}
    )
    salt_counts = [
        (group.key_hash, group.n_salts) for group in groups if not group.partition_date
    ]
    return totals, (
        HotKeys(literal_frame(df.sparkSession, salt_counts, _SALTS))
        if salt_counts
        else NO_HOT_KEYS
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    where: Column | None = None,
    hot: HotKeys | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join `df`, which may have hot keys, to a `lookup_df` with few rows per key.

    `how` is "inner", "left", "left_semi" or "left_anti", and `where` is an additional join
    condition. Pass `hot` when `df` is expensive to compute and a cheaper DataFrame has the same
    hot keys. Salting is skipped if `lookup_df` is small enough for Spark to broadcast.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if is_broadcastable(lookup_df):
        hot = NO_HOT_KEYS
    elif hot is None:
        hot = HotKeys.measure(df, *join_keys)
    if hot:
        df = _assign_salts(hot.mark(df, *join_keys))
        lookup_df = _copy_per_salt(hot.mark(lookup_df, *join_keys))
        join_keys.append("_salt")
    return _join(df, lookup_df, join_keys, how, where, nulls_match).drop("_salt")


def span_join(
    df: DataFrame,
    spans: DataFrame,
    day: Column,
    how: str = "left",
    *,
    on: str = "customer_id",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Range-join each row to its customer's `spans` where `day` is between `first_day` and `last_day`, inclusive.

    Hot customers are also bucketed into day slots, and each span is replicated only to the slots
    it covers. Each row is then compared with a fraction of the customer's spans, which matters
    once years of daily repairs have produced thousands of them.
    """
    join_keys = [on]
    hot = HotKeys.for_span_join(df, on) if hot is None else hot
    if hot:
        can_broadcast = is_broadcastable(spans)
        is_hot = F.col("_n_salts").isNotNull()
        first = F.unix_date("first_day")
        last = F.unix_date("last_day")
        slot_days = F.when(
            is_hot, F.sequence(first, F.least(last, first + DAY_SLOTS - 1))
        ).otherwise(F.lit([0]))
        spans = hot.mark(spans, on).withColumn("_slot", F.explode(slot_days))
        df = hot.mark(df, on).withColumn(
            "_slot", F.when(is_hot, F.unix_date(day)).otherwise(0)
        )
        df, spans = (
            side.withColumn("_slot", F.pmod("_slot", F.lit(DAY_SLOTS)))
            for side in (df, spans)
        )
        join_keys.append("_slot")
        if can_broadcast:
            df, spans = df.drop("_n_salts"), F.broadcast(spans.drop("_n_salts"))
        else:
            df, spans = _assign_salts(df), _copy_per_salt(
                _repartition_hot_spans(spans, on, "_slot", "first_day")
            )
            join_keys.append("_salt")
    in_span = day.between(F.col("first_day"), F.col("last_day"))
    return _join(df, spans, join_keys, how, in_span).drop(
        "_slot", "_salt", "first_day", "last_day"
    )


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _repartition_hot_spans(marked: DataFrame, *cols: str) -> DataFrame:
    """Repartition hot spans to replicate them in parallel, since a window leaves each customer in one partition."""
    is_hot = F.col("_n_salts").isNotNull()
    return marked.filter(~is_hot).unionByName(
        marked.filter(is_hot).repartition(_shuffle_partitions(marked), *cols)
    )


def _assign_salts(marked: DataFrame) -> DataFrame:
    # Use a hash rather than a random number so that a retried task assigns the same salts. Rows without
    # `ingest_seq` may be exact duplicates, distinguishable only by their partition ID.
    hash_cols = (
        ["ingest_seq"]
        if "ingest_seq" in marked.columns
        else [*marked.columns, F.spark_partition_id()]
    )
    salt = F.pmod(F.xxhash64(*hash_cols), "_n_salts")
    return marked.withColumn("_salt", F.coalesce(salt, F.lit(0))).drop("_n_salts")


def _copy_per_salt(marked: DataFrame) -> DataFrame:
    last_salt = F.coalesce(F.col("_n_salts") - 1, F.lit(0))
    return marked.withColumn("_salt", F.explode(F.sequence(F.lit(0), last_salt))).drop(
        "_n_salts"
    )


def _join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    where: Column | None,
    nulls_match: bool = False,
) -> DataFrame:
    right_keys = {key: f"_their_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    joined = left.join(
        right.withColumnsRenamed(right_keys),
        conditions if where is None else [*conditions, where],
        how,
    )
    return joined.drop(*right_keys.values())
