"""Model-based and fuzzy matching. The tests evaluate these queries by their accuracy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.models import pair_matcher, shipping_lag
from idmend.operators import similarity
from idmend.plans import map_jobs
from idmend.queries import sandbox
from idmend.queries.period import BACKFILL_END
from idmend.sources import schemas
from idmend.sources.snapshot import Snapshot


def learn_pair_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on manually labeled pairs to predict whether two records match, and score every pair."""
    snapshot = Snapshot(spark, data_dir)
    return pair_matcher.score_labeled_pairs(
        snapshot.reviewed_pairs, snapshot.customer_records
    )


def learn_identity_map(
    spark: SparkSession, data_dir: str, day: date = BACKFILL_END
) -> DataFrame:
    """Write and return an effective-dated identity map built by a trained matcher, preserving existing identities."""
    snapshot = Snapshot(spark, data_dir)
    target_table = sandbox.new_table(spark, schemas.MATCHES)
    return map_jobs.relearn_identity_map(
        snapshot.customer_records,
        snapshot.reviewed_pairs,
        snapshot.matches,
        day,
        target_table,
    )


def learn_demand_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model each sender's shipping lag, and estimate the demand timestamp of every shipped row."""
    return shipping_lag.learn_demand_times(Snapshot(spark, data_dir).conversions)


def similar_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find record pairs from different customers by fuzzy matching on name and street."""
    return similarity.similar_records(Snapshot(spark, data_dir).customer_records)
