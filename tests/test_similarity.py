"""Test the similarity join against a brute-force pairwise comparison. Names and streets are synthetic."""

import random
import string
from itertools import combinations
from pathlib import Path

import pytest

from idmend.operators.similarity import MISS_RATE, Banding, similar_records
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame
from idmend.sources.snapshot import Snapshot
from tests.helpers import collect_rows, session_settings


def true_pairs(records_df):
    shingled_records = []
    rows = collect_rows(records_df, "record_id", "customer_id", "full_name", "street")
    for record_id, customer, name, street in sorted(rows):
        name = (name or "").strip(" ")
        street = (street or "").strip(" ")
        if customer is not None and name and street:
            text = f"{name} {street}".lower()
            shingled_records.append(
                (record_id, customer, {text[i : i + 3] for i in range(len(text) - 2)})
            )
    pairs = {}
    for (id_a, customer_a, trigrams_a), (id_b, customer_b, trigrams_b) in combinations(
        shingled_records, 2
    ):
        intersection_size = len(trigrams_a & trigrams_b)
        similarity = intersection_size / (
            len(trigrams_a) + len(trigrams_b) - intersection_size
        )
        if similarity >= 0.7 and customer_a != customer_b:
            pairs[id_a, id_b] = similarity
    return pairs


def assert_nearly_all_found(records_df):
    expected = true_pairs(records_df)
    actual = collect_rows(similar_records(records_df))
    assert len({(id_a, id_b) for id_a, id_b, _ in actual}) == len(actual)
    assert all(expected[id_a, id_b] == similarity for id_a, id_b, similarity in actual)
    assert len(actual) >= 0.98 * len(expected) > 0


def make_records_df(spark, customers):
    rows = [
        (record_id, customer, name, None, None, street, None, None)
        for record_id, (customer, name, street) in enumerate(customers)
    ]
    return literal_frame(spark, rows, schemas.CUSTOMER_RECORDS)


def test_recall_on_sample_records(spark, sample_dir):
    assert_nearly_all_found(Snapshot(spark, sample_dir).customer_records)


def test_recall_on_adversarial_records_with_many_duplicates(spark, salted, hostile_dir):
    assert_nearly_all_found(Snapshot(spark, hostile_dir).customer_records)


def test_recall_when_many_records_share_an_address(spark):
    rng = random.Random(1)
    names = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(1_200)]
    names += [name[:-1] for name in names[:200]]
    assert_nearly_all_found(
        make_records_df(
            spark, [(name, name, "1 Parcel Locker Avenue") for name in names]
        )
    )


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(2)
    prefix, suffix, other_suffix = (
        "".join(rng.choices(string.ascii_lowercase + "😀é", k=3_000)) for _ in range(3)
    )
    customers = [
        ("A", "Ana", prefix + suffix),
        ("B", "Anna", prefix + suffix),
        ("C", "Ana", prefix + other_suffix),
    ]
    records_df = make_records_df(spark, customers)
    assert collect_rows(similar_records(records_df)) == [
        (0, 1, true_pairs(records_df)[0, 1])
    ]


@pytest.mark.parametrize("n_texts", [0, 1_000, 10**6, 10**10])
def test_banding_meets_recall_target_at_threshold_for_any_table_size(n_texts):
    banding = Banding.fit(n_texts, 0.7)
    assert (1 - 0.7**banding.hashes_per_band) ** banding.n_bands <= MISS_RATE


@pytest.mark.parametrize("n_texts", [10**6, 10**7, 10**10])
def test_large_tables_preserve_recall_without_increasing_shuffle_replication(n_texts):
    banding = Banding.fit(n_texts, 0.7)
    assert banding.n_bands == Banding.fit(10**5, 0.7).n_bands
    sub_bucket_collision_prob = (
        1 - (1 - 0.7**banding.hashes_per_parting) ** banding.n_partings
    )
    assert (
        1 - 0.7**banding.hashes_per_band * sub_bucket_collision_prob
    ) ** banding.n_bands <= MISS_RATE


def test_recall_with_sub_bucketing_across_arrow_batches(spark, monkeypatch):
    large_table_banding = Banding.fit(10**7, 0.7)
    monkeypatch.setattr(Banding, "fit", lambda n_texts, threshold: large_table_banding)
    rng = random.Random(3)
    names = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(1_200)]
    names += [name[:-1] for name in names[:200]]
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        assert_nearly_all_found(
            make_records_df(
                spark, [(name, name, "1 Parcel Locker Avenue") for name in names]
            )
        )


def test_pair_is_emitted_once_when_bands_hash_to_same_bucket(spark):
    # The corrupted name is synthetic. A trigram of NUL characters is the minimum under every hash function.
    records_df = make_records_df(
        spark, [(customer, "Ana\0\0\0", "12 Oak Lane") for customer in "AB"]
    )
    assert collect_rows(similar_records(records_df)) == [(0, 1, 1.0)]


def test_false_positive_pairs_of_long_texts_are_not_materialized(spark):
    rng = random.Random(4)
    streets = ["".join(rng.choices("abcdefghij", k=1_000)) for _ in range(60)]
    records_df = make_records_df(
        spark,
        [
            (f"C{i}", "Ana", street)
            for i, street in enumerate([*streets, streets[0][5:]])
        ],
    )
    with scratch.job_scope(spark):
        assert collect_rows(similar_records(records_df)) == [
            (0, 60, true_pairs(records_df)[0, 60])
        ]
        staged_paths = Path(scratch.new_scratch_path(spark, "unused")).parent.glob(
            "stage-*"
        )
        assert max(spark.read.parquet(str(path)).count() for path in staged_paths) == 61
