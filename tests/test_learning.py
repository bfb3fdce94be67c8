"""Tests for the trained models, evaluated on held-out data. All personal details are synthetic."""

from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from idmend.models.identity_map import (
    Profiles,
    generate_candidate_pairs,
    learn_identities,
)
from idmend.models.pair_matcher import (
    PairMatcher,
    normalize_contact_details,
    score_labeled_pairs,
)
from idmend.models.shipping_lag import learn_demand_times
from idmend.operators.clusters import MAX_SHARING_CUSTOMERS
from idmend.operators.decisions import apply_updates
from idmend.operators.timeline import winning_identities_on
from idmend.sources import schemas, scratch
from idmend.sources.frames import literal_frame
from idmend.sources.snapshot import Snapshot
from tests.helpers import collect_multiset, march, match, matches, collect_rows, values

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def tables(spark, sample_dir):
    return Snapshot(spark, sample_dir)


def f1_score(labels_and_predictions):
    counts = Counter(labels_and_predictions)
    return (
        2
        * counts[True, True]
        / (2 * counts[True, True] + counts[True, False] + counts[False, True])
    )


@pytest.fixture(scope="module")
def scores(tables):
    return score_labeled_pairs(tables.reviewed_pairs, tables.customer_records)


def test_matcher_meets_f1_threshold_on_held_out_pairs(tables, scores):
    held_out_df = scores.filter("held_out").join(tables.reviewed_pairs, "pair_id")
    assert f1_score(collect_rows(held_out_df, "same_person", "predicted")) >= 0.9


def test_scores_are_independent_of_held_out_labels_and_pair_order(tables, scores):
    label = F.col("same_person")
    modified_pairs_df = tables.reviewed_pairs.withColumns(
        {
            "record_id_a": F.col("record_id_b"),
            "record_id_b": F.col("record_id_a"),
            "same_person": F.when(F.col("pair_id") % 5 == 0, ~label).otherwise(label),
        }
    )
    rescored_df = score_labeled_pairs(modified_pairs_df, tables.customer_records)
    assert dict(collect_rows(rescored_df, "pair_id", "score")) == pytest.approx(
        dict(collect_rows(scores, "pair_id", "score"))
    )


@pytest.mark.parametrize("verdict", ["same_person", "true", "CAST(NULL AS BOOLEAN)"])
def test_every_pair_with_both_records_gets_a_probability(spark, hostile_dir, verdict):
    snapshot = Snapshot(spark, hostile_dir)
    pairs_df = snapshot.reviewed_pairs.withColumn("same_person", F.expr(verdict))
    scored_df = score_labeled_pairs(pairs_df, snapshot.customer_records)
    assert values(scored_df, "pair_id") == values(
        pairs_df.filter("greatest(record_id_a, record_id_b) < 200"), "pair_id"
    )
    assert all(0 <= score <= 1 for score in values(scored_df, "score"))


def test_lag_model_halves_mae_of_median_baseline(tables):
    estimates_df = learn_demand_times(tables.conversions).join(
        tables.conversions, "ingest_seq"
    )
    labeled_df = estimates_df.dropna(subset="demand_date_utc")
    rows = collect_rows(
        labeled_df,
        "held_out",
        "predicted_lag_hours",
        "shipped_date_utc",
        "demand_date_utc",
    )
    lags = [
        (held_out, predicted, (shipped - demand) / HOUR)
        for held_out, predicted, shipped, demand in rows
    ]
    median_lag = median(
        lag for held_out, _, lag in lags if not held_out and 0 <= lag <= 720
    )
    held_out_lags = [
        (predicted, lag)
        for held_out, predicted, lag in lags
        if held_out and 0 <= lag <= 720
    ]
    assert mean(abs(predicted - lag) for predicted, lag in held_out_lags) <= 0.5 * mean(
        abs(median_lag - lag) for _, lag in held_out_lags
    )


def test_lag_estimates_cover_all_shipped_rows_without_held_out_leakage(
    spark, salted, hostile_dir
):
    conversions_df = Snapshot(spark, hostile_dir).conversions
    shipped_times = dict(
        collect_rows(
            conversions_df.dropna(subset="shipped_date_utc"),
            "ingest_seq",
            "shipped_date_utc",
        )
    )
    estimates = sorted(collect_rows(learn_demand_times(conversions_df)))
    assert [row[0] for row in estimates] == sorted(shipped_times)
    for seq, _, lag, demand in estimates:
        assert 0 <= lag <= 720 and (
            shipped_times[seq] - demand
        ) / HOUR == pytest.approx(lag)

    masked_demand_time = F.when(
        F.col("ingest_seq") % 5 == 0, F.col("shipped_date_utc")
    ).otherwise(F.col("demand_date_utc"))
    assert (
        sorted(
            collect_rows(
                learn_demand_times(
                    conversions_df.withColumn("demand_date_utc", masked_demand_time)
                )
            )
        )
        == estimates
    )


def test_identity_learning_is_accurate_idempotent_and_independent_of_record_ids(tables):
    records_df = tables.customer_records
    day = march(30)
    training_df = tables.reviewed_pairs.filter("pair_id % 5 <> 0")
    decisions_df = scratch.stage(
        learn_identities(records_df, training_df, tables.matches, day).decisions
    )
    learned_map_df = scratch.stage(apply_updates(tables.matches, decisions_df))

    customers = dict(collect_rows(records_df, "record_id", "customer_id"))
    identities = dict(collect_rows(winning_identities_on(learned_map_df, day)))
    held_out = collect_rows(tables.reviewed_pairs.filter("pair_id % 5 = 0"))
    pairs = [(customers[a], customers[b], label) for _, a, b, label in held_out]
    assert (
        f1_score(
            (label, identities[a] == identities[b])
            for a, b, label in pairs
            if a and b and a != b
        )
        >= 0.9
    )
    assert learn_identities(
        records_df, training_df, learned_map_df, day
    ).decisions.isEmpty()

    renumbered_records_df = records_df.withColumn("record_id", -F.col("record_id"))
    renumbered_pairs_df = training_df.withColumns(
        {name: -F.col(name) for name in ("record_id_a", "record_id_b")}
    )
    assert collect_multiset(
        learn_identities(
            renumbered_records_df, renumbered_pairs_df, tables.matches, day
        ).decisions
    ) == collect_multiset(decisions_df)


def test_merges_and_splits_preserve_existing_identities(spark, tables):
    people = {
        "ana": (
            "Ana Velkor",
            "ana.velkor@post.example",
            "999 111 2233",
            "12 Oak Lane",
            "11111",
        ),
        "bo": (
            "Bo Drimsel",
            "bo.drimsel@home.invalid",
            "999 444 5566",
            "7 Mill Road",
            "22222",
        ),
        "cy": (
            "Cy Quorrin",
            "cy.quorrin@letters.test",
            "999 777 8899",
            "301 Fen Court",
            "33333",
        ),
        "di": (
            "Di Zhamut",
            "di.zhamut@inbox.example",
            "999 000 1212",
            "45 Kiln Street",
            "44444",
        ),
    }
    customer_people = [
        ("A0", "ana"),
        ("A1", "ana"),
        ("A2", "ana"),
        ("B1", "bo"),
        ("C1", "cy"),
        ("C2", "cy"),
        ("D1", "di"),
    ]
    customer_people += [("TILL", person) for person in people]
    rows = [
        (n, customer, *people[person], datetime(2020, 1, 1 + n))
        for n, (customer, person) in enumerate(customer_people)
    ]
    existing_links = {
        "A0": "A0",
        "A1": "A2",
        "A2": "A2",
        "B1": "B1",
        "C1": "B1",
        "C2": "B1",
        "TILL": "TILL",
    }
    decisions_df, shared_accounts_df = learn_identities(
        tables.customer_records.union(
            literal_frame(spark, rows, schemas.CUSTOMER_RECORDS)
        ),
        tables.reviewed_pairs,
        matches(
            spark,
            [
                match(customer, identity, 1)
                for customer, identity in existing_links.items()
            ],
        ),
        march(30),
    )
    actual_df = decisions_df.filter(
        F.col("customer_id").isin([customer for customer, _ in customer_people])
    )
    assert sorted(collect_rows(actual_df.drop("update_id"))) == [
        ("A0", "A2", march(30)),
        ("C1", "C1", march(30)),
        ("C2", "C1", march(30)),
        ("D1", "D1", datetime(2020, 1, 7).date()),
    ]
    assert "TILL" in values(shared_accounts_df, "customer_id")


def test_links_matching_records_when_first_record_in_block_is_unrelated(spark, tables):
    people = [
        (
            "E0",
            "Ulf Brannoch",
            "ulf@post.example",
            "999 121 3434",
            "9 Weir Road",
            "55555",
        ),
        (
            "E1",
            "Evelyna Tormaskey",
            "evelyna.tormaskey@post.example",
            "999 121 3434",
            None,
            None,
        ),
        (
            "E2",
            "Evelyna Tormaskeyy",
            "evelyna.tormaskey@home.invalid",
            "999 121 3434",
            None,
            None,
        ),
    ]
    records_df = literal_frame(
        spark,
        [(n, *person, None) for n, person in enumerate(people)],
        schemas.CUSTOMER_RECORDS,
    )
    matcher = PairMatcher(-4.0, {"phone_equal": 2.0, "name_alike": 6.0})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(PairMatcher, "fit", lambda examples: matcher)
        decisions_df, _ = learn_identities(
            records_df, tables.reviewed_pairs, matches(spark, []), march(30)
        )
    assert dict(collect_rows(decisions_df, "customer_id", "og_customer_id")) == {
        "E0": "E0",
        "E1": "E1",
        "E2": "E1",
    }


def test_existing_link_missed_by_blocking_is_scored_before_removal(spark, tables):
    names = {
        "F0": "Fenna Oudekerk",
        "F1": "Fenna Oudekerk",
        "F2": "Fenna Oudekerck",
        "G": "Gus Brill",
    }
    rows = [
        (n, customer, name, *[None] * 5)
        for n, (customer, name) in enumerate(names.items())
    ]
    existing_links = {
        "F0": "F0",
        "F1": "F0",
        "F2": "UNRECORDED",
        "UNRECORDED": "F0",
        "G": "F0",
    }
    existing_map_df = matches(
        spark,
        [match(customer, identity, 1) for customer, identity in existing_links.items()],
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            PairMatcher, "fit", lambda examples: PairMatcher(-4.0, {"name_alike": 4.0})
        )
        records_df = literal_frame(spark, rows, schemas.CUSTOMER_RECORDS)
        decisions_df, _ = learn_identities(
            records_df, tables.reviewed_pairs, existing_map_df, march(30)
        )
    assert dict(collect_rows(decisions_df, "customer_id", "og_customer_id")) == {
        "F2": "F0",
        "G": "G",
    }


def test_uncertain_match_does_not_split_or_merge_identities(spark, tables):
    ana = (
        "Ana Velkor",
        "ana.velkor@post.example",
        "999 111 2233",
        "12 Oak Lane",
        "11111",
    )
    rows = [(n, f"A{n}", *ana, datetime(2020, 1, 1 + n)) for n in range(3)]
    records_df = tables.customer_records.union(
        literal_frame(spark, rows, schemas.CUSTOMER_RECORDS)
    )
    existing_map_df = matches(
        spark, [match("A0", "A0", 1), match("A1", "A0", 1), match("A2", "A2", 1)]
    )
    decisions_df, _ = learn_identities(
        records_df, tables.reviewed_pairs, existing_map_df, march(30), threshold=1.0
    )
    assert decisions_df.filter(F.col("customer_id").isin("A0", "A1", "A2")).isEmpty()


def test_single_class_labels_leave_map_unchanged(tables):
    negative_pairs_df = tables.reviewed_pairs.filter("NOT same_person")
    assert learn_identities(
        tables.customer_records, negative_pairs_df, tables.matches, march(30)
    ).decisions.isEmpty()


def test_identity_learning_scratch_usage_is_under_five_times_input_size(spark, tables):
    def get_size_bytes(path):
        return sum(
            file.stat().st_size
            for file in [path, *path.rglob("*.parquet")]
            if file.is_file()
        )

    with scratch.job_scope(spark):
        learn_identities(
            tables.customer_records, tables.reviewed_pairs, tables.matches, march(30)
        )
        scratch_bytes = get_size_bytes(
            Path(scratch.new_scratch_path(spark, "unused")).parent
        )
    assert (
        0
        < scratch_bytes
        < 5
        * sum(
            get_size_bytes(Path(tables.path(name)))
            for name in ("customer_records", "customer_matches")
        )
    )


def test_blocking_key_includes_name_only_when_it_adds_candidate_pairs(spark):
    people = [
        (f"P{n}", f"Guest {n}", "none@shop.example", None, None, None)
        for n in range(MAX_SHARING_CUSTOMERS)
    ]
    people += [
        ("A0", "Ana Velkor", "none@shop.example", None, None, None),
        ("A1", "Velkor Ana", "none@shop.example", None, None, None),
        ("B0", "Bo Drimsel", "bo@home.invalid", "999 444 5566", None, None),
        ("B1", "Bo Drimsel", "bo@home.invalid", None, None, None),
        ("C0", "Cy Quorrin", None, "33333", None, None),
        ("C1", "Cy Quorrin", None, None, None, "33333"),
    ]
    records_df = literal_frame(
        spark,
        [(n, *person, None) for n, person in enumerate(people)],
        schemas.CUSTOMER_RECORDS,
    )
    profiles = Profiles.of(normalize_contact_details(records_df), PairMatcher(0.0, {}))
    customer_by_profile = dict(collect_rows(profiles.holders, "profile", "customer_id"))
    pairs = sorted(
        sorted([customer_by_profile[a], customer_by_profile[b]])
        for a, b in collect_rows(generate_candidate_pairs(profiles))
    )
    assert pairs == [["A0", "A1"], ["B0", "B1"], ["C0", "C1"]]
