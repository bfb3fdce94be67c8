"""Test the toxicity classifier and evaluate it on held-out rows. The toxic texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from idmend.llm.corpus import read_table
from idmend.llm.queries import is_held_out, build_toxicity_model, toxicity_scores
from idmend.llm.subwords import PADDING_GRAMS, Subwords
from idmend.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.helpers import collect_multiset, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["blockhead", "nincompoop", "dunderpate"]
TEXTS = [
    (
        n,
        f"{generate_text(n, 30)} {INSULTS[n % 3] if n % 4 == 0 else 'friend'} {generate_text(-n, 10)}",
    )
    for n in range(400)
]
LABEL_ROWS = [(n, int(n % 4 == 0)) for n in range(400)]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(None, 1), (1, None), (2, 7), (4, 1), (9001, 0), (777, 1)]
    return train_toxicity_model(
        make_corpus_df(spark, TEXTS + EDGE_CASE_ROWS),
        make_corpus_df(spark, LABEL_ROWS + edge_case_labels, LABELS_SCHEMA),
    )


def test_held_out_f1_score_meets_threshold(spark, large_dir):
    scored = (
        toxicity_scores(spark, large_dir)
        .filter("held_out")
        .join(read_table(spark, large_dir, "labels"), "doc_id")
    )
    confusion = collect_multiset(scored, "toxic", "predicted")
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = make_corpus_df(spark, TEXTS)
    labels = make_corpus_df(spark, LABEL_ROWS, LABELS_SCHEMA)
    flipped_labels = labels.withColumn(
        "toxic", F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    baseline_model = build_toxicity_model(
        spark, write_tables(tmp_path / "one", documents=documents, labels=labels)
    )
    flipped_model = build_toxicity_model(
        spark,
        write_tables(
            tmp_path / "other",
            documents=documents.repartition(5),
            labels=flipped_labels,
        ),
    )
    assert np.array_equal(baseline_model.embeddings, flipped_model.embeddings)


def test_model_generalizes_to_unseen_misspellings(model):
    suffixes = ["BLOCKHEADD", "ninncompoop", "dunderpatte!", "friends"]
    scores = model.scores(
        pa.array([f"{generate_text('new', 30)} {suffix}" for suffix in suffixes])
    )
    assert (scores >= 0.5).tolist() == [True, True, True, False]


def test_score_matches_softmax_classifier_on_mean_ngram_embedding(model):
    text = pa.array(["kalo blockhead a blockhead"])
    buckets = np.concatenate(
        [Subwords(pa.array([word])).buckets for word in text[0].as_py().split()]
    )
    embeddings = dict(zip(model.vocabulary, model.embeddings))
    mean_embedding = sum(embeddings.get(bucket, 0) for bucket in buckets).astype(
        float
    ) / (len(buckets) + PADDING_GRAMS)
    exp_logits = np.exp(mean_embedding @ model.weights + model.bias)
    assert len(buckets) == 10 + 30 + 1 + 30
    assert model.scores(text)[0] == pytest.approx(exp_logits[1] / exp_logits.sum())


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, generate_text("long", 30_000) + " blockhead" * 2000)]
    documents = make_corpus_df(spark, rows)
    scores = dict(collect_rows(score_toxicity(documents, model)))
    assert scores.keys() == expected_texts_by_id(rows).keys() and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert [doc_id for doc_id, score in scores.items() if score >= 0.5] == [1]
    assert scores[9001] == scores[9002] == scores[9004]

    non_toxic = drop_toxic(documents, model)
    assert non_toxic.columns == documents.columns and collect_by_id(
        non_toxic
    ).keys() == scores.keys() - {1}


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(1, 0)], False), ([(1, 1)], True), ([(1, 0), (1, 1)], True)],
)
def test_prediction_is_constant_when_training_data_lacks_a_class(spark, labels, toxic):
    model = train_toxicity_model(
        make_corpus_df(spark, TEXTS[:3]), make_corpus_df(spark, labels, LABELS_SCHEMA)
    )
    assert (model.scores(pa.array(["", "blockhead"])) >= 0.5).tolist() == [toxic, toxic]
