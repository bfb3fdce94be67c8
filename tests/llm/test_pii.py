"""Test PII detection against reference regular expressions. All names, numbers and credentials are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from idmend.llm.pii import find_personal_data, redact, apply_labeling_functions
from idmend.llm.pii_labelers import base_entity_types, learned_entity_types
from idmend.llm.queries import personal_data
from idmend.llm.weak_labels import fit_label_model, fit_classifier
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_id,
    write_tables,
    make_corpus_df,
    expected_texts_by_id,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = [
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [*"a_@.+- ()\n😀é019", "b@c.d", "1.2.3", ".255", ".256", "0001"]
FRAGMENTS += ["4111 1111 1111 1111", "+1 (555) 010", "9" * 25]
FUZZED_ROWS = [
    (20_000 + n, "".join(random.Random(n).choices(FRAGMENTS, k=40))) for n in range(600)
]
LONG_TEXT_ROWS = list(
    enumerate(
        ["1 " * 50_000, "a@b" + ".c" * 50_000, "é x@y.zz" * 5_000, "+1" + " " * 50_000],
        start=30_000,
    )
)
LEARNED_PII_CASES = {
    "Write to jane [at] example [dot] org today": (
        "masked_email",
        "jane [at] example [dot] org",
    ),
    "login from 2a00:1450:4001:81b::200e failed": ("ipv6", "2a00:1450:4001:81b::200e"),
    "😀 please call (415) 555-0132.": ("local_phone", "(415) 555-0132"),
    "her SSN is 219-09-9999": ("ssn", "219-09-9999"),
    "pay to DE89 3704 0044 0532 0130 00 now": ("iban", "DE89 3704 0044 0532 0130 00"),
    "set password=made0up0for0tests now": ("credential", "password=made0up0for0tests"),
    "she lives at 12 Invented Lane, in town": ("address", "12 Invented Lane"),
    "a letter for Dr. Maria Garcia came": ("name", "Maria Garcia"),
}
NON_PII_TEXTS = [
    "it began at 12:30:45 sharp",
    "order 123 4567 8901 has shipped",
    "part 000-12-3456",
    "code AB12 3456 7890 1234",
    "password: changeme or token = ${TOKEN}",
    "about 20 Great Ideas from Northern Europe",
]
ROWS = [
    *EDGE_CASE_ROWS,
    *FUZZED_ROWS,
    *LONG_TEXT_ROWS,
    *enumerate([*LEARNED_PII_CASES, *NON_PII_TEXTS], start=40_000),
]


@pytest.fixture(scope="module")
def found(spark, tmp_path_factory, sample_rows):
    data_dir = write_tables(
        tmp_path_factory.mktemp("pii"),
        documents=make_corpus_df(spark, [*sample_rows, *ROWS]),
    )
    return collect_by_id(personal_data(spark, data_dir))


def test_base_spans_match_reference_rules(found, sample_rows):
    texts = expected_texts_by_id([*sample_rows, *ROWS])
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, base_spans = found[doc_id], []
        for entity_type, (pattern, is_valid) in RULES.items():
            matches = [
                match for match in re.finditer(pattern, text) if is_valid(match[0])
            ]
            spans = [
                f"{entity_type}:{match.start()}:{match.end()}" for match in matches
            ]
            assert row[f"n_{entity_type}"] == len(spans), text
            base_spans += spans
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert row["spans"].startswith(",".join(base_spans))


@pytest.mark.parametrize("text", [*LEARNED_PII_CASES, *NON_PII_TEXTS])
def test_classifier_detects_pii_without_false_positives(found, text):
    serialized_spans = found[40_000 + [*LEARNED_PII_CASES, *NON_PII_TEXTS].index(text)][
        "spans"
    ]
    spans = [
        (entity_type, text[int(start) : int(end)])
        for entity_type, start, end in re.findall(
            r"(\w+):(\d+):(\d+)", serialized_spans
        )
    ]
    assert spans == ([LEARNED_PII_CASES[text]] if text in LEARNED_PII_CASES else [])


def test_sample_texts_without_digits_have_no_spans(found, sample_rows):
    assert not [
        doc_id
        for doc_id, text in sample_rows
        if found[doc_id]["spans"] and not extract_digits(text)
    ]


def test_fully_redacts_overlapping_and_adjacent_spans(spark):
    documents = make_corpus_df(
        spark,
        [(1, "😀 a@b.c, 1.2.3.4x@y.z é"), (2, "a@b.c_d@e.f"), (3, "clean"), (4, None)],
    )
    assert dict(collect_rows(redact(documents, find_personal_data(documents)))) == {
        1: "😀 [email], [ip][email] é",
        2: "[email][email]",
        3: "clean",
        4: "",
    }


def test_labeling_functions_use_no_python_udfs(spark):
    votes = apply_labeling_functions(
        make_corpus_df(spark, [(1, "text")]),
        [*base_entity_types(), *learned_entity_types()],
    )
    assert not re.search("Python|Pandas|Arrow", get_query_plan(votes))


def test_learns_accuracies_and_predictive_features_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6])
    true_labels = np.where(rng.random(50_000) < 0.3, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 4)) < accuracies, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    features = np.hstack([true_labels > 0, rng.random((50_000, 1)) < 0.5])
    combinations, counts = np.unique(
        np.hstack([votes, features]), axis=0, return_counts=True
    )

    label_model = fit_label_model(combinations[:, :4], counts)
    assert [label_model.prevalence, *label_model.accuracies] == pytest.approx(
        [0.3, *accuracies], abs=0.02
    )

    weights = fit_classifier(
        label_model, combinations[:, :4], combinations[:, 4:], counts
    )
    log_odds = weights[0] + np.hstack([votes, features]) @ weights[1:]
    predictions = [
        votes.sum(axis=1) > 0,
        label_model.posterior(votes) > 0.5,
        log_odds > 0,
    ]
    majority_accuracy, label_model_accuracy, classifier_accuracy = (
        (predicted == (true_labels[:, 0] > 0)).mean() for predicted in predictions
    )
    assert majority_accuracy < label_model_accuracy < classifier_accuracy
