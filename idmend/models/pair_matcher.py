"""Predict whether two customer records are the same person, using a model trained on hand-labeled pairs."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idmend.functions.contacts import (
    jaccard,
    normalize_email,
    normalize_name,
    normalize_phone,
    normalize_text,
    trigrams,
)
from idmend.operators.joins import HotKeys, lookup
from idmend.sources import scratch

HOLD_OUT_EVERY = 5
MATCH_THRESHOLD = 0.5
WEIGHT_DIGITS = 5
CONTACT_FIELDS = ("name", "email", "phone", "street", "postal_code")


def normalize_contact_details(records: DataFrame) -> DataFrame:
    """Return each record's ids and a `details` struct of its normalized contact fields."""
    street = normalize_text(F.col("street"))
    postal_code = normalize_text(F.col("postal_code"))
    normalized = dict(
        zip(
            CONTACT_FIELDS,
            [
                normalize_name(),
                normalize_email(),
                normalize_phone(),
                street,
                postal_code,
            ],
            strict=True,
        )
    )
    return records.withColumns(normalized).select(
        "record_id", "customer_id", F.struct(*normalized).alias("details")
    )


def extract_contact_fields(struct_col: str) -> dict[str, Column]:
    """Return the contact fields of `struct_col` plus derived fields, which are cheaper to recompute than to shuffle."""
    fields = {field: F.col(f"{struct_col}.{field}") for field in CONTACT_FIELDS}
    return fields | {
        "name_words": F.array_join(F.sort_array(F.split(fields["name"], " ")), " "),
        "given_name": F.substring_index(fields["name"], " ", 1),
        "family_name": F.substring_index(fields["name"], " ", -1),
        "mailbox": F.substring_index(fields["email"], "@", 1),
        "house_number": F.substring_index(fields["street"], " ", 1),
    }


def join_contact_details(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Join `customer_a` and the details `a` on `record_id_a`, likewise for `b`. Drop pairs with a missing record."""
    joined = pairs
    for side in "ab":
        key = f"record_id_{side}"
        side_details = details.toDF(key, f"customer_{side}", side)
        joined = lookup(
            joined, side_details, key, "inner", hot=HotKeys.measure(pairs, key)
        )
    return joined


def _equal(left: Column, right: Column) -> Column:
    return left == right


def _is_either_null(left: Column, right: Column) -> Column:
    return left.isNull() | right.isNull()


def _trigram_similarity(left: Column, right: Column) -> Column:
    return jaccard(
        *[trigrams(F.concat(F.lit(" "), text, F.lit(" "))) for text in (left, right)]
    )


def _is_prefix_match(left: Column, right: Column) -> Column:
    return left.startswith(right) | right.startswith(left)


# Comparators and the fields they apply to. Members of a household share everything except the given name.
_COMPARISONS = {
    "equal": (_equal, (*CONTACT_FIELDS, "name_words", "family_name", "house_number")),
    "unknown": (_is_either_null, CONTACT_FIELDS),
    "alike": (_trigram_similarity, ("name", "given_name", "mailbox", "street")),
    "abbreviated": (_is_prefix_match, ("given_name",)),
}


def pair_features() -> dict[str, Column]:
    """Return symmetric features in [0, 1] that compare the contact structs `a` and `b`."""
    a = extract_contact_fields("a")
    b = extract_contact_fields("b")
    return {
        f"{field}_{kind}": F.coalesce(
            comparator(a[field], b[field]).cast("double"), F.lit(0.0)
        )
        for kind, (comparator, fields) in _COMPARISONS.items()
        for field in fields
    }


@dataclass(frozen=True)
class PairMatcher:
    """Logistic regression model over `pair_features`, evaluated as a native column expression."""

    intercept: float
    weights: Mapping[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> PairMatcher:
        """Train on rows with the feature columns and a `same_person` label, ignoring null labels."""
        feature_names = list(pair_features())
        labeled = examples.filter(F.col("same_person").isNotNull())
        n_positive, n_negative = labeled.agg(
            F.count_if("same_person"), F.count_if(~F.col("same_person"))
        ).first()
        if not (n_positive and n_negative):
            return cls(math.log((n_positive + 1) / (n_negative + 2)), {})
        training = VectorAssembler(
            inputCols=feature_names, outputCol="features"
        ).transform(labeled.withColumn("label", F.col("same_person").cast("double")))
        model = LogisticRegression(regParam=0.003, maxIter=50, tol=1e-4).fit(training)
        # Round the weights so that scores don't depend on task completion order.
        weights = model.coefficients.toArray().round(WEIGHT_DIGITS).tolist()
        return cls(
            round(model.intercept, WEIGHT_DIGITS),
            dict(zip(feature_names, weights, strict=True)),
        )

    def score(self) -> Column:
        """Return the match probability computed from the feature columns."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))


def build_labeled_examples(pairs: DataFrame, details: DataFrame) -> DataFrame:
    """Compute features for the hand-labeled `pairs` and stage them, since training reads them repeatedly."""
    features = pair_features()
    return scratch.stage(
        join_contact_details(pairs, details)
        .withColumns(features)
        .select(*pairs.columns, *features)
    )


def score_labeled_pairs(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Score every pair with a matcher trained only on the pairs that are not `held_out`."""
    examples = build_labeled_examples(pairs, normalize_contact_details(records))
    examples = examples.withColumn("held_out", F.col("pair_id") % HOLD_OUT_EVERY == 0)
    matcher = PairMatcher.fit(examples.filter(~F.col("held_out")))
    scored = examples.select("pair_id", "held_out", matcher.score().alias("score"))
    return scored.withColumn("predicted", F.col("score") >= MATCH_THRESHOLD)
