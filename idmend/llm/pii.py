"""Detect PII with weak supervision, using only built-in Spark functions.

Patterns extract candidate spans, and regex, checksum, gazetteer and context labeling functions vote on them.
Spark counts the vote combinations across the corpus. From those counts, expectation-maximisation estimates
each labeling function's reliability per entity type, and a span classifier is trained on the resulting soft
labels. The classifier is applied as a Spark column expression. See `corpus` for how invalid rows are handled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idmend.llm.corpus import select_texts
from idmend.llm.pii_labelers import (
    LABELERS,
    EntityType,
    base_entity_types,
    learned_entity_types,
)
from idmend.llm.weak_labels import LabelModel, fit_label_model, fit_classifier
from idmend.sources import scratch

CONTEXT_CHARACTERS = 32
THRESHOLD = 0.5

# Classifier features used alongside the votes, as (column, regex) pairs over a span's value or context.
FEATURE_PATTERNS = (
    ("value", "^.{16}"),
    ("value", " "),
    ("before", r"[:=] ?\z"),
    ("before", r"(?:^|\n|[.!?] )\z"),
    ("after", r"^(?:\z|[\n.,;])"),
)


@dataclass(frozen=True)
class EntityTypeModel:
    labels: LabelModel
    weights: np.ndarray


def find_personal_data(
    documents: DataFrame, entity_types: Sequence[EntityType] | None = None
) -> DataFrame:
    """Return one row per PII span with `doc_id`, `kind`, `start`, `end` and the classifier's `score`.

    Offsets are zero-based code point positions, and `end` is exclusive. Spans of different entity types may
    overlap. Null or empty text yields no spans. Entity types absent from the corpus keep their prior weights.
    """
    entity_types = entity_types or [*base_entity_types(), *learned_entity_types()]
    candidates = scratch.stage(apply_labeling_functions(documents, entity_types))
    return classify_spans(
        candidates,
        train_span_classifier(candidates, [entity.name for entity in entity_types]),
    )


def redact(documents: DataFrame, spans: DataFrame) -> DataFrame:
    """Return each document's `doc_id` and `text`, replacing the `spans` from `find_personal_data` with `[kind]`.

    Overlapping spans produce adjacent placeholders, and all of their text is removed.
    """
    sorted_spans = F.array_sort(F.collect_list(F.struct("start", "end", "kind")))
    with_spans = select_texts(documents).join(
        spans.groupBy("doc_id").agg(sorted_spans.alias("spans")), "doc_id", "left"
    )
    # Keep the text from the nth span end to the (n + 1)th span start, if that start comes later.
    starts = F.concat(F.array(F.lit(0)), F.array_sort("spans.end"))
    stops = F.concat(F.col("spans.start"), F.array(F.size("letters")))
    gaps = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.slice(
            "letters", start + 1, F.greatest(stop, start) - start
        ),
    )
    parts = F.zip_with(
        gaps,
        "spans.kind",
        lambda chars, label: F.concat_ws(
            "", chars, F.concat(F.lit("["), label, F.lit("]"))
        ),
    )
    no_spans = F.col("spans").isNull()
    with_chars = with_spans.withColumn(
        "letters", F.when(~no_spans, F.split("text", ""))
    )
    return with_chars.select(
        "doc_id",
        F.when(no_spans, F.col("text"))
        .otherwise(F.array_join(parts, ""))
        .alias("text"),
    )


def apply_labeling_functions(
    documents: DataFrame, entity_types: Sequence[EntityType]
) -> DataFrame:
    """Return candidate spans with their `votes`, features (`traits`) and rule result (`ruled`, null if no rule)."""
    votes = {
        entity.name: F.array(*[entity.votes.get(name, F.lit(0)) for name in LABELERS])
        for entity in entity_types
    }
    candidates = _extract_candidate_spans(select_texts(documents), entity_types).select(
        "doc_id",
        "kind",
        "number",
        "gap",
        F.length("value").alias("length"),
        _select_by_entity_type(votes).alias("votes"),
        F.array(
            *[
                F.col(column).rlike(pattern).cast("int")
                for column, pattern in FEATURE_PATTERNS
            ]
        ).alias("traits"),
        _select_by_entity_type({entity.name: entity.rule for entity in entity_types})
        .cast("boolean")
        .alias("ruled"),
    )
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("doc_id", "kind").orderBy("number")
    )
    with_offsets = candidates.withColumn("end", end).withColumn(
        "start", F.col("end") - F.col("length")
    )
    return with_offsets.select(
        "doc_id", "kind", "start", "end", "votes", "traits", "ruled"
    )


def train_span_classifier(
    candidates: DataFrame, entity_type_names: Sequence[str]
) -> dict[str, EntityTypeModel]:
    """Fit a label model and a classifier for each entity type on all of its candidate spans.

    Only aggregated counts are collected to the driver: at most 3 ** 4 * 2 ** 5 rows per entity type.
    """
    count_rows = sorted(
        candidates.groupBy("kind", "votes", "traits")
        .agg(F.count("*").alias("n_spans"))
        .collect()
    )
    models = {}
    for name in entity_type_names:
        rows = [row for row in count_rows if row.kind == name]
        votes = np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))
        features = np.array([row.traits for row in rows]).reshape(
            -1, len(FEATURE_PATTERNS)
        )
        counts = np.array([row.n_spans for row in rows], float)
        label_model = fit_label_model(votes, counts)
        models[name] = EntityTypeModel(
            label_model, fit_classifier(label_model, votes, features, counts)
        )
    return models


def classify_spans(
    candidates: DataFrame,
    models: dict[str, EntityTypeModel],
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score candidate spans and return those classified as PII.

    If the entity type has a rule, the rule decides. Otherwise a span needs at least one positive vote
    and a score above `threshold`.
    """
    weights = _select_by_entity_type(
        {name: F.lit(model.weights.tolist()) for name, model in models.items()}
    )
    terms = F.zip_with(
        F.concat(F.array(F.lit(1)), "votes", "traits"),
        weights,
        lambda value, weight: value * weight,
    )
    log_odds = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
    scored = candidates.withColumn("score", 1 / (1 + F.exp(-log_odds)))
    is_pii = F.coalesce(
        "ruled", F.array_contains("votes", 1) & (F.col("score") > threshold)
    )
    return scored.filter(is_pii).select("doc_id", "kind", "start", "end", "score")


def _select_by_entity_type(exprs_by_type: dict[str, Column | None]) -> Column:
    return F.coalesce(
        *[F.when(F.col("kind") == name, expr) for name, expr in exprs_by_type.items()]
    )


def _extract_candidate_spans(
    texts: DataFrame, entity_types: Sequence[EntityType]
) -> DataFrame:
    """Return each pattern match with its index, its context and the length of the `gap` since the previous match.

    Gaps come from splitting the text on the pattern. This lets offsets be computed without rescanning from
    the start of the text for each match, which would take quadratic time on texts with many matches.
    """

    def extract_matches_and_gaps(entity: EntityType) -> Column:
        values = F.regexp_extract_all("text", F.lit(entity.pattern), 0)
        values = values if entity.needs is None else F.when(entity.needs, values)
        non_empty = F.filter(F.array(values), lambda matches: F.size(matches) > 0)
        gaps = F.split("text", entity.pattern).alias("gaps")
        return F.transform(
            non_empty,
            lambda matches: F.struct(
                F.lit(entity.name).alias("kind"), matches.alias("found"), gaps
            ),
        )

    def add_context(value: Column, match_idx: Column) -> Column:
        before = F.col("gaps")[match_idx]
        after = F.col("gaps")[match_idx + 1]
        return F.struct(
            match_idx.alias("number"),
            value.alias("value"),
            F.length(before).alias("gap"),
            F.lower(F.right(before, F.lit(CONTEXT_CHARACTERS))).alias("before"),
            F.lower(F.left(after, F.lit(CONTEXT_CHARACTERS))).alias("after"),
        )

    return (
        texts.withColumn("has_digit", F.col("text").rlike("[0-9]"))
        .select(
            "doc_id", F.inline(F.concat(*map(extract_matches_and_gaps, entity_types)))
        )
        .select("doc_id", "kind", F.inline(F.transform("found", add_context)))
    )
