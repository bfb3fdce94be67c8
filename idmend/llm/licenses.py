"""Detect license names and notices in text using diagonal voting.

Every word n-gram in the corpus is joined to its offsets in the templates. Each hit votes for a diagonal:
the word position at which the template would start in the text. An exact copy puts all its votes on one
diagonal. Each inserted or deleted word shifts the remaining votes to an adjacent one, so nearby diagonals
are merged into one span. Spans with enough votes are then verified against the actual words.
See `corpus` for input handling rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from idmend.llm.corpus import select_texts
from idmend.llm.license_templates import TEMPLATES, LicenseTemplate
from idmend.llm.words import map_sliding_windows, tokenize_words
from idmend.operators.key_filter import prefilter_by_keys
from idmend.sources import scratch
from idmend.sources.frames import literal_frame

NGRAM_SIZE = 3
# Limits the broadcast table of template n-grams to a few tens of megabytes.
MAX_TEMPLATE_CHARACTERS = 5_000_000


def find_license_spans(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    max_drift: int = 6,
    min_similarity: float = 0.6,
    *,
    hits: DataFrame | None = None,
) -> DataFrame:
    """Return one row per template match: `doc_id`, `template`, `label`, `first_word`, `last_word` and `similarity`.

    Template and word indices are zero-based. `similarity` is the fraction of the template's distinct n-grams
    found in the span. It is 1 for an exact template and at least `min_similarity` for a notice, which allows up
    to `max_drift` inserted or deleted words at any one position. Spans of different templates may overlap.
    To avoid recomputing `find_ngram_hits`, pass its result for the same documents and templates as `hits`.
    """
    texts = select_texts(documents)
    tokenized_templates = _tokenize_templates(documents.sparkSession, templates)
    threshold = F.when(F.col("exact"), 1.0).otherwise(min_similarity)
    spans = _merge_diagonals(
        _count_diagonal_hits(
            _match_ngrams(texts, tokenized_templates) if hits is None else hits
        ),
        max_drift,
    )
    candidates = scratch.stage(
        spans.filter(F.col("votes") >= threshold * F.col("n_grams")).drop("exact")
    )

    spans_by_document = candidates.groupBy("doc_id").agg(
        F.collect_list(F.struct("template", "first_word", "last_word")).alias("spans")
    )
    excerpts = (
        prefilter_by_keys(texts, candidates, "doc_id", filtered=True)
        .join(spans_by_document, "doc_id")
        .select("doc_id", F.inline(_attach_span_words("spans", tokenize_words("text"))))
        .join(F.broadcast(tokenized_templates), "template")
    )
    containment = F.size(F.array_intersect("grams", _build_ngrams("words"))) / F.col(
        "n_grams"
    )
    similarity = F.when(
        F.col("exact"), (_build_ngrams("words") == F.col("grams")).cast("double")
    ).otherwise(containment)
    verified = excerpts.withColumn("similarity", similarity).filter(
        F.col("similarity") >= threshold
    )
    return verified.select(
        "doc_id", "template", "label", "first_word", "last_word", "similarity"
    )


def scan_licenses(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return each document's `doc_id`, `n_words` and `spans` (its `find_license_spans` matches in text order).

    A null or empty text has no words and no spans. Spans with equal bounds are ordered by template index.
    """
    span = F.struct("first_word", "last_word", "template", "label", "similarity")
    hits = scratch.stage(find_ngram_hits(documents, templates))
    spans = find_license_spans(documents, templates, hits=hits)
    spans_by_document = spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    scanned = (
        hits.filter(F.col("template").isNull())
        .select("doc_id", "n_words")
        .join(spans_by_document, "doc_id", "left")
    )
    return scanned.withColumn("spans", F.coalesce(F.array_sort("spans"), F.array()))


def find_ngram_hits(
    documents: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Return one row per n-gram match, with its `word` position in the document and its `offset` in the `template`.

    Every document also gets a sentinel row with a null `template`, so the same pass provides its `n_words`.
    """
    return _match_ngrams(
        select_texts(documents), _tokenize_templates(documents.sparkSession, templates)
    )


def _build_ngrams(words_column: str) -> Column:
    """Build word n-grams. An array with fewer than `NGRAM_SIZE` words yields a single shorter n-gram."""
    return F.when(F.size(words_column) < NGRAM_SIZE, F.array(words_column)).otherwise(
        map_sliding_windows(words_column, NGRAM_SIZE, lambda ngram: ngram)
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARACTERS} characters of templates at a time."
        )
    schema = StructType.fromDDL(
        "template int, label string, wording string, exact boolean"
    )
    return (
        literal_frame(
            spark,
            [(index, *template) for index, template in enumerate(templates)],
            schema,
        )
        .withColumn("wording", tokenize_words("wording"))
        .filter(F.size("wording") > 0)
        .select("template", "label", "exact", _build_ngrams("wording").alias("grams"))
        .withColumn("n_grams", F.size(F.array_distinct("grams")))
    )


def _match_ngrams(texts: DataFrame, tokenized_templates: DataFrame) -> DataFrame:
    template_ngrams = tokenized_templates.select(
        "template", "exact", "n_grams", F.posexplode("grams").alias("offset", "gram")
    ).withColumns({"gram_words": F.size("gram"), "gram": F.xxhash64("gram")})
    ngram_sizes = sorted(
        {
            NGRAM_SIZE,
            *(
                size
                for (size,) in template_ngrams.select("gram_words").distinct().collect()
            ),
        }
    )
    # Zipping shifted slices uses Spark codegen, whereas a lambda would be interpreted for every word.
    ngrams = F.arrays_zip(
        *[
            F.slice("words", n + 1, F.size("words")).alias(f"word_{n}")
            for n in range(NGRAM_SIZE)
        ]
    )
    ngram_words = [F.col(f"run.word_{n}") for n in range(NGRAM_SIZE)]
    hashes = F.array(
        *[
            F.when(ngram_words[size - 1].isNotNull(), F.xxhash64(*ngram_words[:size]))
            for size in ngram_sizes
        ]
    )
    # The longest n-gram at the last word overruns the text and never matches, so it serves as the document's sentinel row.
    is_sentinel = ngram_words[1].isNull() & (F.col("size_no") == len(ngram_sizes) - 1)
    return (
        texts.select("doc_id", tokenize_words("text").alias("words"))
        .withColumn("n_words", F.size("words").cast("long"))
        .select("doc_id", "n_words", F.posexplode_outer(ngrams).alias("word", "run"))
        .select("*", F.posexplode(hashes).alias("size_no", "gram"))
        .join(F.broadcast(template_ngrams), "gram", "left")
        .filter(F.col("template").isNotNull() | is_sentinel)
        .drop("gram", "run", "size_no")
    )


def _count_diagonal_hits(hits: DataFrame) -> DataFrame:
    """Count the hits per document, template and diagonal, and compute the word range they cover."""
    return (
        hits.filter(F.col("template").isNotNull())
        .groupBy(
            "doc_id",
            "template",
            "exact",
            "n_grams",
            (F.col("word") - F.col("offset")).alias("diagonal"),
        )
        .agg(
            F.count("*").alias("votes"),
            F.min("word").alias("first_word"),
            F.max(F.col("word") + F.col("gram_words") - 1).alias("last_word"),
        )
    )


def _merge_diagonals(votes: DataFrame, max_drift: int) -> DataFrame:
    window_spec = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    continues_band = ~F.col("exact") & (
        F.col("diagonal") - F.lag("diagonal").over(window_spec) <= max_drift
    )
    return (
        votes.withColumn("opens_band", F.when(continues_band, 0).otherwise(1))
        .withColumn("band", F.sum("opens_band").over(window_spec))
        .groupBy("doc_id", "template", "exact", "n_grams", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
    )


def _attach_span_words(spans_column: str, words: Column) -> Column:
    """Add a `words` field to each span. Wrapping `words` in a one-element array makes Spark tokenize only once."""

    def slice_span_words(all_words: Column) -> Column:
        return F.transform(
            spans_column,
            lambda span: span.withField(
                "words",
                F.slice(
                    all_words,
                    span["first_word"] + 1,
                    span["last_word"] - span["first_word"] + 1,
                ),
            ),
        )

    return F.flatten(F.transform(F.array(words), slice_span_words))
