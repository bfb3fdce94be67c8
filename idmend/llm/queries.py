"""Queries that run each corpus operator on a folder of tables and project the result to easily compared columns.

The folder contains `documents.parquet`, `labels.parquet`, `benchmark.parquet`, `embeddings.parquet`
and `pages.parquet`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from idmend.llm.corpus import read_table
from idmend.llm.decontamination import find_contamination
from idmend.llm.license_templates import BASE_NAME_TEMPLATES
from idmend.llm.licenses import scan_licenses
from idmend.llm.line_dedup import deduplicate_lines
from idmend.llm.neighbours import nearest_neighbours
from idmend.llm.packing import pack_examples
from idmend.llm.pii import find_personal_data
from idmend.llm.pii_labelers import base_entity_types, learned_entity_types
from idmend.llm.simhash import cluster_near_duplicates
from idmend.llm.subwords import SubwordModel
from idmend.llm.token_files import read_token_files, write_token_files
from idmend.llm.tokens import Encoder, tokenizer_file
from idmend.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity_model
from idmend.llm.warc import read_warc, write_warc
from idmend.sources import scratch

VOCABULARY_FILE, END_ID = "word_bpe_49k.json", 2
N_FOLDS = 5
QUERY_SPACING = 100


def load_default_encoder() -> Encoder:
    return Encoder(tokenizer_file(VOCABULARY_FILE), END_ID)


def is_held_out() -> Column:
    """Check whether a document is in the holdout fold, whose labels are never used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % N_FOLDS == 0


def build_toxicity_model(spark: SparkSession, folder: str) -> SubwordModel:
    """Train the toxicity classifier on the labelled documents, excluding the holdout fold."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, folder, "documents"), train_labels)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per document, the positions of the three base license names, all licenses and the highest similarity."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(spans["label"])), ",")

    base_spans = F.filter(
        "spans", lambda span: span["template"] < len(BASE_NAME_TEMPLATES)
    )
    return scan_licenses(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_spans).cast("long").alias("n_base"),
        F.array_min(base_spans["first_word"]).cast("long").alias("first_word"),
        F.array_max(base_spans["first_word"]).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def sequence_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return each chunk's sequence and offset."""
    packed = pack_examples(
        read_table(spark, folder, "documents"), load_default_encoder()
    )
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def curve_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten nearest neighbours found for each vector whose id is a multiple of `QUERY_SPACING`."""
    return nearest_neighbours(
        read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_SPACING == 0
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scores = score_toxicity(
        read_table(spark, folder, "documents"), build_toxicity_model(spark, folder)
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen three-line windows from each document and list the removed ranges as `first-last`."""
    removed_ranges = F.transform(
        "spans", lambda span: F.concat_ws("-", span["first_line"], span["last_line"])
    )
    deduped = deduplicate_lines(read_table(spark, folder, "documents"))
    return deduped.select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        F.array_join(removed_ranges, ",").alias("removed_lines"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize PII per document: span counts by base type, a digest of those spans, and all as `kind:start:end`."""
    documents = read_table(spark, folder, "documents")
    base_types = base_entity_types()
    entity_types = [*base_types, *learned_entity_types()]
    type_rank = F.array_position(
        F.lit([entity.name for entity in entity_types]), F.col("kind")
    ).alias("order")
    span_struct = F.struct(
        type_rank, "start", F.concat_ws(":", "kind", "start", "end").alias("written")
    )
    spans_by_doc = (
        find_personal_data(documents, entity_types)
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_list(span_struct)).alias("all"))
    )

    def select_spans(min_rank: int, max_rank: int) -> Column:
        return F.coalesce(
            F.filter("all", lambda span: span["order"].between(min_rank, max_rank))[
                "written"
            ],
            F.array(),
        )

    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(spans_by_doc, "doc_id", "left").select(
        "doc_id",
        *[
            F.size(select_spans(rank, rank)).cast("long").alias(f"n_{entity.name}")
            for rank, entity in enumerate(base_types, start=1)
        ],
        F.sha2(F.array_join(select_spans(1, len(base_types)), ","), 256).alias(
            "base_sha256"
        ),
        F.array_join(select_spans(1, len(entity_types)), ",").alias("spans"),
    )


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files in the scratch folder and read back each page's record."""
    warc_path = scratch.new_scratch_path(spark, "warc")
    write_warc(read_table(spark, folder, "pages"), warc_path)
    records = read_warc(spark, warc_path)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "file_name",
    )


def simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the first document of its near-duplicate cluster."""
    clusters = cluster_near_duplicates(read_table(spark, folder, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return, per document, the number of words that overlap benchmark passages and a summary of the matched items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write token files to the scratch folder and read back each document's offset, token count and checksum."""
    tokens_path = scratch.new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), load_default_encoder(), tokens_path
    )
    return read_token_files(spark, tokens_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


QUERIES = (
    license_scan,
    sequence_packing,
    curve_neighbours,
    toxicity_scores,
    line_dedup,
    personal_data,
    warc_round_trip,
    simhash_classes,
    benchmark_contamination,
    token_file_round_trip,
)
