"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the output of the previous stage and is materialized as Parquet before the next one
starts. `sf_dir` is the directory containing `documents.parquet`, `labels.parquet` and `benchmark.parquet`.

Every stage except the last preserves its input columns, whatever their names. Rows with a null
`doc_id` are dropped, duplicate ids keep the row with the maximum text value, null text is treated
as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from idmend.llm.corpus import read_table
from idmend.llm.decontamination import drop_contaminated
from idmend.llm.line_dedup import drop_repeated_lines
from idmend.llm.packing import pack_examples
from idmend.llm.queries import load_default_encoder, build_toxicity_model
from idmend.llm.simhash import drop_near_duplicates
from idmend.llm.toxicity import drop_toxic
from idmend.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in `sf_dir`. Drops nothing without labels."""
    return drop_toxic(docs, build_toxicity_model(spark, sf_dir))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and drop documents this leaves empty."""
    return drop_repeated_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each SimHash cluster. Documents with no words form a single cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document chunks with their token ids and sequence positions. Empty text yields only the EOS token."""
    return pack_examples(docs, load_default_encoder())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, deleting each stage's scratch tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch.new_scratch_path(spark, name)
        with scratch.job_scope(spark):
            docs = scratch.stage(stage(spark, docs, sf_dir), output_path, bulky=True)
    return docs
