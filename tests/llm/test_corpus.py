"""Test the deduplication by ID shared by all corpus operators."""

from pyspark.sql import functions as F

from idmend.llm.corpus import deduplicate_by_id
from tests.helpers import collect_rows
from tests.llm.corpora import make_corpus_df


def test_keeps_max_text_per_id_regardless_of_other_column_names(spark):
    rows = [
        (1, "a", 1, 1),
        (1, "b", 2, 2),
        (1, None, 3, 3),
        (2, None, 4, 4),
        (2, None, 4, 4),
        (3, "c", 5, 5),
    ]
    input_df = make_corpus_df(
        spark,
        [*rows, (None, "d", 6, 6)],
        "doc_id long, text string, row int, count int",
    )
    deduped_df = deduplicate_by_id(input_df)
    assert deduped_df.columns == input_df.columns and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(input_df))
    assert sorted(collect_rows(deduped_df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
        (3, "c"),
    ]


def test_duplicate_id_does_not_shuffle_other_rows(spark):
    df = spark.range(0, 1000, 1, 4).selectExpr(
        "greatest(id, 1) AS doc_id", "'text' AS text", "id DIV 250 AS part"
    )
    unique_df = (
        deduplicate_by_id(df)
        .select("doc_id", "part", F.spark_partition_id().alias("now"))
        .filter("doc_id > 1")
    )
    actual = collect_rows(unique_df)
    assert len(actual) == 998 and all(
        old_partition == new_partition for _, old_partition, new_partition in actual
    )
