"""End-to-end pipeline tests on a corpus with one test case per stage. All texts are synthetic."""

import pytest

import corpus_pipeline
from idmend.llm.queries import QUERIES
from tests.helpers import get_query_plan, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_tables,
    make_corpus_df,
    generate_text,
    expected_texts_by_id,
)


def test_pipeline_applies_each_filter_and_packs_clean_documents_intact(
    spark, tmp_path, plain_ids
):
    clean_rows = [
        *[(n, generate_text(n, 60, 10)) for n in range(1, 90)],
        (100, generate_text("one line", 3000)),
        *EDGE_CASE_ROWS,
    ]
    toxic_rows = [(n, f"{generate_text(n, 40)} blockhead") for n in range(200, 240)]
    duplicate_lines_row = (
        300,
        f"{generate_text('own', 10)}\n{generate_text(1, 30, 10)}",
    )
    duplicate_rows = [
        (301, generate_text(2, 60, 10)),
        (302, generate_text("one line", 3000) + " more"),
    ]
    contaminated_row = (
        303,
        f"{generate_text('before', 20)} {generate_text('question', 20)}",
    )
    labels = [*[(n, 0) for n in range(1, 90)], *[(n, 1) for n in range(200, 230)]]
    data_dir = write_tables(
        tmp_path,
        documents=make_corpus_df(
            spark,
            [
                *clean_rows,
                *toxic_rows,
                duplicate_lines_row,
                *duplicate_rows,
                contaminated_row,
            ],
        ),
        labels=make_corpus_df(spark, labels, "doc_id long, toxic int"),
        benchmark=make_corpus_df(
            spark, [(1, generate_text("question", 20))], "item_id long, text string"
        ),
    )
    # Deduplication keeps only the first of the three texts with no words.
    expected_texts = expected_texts_by_id(
        row
        for row in [*clean_rows, (300, generate_text("own", 10))]
        if row[0] not in (9002, 9003)
    )
    packed = corpus_pipeline.run(spark, data_dir)
    assert dict(collect_rows(packed, "doc_id", "doc_tokens")) == {
        doc_id: len(plain_ids(text)) for doc_id, text in expected_texts.items()
    }


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty-corpus"),
        documents=make_corpus_df(spark, []),
        labels=make_corpus_df(spark, [], "doc_id long, toxic int"),
        benchmark=make_corpus_df(spark, [], "item_id long, text string"),
        embeddings=make_corpus_df(spark, [], "vec_id long, embedding array<float>"),
        pages=make_corpus_df(spark, [], "page_id long, url string, html string"),
    )


@pytest.mark.parametrize("query", [*QUERIES, corpus_pipeline.run])
def test_empty_input_returns_no_rows(spark, empty_tables, query):
    result = query(spark, empty_tables)
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"} & set(
        get_query_plan(result).split()
    )
    assert result.collect() == []
