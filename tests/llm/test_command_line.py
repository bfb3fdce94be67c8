"""Test the command-line interface for corpus jobs."""

import pytest

from idmend.llm.__main__ import main
from idmend.llm.corpus import read_table
from idmend.llm.token_files import read_token_files
from idmend.llm.warc import read_warc


@pytest.mark.parametrize(
    ("job", "table", "read"),
    [
        ("line_dedup", "documents", lambda spark, path: spark.read.parquet(path)),
        ("write_tokens", "documents", read_token_files),
        ("write_archives", "pages", read_warc),
    ],
)
def test_job_output_row_count_matches_input(
    spark, tmp_path, sample_dir, job, table, read
):
    main([job, "--tables", sample_dir, "--output", f"{tmp_path}/result"], spark)
    assert (
        read(spark, f"{tmp_path}/result").count()
        == read_table(spark, sample_dir, table).count()
    )
