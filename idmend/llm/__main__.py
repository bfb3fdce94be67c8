"""CLI entry point for the corpus operators: `python -m idmend.llm JOB --tables FOLDER --output FOLDER`."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from idmend.llm.conversations import pack_conversations
from idmend.llm.corpus import read_table
from idmend.llm.packing import assemble_sequences
from idmend.llm.queries import QUERIES, load_default_encoder
from idmend.llm.token_files import write_token_files
from idmend.llm.warc import write_warc
from idmend.session import build_session
from idmend.sources import scratch


def write_archives(spark: SparkSession, tables: str, output: str) -> None:
    """Write the pages as WARC archives."""
    write_warc(read_table(spark, tables, "pages"), output)


def write_tokens(spark: SparkSession, tables: str, output: str) -> None:
    """Write the documents as flat files of token ids."""
    write_token_files(
        read_table(spark, tables, "documents"), load_default_encoder(), output
    )


def write_chat_sequences(spark: SparkSession, tables: str, output: str) -> None:
    """Write the conversations as packed sequences with loss masks."""
    packed_df = pack_conversations(
        read_table(spark, tables, "conversations"), load_default_encoder()
    )
    assemble_sequences(packed_df).write.options(**scratch.BULKY_OPTIONS).parquet(output)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m idmend.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in (*QUERIES, write_archives, write_tokens, write_chat_sequences):
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.add_argument(
            "--tables",
            required=True,
            help="the folder with NAME.parquet for each table",
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)

    spark = spark or build_session(f"idmend {args.job.__name__}")
    with scratch.job_scope(spark):
        if args.job in QUERIES:
            args.job(spark, args.tables).write.parquet(args.output)
        else:
            args.job(spark, args.tables, args.output)


if __name__ == "__main__":
    main()
