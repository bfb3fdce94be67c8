"""CLI entry point: `idmend JOB --warehouse FOLDER ...`. Exits with status 1 if a data test fails."""

from __future__ import annotations

import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from idmend.cli import identity, identity_map, loading, streams
from idmend.cli.commands import OPTIONS, show
from idmend.errors import DataTestError
from idmend.queries import catalog
from idmend.session import build_session
from idmend.sources import scratch
from idmend.sources.landing import FORMATS
from idmend.sources.warehouse import FOLDER_NAMES, Warehouse

JOBS = loading.jobs | identity.jobs | identity_map.jobs | streams.jobs
QUERY_DATES = ("start", "end", "day", "before", "after", "refresh_date")


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="idmend",
        description="Keep purchases and their customer identity map consistent.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.run.__doc__, description=job.run.__doc__
        )
        job_parser.add_argument(
            "--warehouse", required=True, help="the folder that holds the tables"
        )
        for table, folder in FOLDER_NAMES.items():
            job_parser.add_argument(f"--{table}", help=f"instead of WAREHOUSE/{folder}")
        job_parser.add_argument("--landing-format", choices=FORMATS, default="parquet")
        for option in job.options:
            job_parser.add_argument(f"--{option}", **OPTIONS[option])

    query_parser = subparsers.add_parser(
        "query", help="Run a report, or rehearse a job on a copy of the tables."
    )
    query_parser.add_argument(
        "name",
        choices=catalog.all_queries(),
        metavar="NAME",
        help="see the command `queries`",
    )
    query_parser.add_argument(
        "--snapshot",
        required=True,
        help="a warehouse, or a folder with NAME.parquet for each table",
    )
    query_parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the start is printed",
    )
    for name in QUERY_DATES:
        query_parser.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat,
            help="for queries that take it",
        )
    subparsers.add_parser("queries", help="List the queries.")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in catalog.all_queries().items():
            print(f"{name}: {query.__doc__}")
        return 0
    spark = spark or build_session(f"idmend {args.command}")
    with scratch.job_scope(spark):
        try:
            (_run_query if args.command == "query" else _run_job)(spark, args)
        except DataTestError as error:
            print(error, file=sys.stderr)
            return 1
    return 0


def _run_job(spark: SparkSession, args: Namespace) -> None:
    path_overrides = {
        table: getattr(args, table) for table in FOLDER_NAMES if getattr(args, table)
    }
    JOBS[args.command].run(
        Warehouse.under(spark, args.warehouse, args.landing_format, **path_overrides),
        args,
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    date_args = {
        name: getattr(args, name) for name in QUERY_DATES if getattr(args, name)
    }
    result_df = catalog.all_queries()[args.name](spark, args.snapshot, **date_args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        show(result_df)
