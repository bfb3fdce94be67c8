"""Shared CLI utilities: option definitions, job registration, input readers and report output."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple, get_args

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from idmend.functions.conversions import TEST_CONVERSION_IDS
from idmend.operators.history import MAX_DISTANCE_DAYS
from idmend.operators.repair import Grain
from idmend.plans.identity import FULL_REFRESH
from idmend.sources.tables import scan_conversions, scan_matches
from idmend.sources.warehouse import Warehouse

MAX_REPORT_ROWS = 400

OPTIONS = {
    "start": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the first load day, as YYYY-MM-DD",
    },
    "end": {"type": date.fromisoformat, "required": True, "help": "the last load day"},
    "day": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the day, as YYYY-MM-DD",
    },
    "refresh-date": {
        "type": date.fromisoformat,
        "default": FULL_REFRESH,
        "help": "the first load day to redo",
    },
    "exclude": {
        "nargs": "*",
        "default": TEST_CONVERSION_IDS,
        "metavar": "ID",
        "help": "conversion ids to ignore",
    },
    "grain": {
        "choices": get_args(Grain),
        "default": "conversion",
        "help": "what gets a map row of its own",
    },
    "within": {
        "type": int,
        "default": MAX_DISTANCE_DAYS,
        "metavar": "DAYS",
        "help": "how far off a span may lie",
    },
    "threshold": {
        "type": float,
        "metavar": "SHARE",
        "help": "the share of a day's rows that may fail coverage",
    },
    "checkpoint": {
        "required": True,
        "help": "the folder in which the stream keeps its place",
    },
    "batch-files": {
        "type": int,
        "metavar": "N",
        "help": "work a backlog off in batches of this many files",
    },
    "deliveries": {
        "required": True,
        "help": "the day folders of delivered CSV and JSON files",
    },
    "lines": {"required": True, "help": "the table of delivered lines"},
    "updates": {"required": True, "help": "the table of identity decisions"},
    "records": {"required": True, "help": "the table of customer records"},
    "pairs": {"required": True, "help": "the table of hand-judged pairs of records"},
    "old-map": {
        "required": True,
        "help": "the map as it was when the output was resolved",
    },
    "quarantine": {"required": True, "help": "the folder for rows that are set aside"},
    "models": {
        "required": True,
        "help": "the folder of the daily order, customer and sender tables",
    },
    "origins": {
        "required": True,
        "help": "the table that records where each derived time came from",
    },
    "archive": {"required": True, "help": "the folder that keeps the deleted rows"},
    "output": {"required": True, "help": "the folder to write"},
}

JobHandler = Callable[[Warehouse, Namespace], None]


class Job(NamedTuple):
    run: JobHandler
    options: Sequence[str]


class JobRegistry(dict[str, Job]):
    def add(self, name: str, *options: str) -> Callable[[JobHandler], JobHandler]:
        """Register the decorated function as command `name` with the given `OPTIONS` keys and its docstring as help."""

        def register(handler: JobHandler) -> JobHandler:
            self[name] = Job(handler, options)
            return handler

        return register


def show(report_df: DataFrame) -> None:
    report_df.show(MAX_REPORT_ROWS, truncate=False)


def show_counts(df: DataFrame, column: str) -> None:
    show(df.groupBy(column).count().orderBy(column))


# Readers for read-only inputs. A mistyped path must fail rather than be treated as an empty table.


def read_input(warehouse: Warehouse, path: str, schema: StructType) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(path)


def read_published(warehouse: Warehouse) -> DataFrame:
    return scan_conversions(warehouse.spark, warehouse.conversions.path)


def read_identity_map(warehouse: Warehouse) -> DataFrame:
    return scan_matches(warehouse.spark, warehouse.matches.path)


def read_raw(warehouse: Warehouse) -> DataFrame:
    partition_dates = warehouse.landing.days()
    if not partition_dates:
        raise FileNotFoundError(f"No day folders in {warehouse.landing.path}")
    return warehouse.landing.read_days(partition_dates)
