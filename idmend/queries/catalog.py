"""Query lookup by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from idmend.queries import (
    backfills,
    building_blocks,
    counts,
    coverage,
    duplicates,
    estimates,
    graphs,
    identity_map,
    ingestion,
    learning,
    monitoring,
    publishing,
    repair,
    resolution,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    backfills,
    ingestion,
    duplicates,
    publishing,
    resolution,
    coverage,
    repair,
    identity_map,
    graphs,
    learning,
    streams,
    monitoring,
    counts,
    estimates,
    building_blocks,
)


def all_queries() -> dict[str, Query]:
    """Return the query modules' public functions by name, in definition order."""
    return {
        name: value
        for module in MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_of(name: str) -> str | None:
    """Return the DuckDB SQL equivalent of a query, or None if SQL can't express its full result."""
    return getattr(inspect.getmodule(all_queries()[name]), f"{name.upper()}_SQL", None)
