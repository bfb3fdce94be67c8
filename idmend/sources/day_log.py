"""Append-only log of finished load days, with roughly one entry per calendar day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from idmend.sources import schemas
from idmend.sources.frames import literal_frame
from idmend.sources.tables import Table


class DayLog:
    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, schemas.DAY_LOG)

    def read(self) -> DataFrame:
        return self.table.read()

    def lines(self) -> dict[int, date]:
        """Return a mapping from line number to partition date."""
        return {row.line_no: row.partition_date for row in self.read().collect()}

    def unfinished(self, days: Iterable[date]) -> list[date]:
        """Return the `days` that are not yet logged, in date order."""
        return sorted(set(days) - set(self.lines().values()))

    def last_day(self) -> date | None:
        """Return the most recently appended day, which is not necessarily the latest date."""
        entries = self.lines()
        return entries[max(entries)] if entries else None

    def append(self, days: Iterable[date]) -> None:
        """Append an entry for each of `days`, continuing from the last line number."""
        self._append_after(self.lines(), days)

    def commit(self, days: Iterable[date]) -> list[date]:
        """Append the `days` not yet logged, in date order, and return them. Create the log if it doesn't exist."""
        entries = self.lines()
        new_days = sorted(set(days) - set(entries.values()))
        if new_days or not self.table.exists():
            self._append_after(entries, new_days)
        return new_days

    def _append_after(self, entries: dict[int, date], days: Iterable[date]) -> None:
        new_entries = enumerate(days, start=max(entries, default=0) + 1)
        # Write a single file so that all entries become visible atomically.
        self.table.append(
            literal_frame(self.table.spark, new_entries, schemas.DAY_LOG).coalesce(1)
        )
