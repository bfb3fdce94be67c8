"""The warehouse layout used by backfills: landing zone, conversions, identity map and completion log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from idmend.sources import schemas
from idmend.sources.day_log import DayLog
from idmend.sources.landing import LandingZone
from idmend.sources.tables import DatePartitionedTable, Table

FOLDER_NAMES = {
    "landing": "landing",
    "conversions": "conversions",
    "matches": "customer_matches",
    "log": "finished_days",
}


@dataclass(frozen=True)
class Warehouse:
    landing: LandingZone
    conversions: DatePartitionedTable
    matches: Table
    log: DayLog

    @classmethod
    def under(
        cls,
        spark: SparkSession,
        root: str,
        landing_format: str = "parquet",
        **path_overrides: str,
    ) -> Warehouse:
        """Return a warehouse with the default layout under `root`, applying any per-table `path_overrides`."""
        if unknown_tables := path_overrides.keys() - FOLDER_NAMES.keys():
            raise TypeError(
                f"Not warehouse tables: {', '.join(sorted(unknown_tables))}"
            )
        paths = {
            table: f"{root}/{name}" for table, name in FOLDER_NAMES.items()
        } | path_overrides
        return cls(
            LandingZone(spark, paths["landing"], landing_format),
            DatePartitionedTable(spark, paths["conversions"], schemas.CONVERSIONS),
            Table(spark, paths["matches"], schemas.MATCHES),
            DayLog(spark, paths["log"]),
        )

    @property
    def spark(self) -> SparkSession:
        return self.conversions.spark
