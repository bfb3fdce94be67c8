"""A read-only view of the tables in an export directory (one `NAME.parquet` per table) or a warehouse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from idmend.sources import files, schemas
from idmend.sources.tables import scan_conversions, scan_matches
from idmend.sources.warehouse import FOLDER_NAMES


@dataclass(frozen=True)
class Snapshot:
    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        export_path = f"{self.folder}/{name}.parquet"
        table_path = f"{self.folder}/{FOLDER_NAMES['landing'] if name == 'raw_conversions' else name}"
        return (
            table_path
            if not files.exists(self.spark, export_path)
            and files.exists(self.spark, table_path)
            else export_path
        )

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))

    @property
    def conversions(self) -> DataFrame:
        return scan_conversions(self.spark, self.path("conversions"))

    @property
    def raw_conversions(self) -> DataFrame:
        return scan_conversions(self.spark, self.path("raw_conversions"))

    @property
    def matches(self) -> DataFrame:
        return scan_matches(self.spark, self.path("customer_matches"))

    @property
    def finished_days(self) -> DataFrame:
        return self._read("finished_days", schemas.DAY_LOG)

    @property
    def landing_lines(self) -> DataFrame:
        return self._read("landing_lines", schemas.LANDING_LINES)

    @property
    def match_updates(self) -> DataFrame:
        return self._read("match_updates", schemas.MATCH_UPDATES)

    @property
    def customer_records(self) -> DataFrame:
        return self._read("customer_records", schemas.CUSTOMER_RECORDS)

    @property
    def reviewed_pairs(self) -> DataFrame:
        return self._read("reviewed_pairs", schemas.REVIEWED_PAIRS)
