"""Locating the job's tables under one folder.

A folder holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory). The stored tables the refresh jobs write are
directories partitioned by ``event_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from landfall.sources import export as export_source
from landfall.schemas import mart_schema
from landfall.sources import flat as flat_source


@dataclass(frozen=True)
class Tables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def export(self) -> DataFrame:
        return export_source.read_export(self.spark, self.path("export_events"))

    def flat(self) -> DataFrame:
        return flat_source.read_flat(self.spark, self.path("flat_params"))

    def mart(self) -> DataFrame:
        """The stored report, read with its fixed schema (no inference pass)."""
        return self.spark.read.schema(mart_schema()).parquet(self.path("funnel_mart"))

    def device_master(self) -> DataFrame:
        return self.spark.read.schema("device_category string").parquet(self.path("device_master"))

    def source_master(self) -> DataFrame:
        return self.spark.read.schema("entrance_source string").parquet(self.path("source_master"))
