"""Access to a folder holding the workload's tables as ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def read_named_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class TableSet:
    """The raw inputs of the workload, read lazily from one folder."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_named_table(self.spark, self.folder, name)

    @property
    def tracking_log(self) -> DataFrame:
        return self.table("tracking_log")

    @property
    def zones(self) -> DataFrame:
        return self.table("zones")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def device_types(self) -> DataFrame:
        return self.table("device_types")

    @property
    def api_responses(self) -> DataFrame:
        return self.table("api_responses")
