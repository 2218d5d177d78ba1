"""Access to the input tables of a network folder.

A folder holds one Parquet dataset per table (``mo_records.parquet``,
``cm_loads.parquet``, ...). Nothing is read until an action runs, so column
pruning and filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "mo_records", "dump_files", "cm_loads", "process_config", "parameter_ignore_list",
    "managed_objects", "supported_technologies", "lte_frequency_bands",
    "baseline_prev", "baseline_findings_prev", "export_files",
)


class NetworkTables:
    """Lazy reader of the tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
