"""Scans of the store tables kept as Parquet, one dataset per table under a common folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardledger.schemas import schema


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one store table with its fixed schema; filters and projections push into the scan."""
    return spark.read.schema(schema(name)).parquet(table_path(folder, name))


class Tables:
    """Lazy access to the store tables of one folder: ``Tables(spark, folder).pull_sheets``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
