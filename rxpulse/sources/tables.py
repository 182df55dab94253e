"""Read the raw warehouse inputs with their declared schemas.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files).  Reading with a declared schema keeps column types stable whatever
the files say and lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rxpulse.schemas import raw_schema
from rxpulse.storage import exists


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def table_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    """True when the table's path exists on whatever file system holds it."""
    return exists(spark, table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as delivered, typed by its declared schema."""
    return spark.read.schema(raw_schema(name)).parquet(table_path(data_dir, name))


class RawTables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_raw(self.spark, self.data_dir, name)

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.data_dir, name)
