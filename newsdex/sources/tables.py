"""Parquet tables of an index workspace, read with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from newsdex.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one Parquet table by its declared schema (no inference).

    ``path`` is either the table file/folder itself or a folder holding
    ``<name>.parquet``.
    """
    schema = TABLE_SCHEMAS[name]
    target = path
    candidate = os.path.join(path, f"{name}.parquet")
    if not path.endswith(".parquet") and (os.path.exists(candidate) or "://" in path):
        target = candidate
    return spark.read.schema(schema).parquet(target)


class Tables:
    """The input tables of one workspace folder, read lazily by name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
