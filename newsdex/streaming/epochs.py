"""Epoch-versioned tables for ``foreachBatch`` sinks and state (see
``newsdex.sources.versioned``): each epoch's rows are one committed version, so a
replayed epoch supersedes its earlier attempt instead of overwriting it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsdex.sources.versioned import VersionedFolder


class EpochTable:
    """A table with one immutable version per streaming epoch."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.versions = VersionedFolder(spark, root)

    def write(self, epoch: int, df: DataFrame) -> None:
        """Write the version of ``epoch`` (a replay adds a newer attempt)."""
        self.versions.write(epoch, df)

    def before(self, epoch: int) -> DataFrame | None:
        """The latest committed version older than ``epoch`` (None at the start)."""
        committed = self.versions.committed()
        older = [e for e in committed if e < epoch]
        if not older:
            return None
        key = max(older)
        return self.spark.read.parquet(f"{self.root}/data/k={key}/a={committed[key]}")

    def latest(self) -> DataFrame | None:
        key = self.versions.latest_key()
        return None if key is None else self.versions.read(key)

    def all_versions(self, schema: str) -> DataFrame:
        """Every committed epoch's rows together (for append-style outputs)."""
        committed = self.versions.committed()
        if not committed:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.root}/data/k={e}/a={a}" for e, a in sorted(committed.items())]
        return self.spark.read.parquet(*paths)
