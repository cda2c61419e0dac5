"""Tables kept as immutable versions: nothing is ever overwritten or deleted.

Layout under ``root``::

    data/k=<key>/a=<attempt>/      the rows of one write (Parquet)
    commits/k=<key>/t=<ns>-a=<attempt>/   a marker, written after the data

A write goes to a fresh attempt folder and is committed by its marker, which counts once its
own rows are written (Spark then adds ``_SUCCESS``); readers take, for each key, the attempt
of the latest commit. Replaying a write (a streaming epoch after a
restart, a batch merge after a stop) adds a new attempt that supersedes the old one, so
results are idempotent without removing anything.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


class VersionedFolder:
    """A folder of committed, immutable versions keyed by an integer."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def write(self, key: int, df: DataFrame, parts: DataFrame | None = None,
              partition_by: tuple[str, ...] = ()) -> str:
        """Write and commit a version. ``parts`` are rows to keep with the commit, such as
        the names of the input files in it."""
        attempt = uuid.uuid4().hex[:16]
        path = f"{self.root}/data/k={key}/a={attempt}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        marker = f"{self.root}/commits/k={key}/t={time.time_ns():020d}-a={attempt}"
        if parts is None:
            parts = self.spark.createDataFrame([], "c int")
        parts.coalesce(1).write.mode("errorifexists").parquet(marker)
        return path

    def _markers(self) -> dict[int, str]:
        """Folder of the latest complete marker of every key."""
        out = {}
        for kdir in _children(self.spark, f"{self.root}/commits"):
            if not kdir.startswith("k="):
                continue
            folder = f"{self.root}/commits/{kdir}"
            for mark in sorted(_children(self.spark, folder), reverse=True):
                fs, done = _fs(self.spark, f"{folder}/{mark}/_SUCCESS")
                if fs.exists(done):
                    out[int(kdir[2:])] = f"{folder}/{mark}"
                    break
        return out

    def committed(self) -> dict[int, str]:
        """Latest committed attempt of every key."""
        return {key: mark.split("-a=")[-1] for key, mark in self._markers().items()}

    def parts(self) -> DataFrame | None:
        """The rows kept with the latest commit of every version, or None without versions."""
        marks = self._markers().values()
        return self.spark.read.parquet(*marks) if marks else None

    def keys(self) -> list[int]:
        return sorted(self.committed())

    def path(self, key: int) -> str:
        return f"{self.root}/data/k={key}/a={self.committed()[key]}"

    def read(self, key: int) -> DataFrame:
        return self.spark.read.parquet(self.path(key))

    def latest_key(self) -> int | None:
        keys = self.keys()
        return keys[-1] if keys else None


class BucketedTable:
    """A table in buckets, named by the string column ``_bucket``. A version holds only the
    buckets that it changes, whole; the table is the latest version of every bucket."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedFolder(spark, root)

    def write(self, key: int, df: DataFrame, parts: DataFrame | None = None) -> None:
        """Commit new contents for the buckets in ``df``. Spark splits large buckets over
        several tasks and files, and joins small ones in one task."""
        self.versions.write(key, df.hint("rebalance", "_bucket"), parts, ("_bucket",))

    def folders(self, before: int | None = None) -> dict[str, str]:
        """The latest folder of every bucket, from versions older than ``before`` if given."""
        out: dict[str, str] = {}
        for key, attempt in sorted(self.versions.committed().items(), reverse=True):
            if before is None or key < before:
                path = f"{self.versions.root}/data/k={key}/a={attempt}"
                for name in _children(self.spark, path):
                    if name.startswith("_bucket="):
                        out.setdefault(name[len("_bucket="):], f"{path}/{name}")
        return out

    def read(self, buckets: list[str] | None = None, before: int | None = None) -> DataFrame | None:
        """The rows of some or all buckets, or None if there is none of them yet."""
        found = self.folders(before)
        paths = [path for name, path in sorted(found.items()) if buckets is None or name in buckets]
        return self.spark.read.parquet(*paths) if paths else None
