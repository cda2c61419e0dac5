"""Session helpers: building a session, scratch folders and size-checked broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Dictionaries above these bounds are joined with a shuffle instead of a broadcast.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Bytes of input files whose articles one task takes; as tokens they are about fifty times more.
PARTITION_BYTES = 64 * 1024 * 1024


def build_session(master: str | None = None, app_name: str = "newsdex",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or get a session with the settings the index jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Joins on (article_id, ...) keys may reuse the article_id partitioning of
               # the token table instead of reshuffling it.
               .config("spark.sql.requireAllClusterKeysForCoPartition", "false")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a folder every executor can reach). Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running")
        root = tempfile.mkdtemp(prefix="newsdex-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint folder, unique to this call."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "newsdex", f"{name}-{uuid.uuid4().hex[:12]}")


def write_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the checkpoint folder, for steps that read it several times."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def size_columns(df: DataFrame) -> list:
    """Aggregates giving the row count (``_rows``) and an upper estimate of the bytes
    (``_bytes``) of ``df``, for a broadcast decision."""
    width = F.lit(16)
    for field in df.schema.fields:
        if isinstance(field.dataType, ArrayType):
            item = field.dataType.elementType
            fields = len(item) if isinstance(item, StructType) else 1
            width = width + 8 * fields * F.greatest(F.size(field.name), F.lit(1))
        elif field.dataType.simpleString() in ("string", "binary"):
            width = width + F.coalesce(F.octet_length(F.col(field.name)), F.lit(0))
        else:
            width = width + F.lit(8)
    return [F.count(F.lit(1)).alias("_rows"), F.sum(width).alias("_bytes")]


def fits_broadcast(rows: int, size: int | None, max_rows: int = BROADCAST_MAX_ROWS,
                   max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when a measured table is within the broadcast bounds."""
    return rows <= max_rows and (size or 0) <= max_bytes


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it.

    The size is counted (rows, and bytes of the string and numeric columns), so a
    dictionary that grows beyond the bound falls back to a shuffle join instead of
    being shipped to every executor.
    """
    row = df.agg(*size_columns(df)).first()
    if fits_broadcast(row["_rows"], row["_bytes"], max_rows, max_bytes):
        return F.broadcast(df)
    return df


def input_bytes(df: DataFrame) -> int | None:
    """Size of the files that ``df`` reads, from the statistics of its plan; None where Spark
    does not know it. Nothing is read."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    total = sum(int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size()))
    return total if total < 1 << 60 else None


def article_partitions(df: DataFrame) -> int:
    """Partitions for the article text of ``df``: enough that none holds much more than
    ``PARTITION_BYTES`` of the input files, and at least ``spark.sql.shuffle.partitions``."""
    spark = df.sparkSession
    try:
        least = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    except ValueError:
        # A non-numeric setting (left to the platform): four partitions per core.
        least = 4 * spark.sparkContext.defaultParallelism
    return max(least, -(-(input_bytes(df) or 0) // PARTITION_BYTES))


def by_article(df: DataFrame, column: str = "article_id") -> DataFrame:
    """Hash-partition rows by ``article_id`` into as many parts as the input's size asks for.

    The count is fixed on purpose: the rows shuffled here are compact article text, but
    everything after the exchange (segments, tokens, windows) is many times larger, so
    adaptive execution must not merge these partitions by their input size.
    """
    return df.repartition(article_partitions(df), column)
