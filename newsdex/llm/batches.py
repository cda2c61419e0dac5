"""Reading document columns and walking through them in Arrow batches of bounded size."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdex.session import checkpoint_root

# Documents may hold megabytes of text each, so batches sent to Python stay short.
ROWS_PER_BATCH = 256


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def keyed_text(docs: DataFrame, id_col: str, text_col: str, *more: str) -> DataFrame:
    """``doc_id`` (long), ``text`` (null becomes empty) and the columns ``more``.

    Only these columns are read, so other columns of ``docs`` may have any name.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch",
                               str(ROWS_PER_BATCH))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"), *more)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    Later steps start from the files, so a lost executor never repeats the work before
    them. The folder is new for every call.
    """
    spark = df.sparkSession
    path = "/".join([checkpoint_root(spark).rstrip("/"), "llm", f"{name}-{uuid.uuid4().hex}"])
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
