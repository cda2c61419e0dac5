"""The document pipeline: from raw documents to clean, deduplicated, tokenised ones.

Each stage takes (spark, docs, folder of tables) and works on all documents that the stage
before it kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdex.llm import byte_bpe, decontaminate, language_id, line_dedup, minhash
from newsdex.llm.batches import documents, stored, tokenizer_file
from newsdex.session import bounded_broadcast


def _rows(docs: DataFrame) -> DataFrame:
    """``key`` (the document id) and ``row`` with all columns, whatever their names."""
    return docs.select(F.col("doc_id").alias("key"), F.struct("*").alias("row"))


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents whose language is clear. ``lang`` stays as it was given."""
    known = language_id.learn_dictionaries(docs)
    rows = _rows(docs)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
    accepted = language_id.language_column(known)(F.col("row.text"))["accepted"]
    return rows.where(accepted).select("row.*")


def without_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; ``text`` and ``n_chars`` change."""
    cut = line_dedup.drop_shared_lines(docs)
    new = {"text": F.when(F.col("docs.text").isNotNull(), F.col("text")),
           "n_chars": F.when(F.col("docs.text").isNotNull(), F.length("text").cast("long"))}
    return cut.select(*[new.get(c, F.col("docs")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    groups = minhash.near_duplicates(docs)
    gone = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")).distinct()
    return (_rows(docs).join(bounded_broadcast(stored(gone, "duplicates")), "key", "left_anti")
            .select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold passages of the ``benchmark`` table."""
    leaks = decontaminate.find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    gone = stored(leaks.select(F.col("doc_id").alias("key")).distinct(), "leaks")
    return _rows(docs).join(bounded_broadcast(gone), "key", "left_anti").select("row.*")


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of the text."""
    return byte_bpe.encode_texts(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("shared lines", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("benchmark", without_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
