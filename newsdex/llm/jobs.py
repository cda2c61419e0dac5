"""Named jobs over the ``documents`` and ``benchmark`` tables of a folder.

Each takes (spark, folder) and returns one row per document, or per finding, with digests in
place of long texts, so that results of different runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdex.llm import (backoff_lm, byte_bpe, decontaminate, disclosure, filter_audit, importance,
                         language_id, line_dedup, minhash, neighbours, perplexity, secret_scan,
                         substring_dedup)
from newsdex.llm.batches import documents, tokenizer_file


def held_out(parts: int, remainder: int = 2) -> F.Column:
    """True for the documents that models never learn from: a fixed hash share of the ids."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts)) == remainder


def shared_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines go because many documents share them, and a digest of
    the text that is left."""
    docs = documents(spark, folder).select("doc_id", "text")
    return line_dedup.drop_shared_lines(docs).select(
        "docs.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_ids(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document, the number of byte-level BPE tokens, and digests of the ids and of the
    bytes they decode to."""
    path = tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir)
    encoded = byte_bpe.encode_texts(documents(spark, folder), path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_ids(spark, path)("ids"), 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of benchmark items, with the item and the overlap."""
    return decontaminate.find_leaks(documents(spark, folder),
                                    spark.read.parquet(f"{folder}/benchmark.parquet"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near-duplicates (85% of shingles shared) it belongs to,
    and whether it is the one that stays."""
    groups = minhash.near_duplicates(documents(spark, folder), percent=85)
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"),
                                                F.lit(True)))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the language its text compresses best with."""
    docs = documents(spark, folder)
    known = language_id.learn_dictionaries(docs.where(~held_out(4)))
    return (language_id.identify_languages(docs, known)
            .select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "accepted"))


def _joined_spans(spans: str, *kinds: str) -> F.Column:
    """``kind:start:end`` of the spans, comma-joined; only those of ``kinds``, if given."""
    wanted = F.filter(spans, lambda s: s["kind"].isin(*kinds)) if kinds else F.col(spans)
    return F.array_join(F.transform(wanted, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(spans: str, kind: str) -> F.Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the credentials in its text, and how many of them look live: held by
    few sources, unlike examples that are copied everywhere."""
    named = ("assign", "access", "hex")
    return secret_scan.find_secrets(documents(spark, folder)).select(
        "doc_id", *[_count_of("secrets", k) for k in named],
        F.sha2(_joined_spans("secrets", *named), 256).alias("base_sha256"),
        _joined_spans("secrets").alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts that show boilerplate and noise, and whether to keep it: long
    enough, without much repetition, and of usual perplexity for its language."""
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return perplexity.judge(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("fluent")).alias("kept"), "bits")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log10 probability under a backoff model learned from the documents
    that are not held out, next to a baseline that only counts words."""
    docs = documents(spark, folder).select("doc_id", "text")
    learn = docs.where(~held_out(7)).select(F.coalesce("text", F.lit("")).alias("text"))
    model = backoff_lm.BackoffModel(learn)
    return backoff_lm.score_texts(docs, model).select(
        "doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        F.col("add_one").alias("base_score"), "score")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the addresses and numbers of persons in its text, and the words next to
    them that would give them away."""
    named = tuple(disclosure.PATTERNS)
    return disclosure.find_disclosures(documents(spark, folder)).select(
        "doc_id", *[_count_of("spans", k) for k in named],
        F.sha2(_joined_spans("spans", *named), 256).alias("base_sha256"),
        _joined_spans("spans").alias("spans"))


def repeated_text_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much of its text goes because the same 400 bytes occur elsewhere, and
    a digest of the bytes that are left."""
    return substring_dedup.drop_repeated(documents(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drawn_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how much it resembles the ``benchmark`` texts, and its rank in a weighted
    draw of a quarter of the documents (null if it is not drawn)."""
    target = spark.read.parquet(f"{folder}/benchmark.parquet")
    return (importance.resample(documents(spark, folder), target)
            .select("doc_id", "n_features", "weight", "score", "rank"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Per source, order of five filters and step, what the filter removes there and what
    another one would have removed as well."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return filter_audit.interactions(filter_audit.failure_counts(documents(spark, folder), labels))


def predicted_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely its text is of good quality, by the labels of similar texts."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    voters = neighbours.learn_voters(docs, labels.where(~held_out(5, 0)), "quality")
    return neighbours.score_texts(docs, voters).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
