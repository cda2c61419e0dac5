"""A token entity labeller learned from an external tagger's labels.

It is a counting model (maximum likelihood with back-off), trained and applied with
grouped counts and window functions:

* a word seen in training gets its most frequent training label (ties: smallest);
* an unseen word backs off to its context: the most frequent label of training tokens
  that share its shape (capitalisation class) and its previous word, then of those
  sharing its shape and its next word, then of rare training words (seen once) of the
  same shape; otherwise ``O``.

Features are limited to the token's word and the words up to two positions around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdex.operators.segments import SEGMENT_KEYS, TAGGER_ORDER, segment_window
from newsdex.session import bounded_broadcast


def word_shape(word: Column) -> Column:
    """Capitalisation class of a word: Xx, XX, X, x, digit or punctuation."""
    return (F.when(word.rlike(r"^\p{Lu}\p{Ll}"), F.lit("Xx"))
            .when(word.rlike(r"^\p{Lu}+$"), F.lit("XX"))
            .when(word.rlike(r"^\p{Lu}"), F.lit("X"))
            .when(word.rlike(r"^\p{Ll}"), F.lit("x"))
            .when(word.rlike(r"^\p{N}"), F.lit("d"))
            .otherwise(F.lit("p")))


def with_context(tokens: DataFrame) -> DataFrame:
    """Add the word shape and the previous and next words of each token."""
    seg = segment_window(TAGGER_ORDER)
    return (tokens.withColumn("shape", word_shape(F.col("word")))
            .withColumn("prev1", F.coalesce(F.lag("word", 1).over(seg), F.lit("<s>")))
            .withColumn("next1", F.coalesce(F.lead("word", 1).over(seg), F.lit("</s>"))))


def _majority(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    counts = df.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("_n"))
    best = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("label").alias("label")))
    return counts.groupBy(*keys).agg(best["label"].alias(name))


def train_labeller(train: DataFrame) -> dict[str, DataFrame]:
    """Count tables of the model, from labelled tokens with context columns."""
    word_counts = train.groupBy("word").agg(F.count(F.lit(1)).alias("_wc"))
    rare = train.join(word_counts.where(F.col("_wc") == 1), "word", "left_semi")
    return {
        "word": _majority(train, ["word"], "by_word"),
        "prev": _majority(train, ["shape", "prev1"], "by_prev"),
        "next": _majority(train, ["shape", "next1"], "by_next"),
        "shape": _majority(rare, ["shape"], "by_shape"),
    }


def apply_labeller(model: dict[str, DataFrame], tokens: DataFrame) -> DataFrame:
    """Add ``predicted`` to tokens with context columns."""
    # The count tables have one row per word or context; broadcast when measured small,
    # so a frequent word never concentrates the token side of a join in one task.
    out = (tokens.join(bounded_broadcast(model["word"]), "word", "left")
           .join(bounded_broadcast(model["prev"]), ["shape", "prev1"], "left")
           .join(bounded_broadcast(model["next"]), ["shape", "next1"], "left")
           .join(F.broadcast(model["shape"]), "shape", "left"))
    return out.withColumn("predicted", F.coalesce("by_word", "by_prev", "by_next", "by_shape",
                                                  F.lit("O")))


def baseline_labeller(train: DataFrame, tokens: DataFrame) -> DataFrame:
    """Most frequent training label of the word, ``O`` when unseen."""
    table = _majority(train, ["word"], "baseline")
    return (tokens.join(table, "word", "left")
            .withColumn("baseline", F.coalesce("baseline", F.lit("O"))))
