"""Word-lexicon lookups: part of speech, lemma and sentiment polarity.

These are dictionary joins, not statistical models: a token takes the value of the
lexicon rows whose lower-cased form equals its lower-cased word (no trimming). The
lexicon is reduced to one row per form before the join, and broadcast after its size
is measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.operators.segments import SEGMENT_KEYS
from newsdex.session import bounded_broadcast


def lexicon_values(lexicon: DataFrame, value: str) -> DataFrame:
    """``(_form, value)``: the smallest non-null value per lower-cased form."""
    return (lexicon.where(F.col(value).isNotNull())
            .groupBy(F.lower("form").alias("_form"))
            .agg(F.min(value).alias(f"_lex_{value}")))


def lookup_lexicon(tokens: DataFrame, lexicon: DataFrame, value: str) -> DataFrame:
    """Add ``_lex_<value>`` (null when the word is not in the lexicon)."""
    table = bounded_broadcast(lexicon_values(lexicon, value))
    return (tokens.join(table, F.lower(F.col("word")) == F.col("_form"), "left")
            .drop("_form"))


def tag_pos(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Part of speech per token; ``X`` for unknown words."""
    return (lookup_lexicon(tokens, lexicon, "pos")
            .withColumn("pos", F.coalesce(F.col("_lex_pos"), F.lit("X"))).drop("_lex_pos"))


def lemmatize(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Lemma per token; unknown words stay as written."""
    return (lookup_lexicon(tokens, lexicon, "lemma")
            .withColumn("lemma", F.coalesce(F.col("_lex_lemma"), F.col("word")))
            .drop("_lex_lemma"))


def score_segments(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Sentiment per segment: raw = sum of word polarities (0 for unknown words and for
    segments without tokens), score = 2 + raw clamped to 0..4.

    ``tokens`` may hold one all-null token row for a segment without tokens (from
    ``tokenize(..., keep_empty=True)``), so every segment appears without a join back.
    The aggregate is keyed by the segment, inside the ``article_id`` partitioning.
    """
    scored = lookup_lexicon(tokens, lexicon, "polarity")
    raw = F.coalesce(F.sum(F.when(F.col("word").isNotNull(),
                                  F.coalesce(F.col("_lex_polarity"), F.lit(0)))), F.lit(0))
    return (scored.groupBy(*SEGMENT_KEYS)
            .agg(raw.cast("int").alias("raw"), F.count("word").alias("n_tokens"))
            .withColumn("score", F.least(F.lit(4), F.greatest(F.lit(0), F.col("raw") + 2))
                        .cast("int")))


def score_sentiment(tokens: DataFrame, lexicon: DataFrame, first_only: bool = False) -> DataFrame:
    """Segment scores; with ``first_only`` one row per article, scored by its first body
    segment that has tokens (``first_seg`` and ``score`` null when there is none)."""
    scores = score_segments(tokens, lexicon)
    if not first_only:
        return scores
    first = F.min(F.when((F.col("part") == "body") & (F.col("n_tokens") > 0),
                         F.struct("seg_no", "score")))
    return (scores.groupBy("article_id").agg(first.alias("_f"))
            .select("article_id", F.col("_f.seg_no").alias("first_seg"),
                    F.col("_f.score").alias("score")))
