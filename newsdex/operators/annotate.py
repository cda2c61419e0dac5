"""Per-segment annotations: words, mentions and the title's mentions, as ordered lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.operators.segments import SEGMENT_KEYS


def rendered_mentions(mentions: DataFrame) -> DataFrame:
    """Mentions of each segment as ``term&&label`` strings, ordered by end token, token
    before phrase, original before variant."""
    order = F.struct("end_tok", (F.col("kind") != "token").alias("k"), "is_variant",
                     F.concat("term", F.lit("&&"), "label").alias("m"))
    return (mentions.groupBy(*SEGMENT_KEYS)
            .agg(F.sort_array(F.collect_list(order)).alias("_m"))
            .select(*SEGMENT_KEYS, F.col("_m.m").alias("mentions")))


def segment_words(tokens: DataFrame) -> DataFrame:
    """Words of each segment in token order (ties by word)."""
    ordered = F.sort_array(F.collect_list(F.struct("tok_no", "word")))
    return (tokens.groupBy(*SEGMENT_KEYS).agg(ordered.alias("_w"))
            .select(*SEGMENT_KEYS, F.col("_w.word").alias("words")))


def annotate_segments(tokens: DataFrame, mentions: DataFrame) -> DataFrame:
    """One row per body segment that has tokens: its words, its mentions and the
    mentions of its article's title (``[]`` when none)."""
    words = segment_words(tokens)
    rendered = rendered_mentions(mentions)
    body = (words.where(F.col("part") == "body")
            .join(rendered, SEGMENT_KEYS, "left"))
    titles = rendered.where(F.col("part") == "title").select(
        "article_id", F.col("mentions").alias("title_mentions"))
    empty = F.array().cast("array<string>")
    return (body.join(titles, "article_id", "left")
            .select("article_id", "seg_no", "words",
                    F.coalesce("mentions", empty).alias("mentions"),
                    F.coalesce("title_mentions", empty).alias("title_mentions")))
