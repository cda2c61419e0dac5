"""Which person a surname means, from the full names in the same article."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdex.operators.segments import SEGMENT_KEYS, running, segment_window


def person_names(tokens: DataFrame) -> DataFrame:
    """Names in a labelled token table: ``article_id, part, seg_no, tok_no, words``.

    A name is a longest run of tokens labelled ``PERSON`` with one character between each and
    the next; ``tok_no`` is its first token.
    """
    seg = segment_window()
    people = tokens.where(F.col("label") == "PERSON")
    follows = ((F.lag("tok_no").over(seg) == F.col("tok_no") - 1)
               & (F.lag("end_pos").over(seg) == F.col("begin_pos") - 1))
    begins = (~F.coalesce(follows, F.lit(False))).cast("int")
    runs = people.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(running(seg)))
    words = F.sort_array(F.collect_list(F.struct("tok_no", "word")))
    return (runs.groupBy(*SEGMENT_KEYS, "_run").agg(F.min("tok_no").alias("tok_no"), words.alias("_w"))
            .select(*SEGMENT_KEYS, "tok_no", F.col("_w.word").alias("words")))


def link_surnames(tokens: DataFrame) -> DataFrame:
    """One row per name of a single word, with the full names of its article that end with it.

    ``n_candidates`` counts the different full names, before or after it and in the title as
    well; ``full_name`` is the only one, or null. All names that end with one word in one article
    meet in one window, so tokens partitioned by article are not shuffled.
    """
    names = person_names(tokens).select(*SEGMENT_KEYS, "tok_no", F.element_at("words", -1).alias("word"),
                                        F.when(F.size("words") > 1, F.array_join("words", " ")).alias("_full"))
    full = F.collect_set("_full").over(Window.partitionBy("article_id", "word"))
    return (names.withColumn("_names", full).where(F.col("_full").isNull())
            .select(*SEGMENT_KEYS, "tok_no", "word", F.size("_names").alias("n_candidates"),
                    F.when(F.size("_names") == 1, F.col("_names")[0]).alias("full_name")))
