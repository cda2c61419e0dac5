"""Carry and chunk rules over labelled tokens, as gaps-and-islands windows.

Keeping (carry): a token is kept when it is labelled, or when it is capitalised and
the nearest earlier token of its segment that is labelled or not capitalised is
labelled. The carry is unbounded.

Chunking: over the kept tokens in order, a token joins the previous kept token's chunk
when it starts one character after that token's end (``max_gap=2``: at most two) and
either has the chunk's label or the chunk is ``PERSON`` and the token ``O``. A chunk
keeps the label of its first token.

All windows are partitioned by the segment, so they only sort within partitions that
are already hash-partitioned by ``article_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdex.session import by_article
from newsdex.functions.text import is_capitalised
from newsdex.operators.segments import SEGMENT_KEYS, TOKEN_ORDER, running, segment_window

TOKEN_COLUMNS = ["article_id", "part", "seg_no", "tok_no", "word", "begin_pos", "end_pos",
                 "label"]


def normalise_labels(tokens: DataFrame) -> DataFrame:
    """Null and empty labels mean ``O``."""
    label = F.col("label")
    return tokens.withColumn(
        "label", F.when(label.isNull() | (label == ""), F.lit("O")).otherwise(label))


def distinct_tokens(tokens: DataFrame) -> DataFrame:
    """Tagger output with one row for each token position, labels normalised.

    An article that was tagged twice has several rows for a position. The first one counts,
    by word, ``begin_pos``, ``end_pos``, then labelled before unlabelled, then label. The rows
    are hash-partitioned by ``article_id`` first, so this and every later window run inside
    those partitions without another exchange.
    """
    position = ["article_id", "part", "seg_no", "tok_no"]
    rows = by_article(normalise_labels(tokens.select(*TOKEN_COLUMNS)))
    first = F.min(F.struct("word", "begin_pos", "end_pos", (F.col("label") == "O").alias("none"),
                           "label"))
    return rows.groupBy(*position).agg(first.alias("_t")).select(
        *position, "_t.word", "_t.begin_pos", "_t.end_pos", "_t.label")


def keep_entity_tokens(tokens: DataFrame, order: tuple[str, ...] = TOKEN_ORDER) -> DataFrame:
    """Labelled tokens and the unbroken capitalised runs after them. Where ``_apart`` is true,
    other tokens were left out right before, and they break a run."""
    labelled = F.col("label") != "O"
    ends_run = ~is_capitalised(F.col("word"))
    if "_apart" in tokens.columns:
        ends_run = ends_run | F.col("_apart")
    decisive = F.when(labelled, F.lit(True)).when(ends_run, F.lit(False))
    carry = F.last(decisive, ignorenulls=True).over(running(segment_window(order)))
    kept = labelled | (is_capitalised(F.col("word")) & F.coalesce(carry, F.lit(False)))
    return tokens.withColumn("_kept", kept).where("_kept").drop("_kept")


def _within_gap(prev_end: Column, max_gap: int) -> Column:
    if max_gap == 1:
        return F.col("begin_pos") == prev_end + 1
    return F.col("begin_pos") <= prev_end + max_gap


def assign_chunks(kept: DataFrame, max_gap: int = 1,
                  order: tuple[str, ...] = TOKEN_ORDER) -> DataFrame:
    """Add ``chunk_no`` (from 0 per segment) and ``chunk_label`` to kept tokens.

    ``max_gap=1`` is the strict test (begin equals previous end + 1); ``max_gap=2`` the
    looser one (begin at most previous end + 2). Tokens with ``near`` in place of offsets (see
    ``likely_tokens``) have the strict test only.
    """
    seg = segment_window(order)
    if "near" in kept.columns:
        if max_gap != 1:
            raise ValueError("tokens without offsets have the strict test only")
        adjacent = F.lag("tok_no").over(seg) == F.col("near")
    else:
        adjacent = _within_gap(F.lag("end_pos").over(seg), max_gap)
    labelled = F.col("label") != "O"
    with_gap = kept.withColumn("_gap", ~F.coalesce(adjacent, F.lit(False)))
    anchor = F.last(F.when(labelled | F.col("_gap"), F.col("label")), ignorenulls=True)
    with_anchor = with_gap.withColumn("_anchor", anchor.over(running(seg)))
    chunk_label = (F.when(labelled, F.col("label"))
                   .when(F.col("_anchor") == "PERSON", F.lit("PERSON"))
                   .otherwise(F.lit("O")))
    labelled_chunks = with_anchor.withColumn("chunk_label", chunk_label)
    starts = F.col("_gap") | F.coalesce(
        F.col("chunk_label") != F.lag("chunk_label").over(seg), F.lit(True))
    return (labelled_chunks
            .withColumn("_new", starts.cast("int"))
            .withColumn("chunk_no", (F.sum("_new").over(running(seg)) - 1).cast("int"))
            .drop("_gap", "_anchor", "_new"))


def chunk_tokens(tokens: DataFrame, max_gap: int = 1,
                 order: tuple[str, ...] = TOKEN_ORDER) -> DataFrame:
    """Keep and chunk a labelled token table (labels already normalised)."""
    return assign_chunks(keep_entity_tokens(tokens, order), max_gap=max_gap, order=order)


def maximal_phrases(chunks: DataFrame) -> DataFrame:
    """One row per chunk with its complete text, label, size and token span."""
    ordered = F.sort_array(F.collect_list(F.struct("tok_no", "word")))
    return (chunks.groupBy(*SEGMENT_KEYS, "chunk_no")
            .agg(ordered.alias("_toks"), F.min("chunk_label").alias("label"),
                 F.min("tok_no").alias("first_tok"), F.max("tok_no").alias("last_tok"))
            .select(*SEGMENT_KEYS, "chunk_no",
                    F.array_join(F.col("_toks.word"), " ").alias("text"), "label",
                    F.size("_toks").cast("int").alias("n_tokens"),
                    F.col("first_tok").cast("int").alias("first_tok"),
                    F.col("last_tok").cast("int").alias("last_tok")))
