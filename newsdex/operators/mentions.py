"""Mentions from chunked tokens: kept tokens, chunk prefixes and genitive variants.

Every kept token is a mention with its own label. Every chunk of n >= 2 tokens gives,
for k = 2..n, the phrase of its first k words (joined by one space) with the chunk's
label. A mention that starts with an upper-case letter and ends in ``s`` also gives
a variant without that ``s``.

All mentions of a token row are built as one array and exploded once, so the chunked
table is read a single time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdex.functions.text import is_capitalised
from newsdex.operators.segments import SEGMENT_KEYS, TOKEN_ORDER

MENTION_COLUMNS = ["article_id", "part", "seg_no", "end_tok", "kind", "is_variant", "term",
                   "label"]


def _mention(end_tok: Column, kind: str, variant: bool, term: Column, label: Column) -> Column:
    return F.struct(end_tok.alias("end_tok"), F.lit(kind).alias("kind"),
                    F.lit(variant).alias("is_variant"), term.alias("term"),
                    label.alias("label"))


def _genitive(term: Column) -> Column:
    return is_capitalised(term) & term.endswith("s")


def _with_variant(kind: str, term: Column, label: Column, present: Column) -> list[Column]:
    """The mention itself and, for a genitive-looking term, its form without the s."""
    end_tok = F.col("tok_no")
    stem = term.substr(F.lit(1), F.length(term) - 1)
    return [F.when(present, _mention(end_tok, kind, False, term, label)),
            F.when(present & _genitive(term), _mention(end_tok, kind, True, stem, label))]


def emit_mentions(chunks: DataFrame, max_tokens: int | None = None,
                  carry: tuple[str, ...] = (), order: tuple[str, ...] = TOKEN_ORDER) -> DataFrame:
    """Mentions of a chunked token table.

    ``max_tokens`` caps phrase prefixes at that many tokens; the window frame is then
    bounded too, so a very long chunk costs O(n * max_tokens) instead of O(n^2).
    """
    chunk = Window.partitionBy(*SEGMENT_KEYS, "chunk_no").orderBy(*order)
    if max_tokens is None:
        frame = chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        in_cap = F.lit(True)
    else:
        frame = chunk.rowsBetween(-(max_tokens - 1), Window.currentRow)
        in_cap = F.col("_pos") <= max_tokens
    ranked = chunks.withColumn("_pos", F.row_number().over(chunk))
    phrased = ranked.withColumn(
        "_phrase",
        F.when((F.col("_pos") >= 2) & in_cap,
               F.array_join(F.collect_list("word").over(frame), " ")))
    mentions = F.array(*_with_variant("token", F.col("word"), F.col("label"), F.lit(True)),
                       *_with_variant("phrase", F.col("_phrase"), F.col("chunk_label"),
                                      F.col("_phrase").isNotNull()))
    return (phrased.select(*SEGMENT_KEYS, *carry, F.inline(mentions))
            .where(F.col("end_tok").isNotNull()).select(*MENTION_COLUMNS, *carry))


def genitive_variants(mentions: DataFrame, term: str = "term") -> DataFrame:
    """Standalone form of the variant rule for any table of terms: keep every row and add
    ``term`` without its final ``s`` when it starts upper-case and ends in ``s``."""
    t = F.col(term)
    options = F.when(_genitive(t), F.array(F.struct(t.alias("_t"), F.lit(False).alias("_v")),
                                           F.struct(t.substr(F.lit(1), F.length(t) - 1).alias("_t"),
                                                    F.lit(True).alias("_v"))))
    options = options.otherwise(F.array(F.struct(t.alias("_t"), F.lit(False).alias("_v"))))
    exploded = mentions.withColumn("_o", F.explode(options))
    return (exploded.withColumn(term, F.col("_o._t")).withColumn("is_variant", F.col("_o._v"))
            .drop("_o"))
