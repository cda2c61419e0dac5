"""What a new country table would change in the index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.operators.aliases import suffix_stems
from newsdex.session import bounded_broadcast


def country_changes(mentions: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Country postings of body mentions under two alias maps, compared per country.

    Returns ``country``, ``n_before``, ``n_after``, ``articles_gained``, ``articles_lost``. Equal words
    of an article are counted first; each is then looked up once, in both maps together. In
    either map, stems of a word count only if the word itself is no alias there.
    """
    both = before.select("alias", F.col("country").alias("old")).join(
        after.select("alias", F.col("country").alias("new")), "alias", "full_outer")
    both = bounded_broadcast(both)

    def named(suffix: str) -> DataFrame:
        return both.select(*[F.col(c).alias(c + suffix) for c in ("alias", "old", "new")])

    words = (mentions.where(F.col("part") == "body")
             .groupBy("article_id", F.lower("term").alias("_w")).agg(F.count(F.lit(1)).alias("_n")))
    whole = words.join(named("_w"), F.col("_w") == F.col("alias_w"), "left")
    # The word itself (null), then its stems.
    stems = F.explode(F.concat(F.array(F.lit(None).cast("string")), suffix_stems(F.col("_w"))))
    keys = whole.select("article_id", "_n", "old_w", "new_w", stems.alias("_s"))
    hits = keys.join(named("_s"), F.col("_s") == F.col("alias_s"), "left")

    def country(side: str):
        stem = F.when(F.col(f"{side}_w").isNull(), F.col(f"{side}_s"))
        return F.when(F.col("_s").isNull(), F.col(f"{side}_w")).otherwise(stem)

    none = F.lit(0).cast("long")
    rows = hits.select("article_id", F.inline(F.array(
        F.struct(country("old").alias("country"), F.col("_n").alias("b"), none.alias("a")),
        F.struct(country("new").alias("country"), none.alias("b"), F.col("_n").alias("a")))))
    per_article = (rows.where(F.col("country").isNotNull()).groupBy("article_id", "country")
                   .agg(F.sum("b").alias("b"), F.sum("a").alias("a")))
    return per_article.groupBy("country").agg(
        F.sum("b").alias("n_before"), F.sum("a").alias("n_after"),
        F.count_if((F.col("b") == 0) & (F.col("a") > 0)).alias("articles_gained"),
        F.count_if((F.col("b") > 0) & (F.col("a") == 0)).alias("articles_lost"))
