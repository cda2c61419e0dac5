"""One entry per entity from the spellings of its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdex.session import bounded_broadcast


def merge_spellings(mentions: DataFrame) -> DataFrame:
    """``name, spellings, n_mentions, n_articles`` of the entities in ``(article_id, term)`` rows.

    Spellings that differ in case only, or by one ``s`` at the end, are one entity, and so are
    those connected through further spellings. Without its last letters ``s``, a lower-cased
    spelling is a stem and a number of them; spellings of a stem whose numbers follow each other
    without a gap are connected, so a window finds the groups and no graph is needed.
    """
    per_article = mentions.groupBy("term", "article_id").agg(F.count(F.lit(1)).alias("_n"))
    terms = per_article.groupBy("term").agg(F.count(F.lit(1)).alias("_articles"))
    stem = F.rtrim(F.lower("term"), F.lit("s"))
    split = terms.withColumn("_stem", stem).withColumn(
        "_s", F.length(F.lower("term")) - F.length("_stem"))
    in_stem = Window.partitionBy("_stem").orderBy("_s")
    gap = F.coalesce(F.col("_s") - F.lag("_s").over(in_stem) > 1, F.lit(False)).cast("int")
    # Spellings with equal numbers are in one range frame, so they get one group.
    grouped = split.withColumn("_gap", gap).withColumn("_group", F.sum("_gap").over(
        in_stem.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    whole = Window.partitionBy("_stem", "_group")
    named = (grouped.withColumn("spellings", F.array_sort(F.collect_list("term").over(whole)))
             .withColumn("name", F.min(F.struct(-F.col("_articles"), "term")).over(whole)["term"])
             .select("term", "name", "spellings"))
    found = per_article.join(bounded_broadcast(named.select("term", "name")), "term")
    counts = (found.groupBy("name", "article_id").agg(F.sum("_n").alias("_n"))
              .groupBy("name").agg(F.sum("_n").alias("n_mentions"), F.count(F.lit(1)).alias("n_articles")))
    lists = named.where(F.col("term") == F.col("name")).select("name", "spellings")
    return lists.join(counts, "name").select("name", "spellings", "n_mentions", "n_articles")
