"""Postings: the bag of ``(term, title_key, stamp)`` mentions that makes up the index.

Three kinds of rows, all kept as a bag (duplicates are meaningful):

* ``body``    - every body mention (tokens, chunk prefixes, variants);
* ``country`` - one row per country hit of a body mention, term = canonical country,
  label ``LOC``;
* ``title``   - every title mention, repeated once per body segment of its article
  (blank segments included), with that segment's ``seg_no``.

The three are produced from the mention table by one hash join against the words that name
a country, followed by a single explode, so the mention pipeline runs once. Title repetition
uses the per-article segment count carried on the rows; no join back to the articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.functions.text import body_segments, java_string_hash
from newsdex.operators.aliases import country_words
from newsdex.session import bounded_broadcast

POSTING_COLUMNS = ["article_id", "seg_no", "origin", "term", "label", "title_key", "stamp"]
ARTICLE_CONSTANTS = ("title_key", "stamp", "n_body_segs")


def article_constants(articles: DataFrame) -> DataFrame:
    """``(article_id, title_key, stamp, n_body_segs)`` of each article row."""
    return articles.select("article_id", java_string_hash(F.col("title")).alias("title_key"),
                           "stamp", F.size(body_segments(F.col("body"))).alias("n_body_segs"))


def build_postings(mentions: DataFrame, aliases: DataFrame,
                   title_mode: str = "per_segment") -> DataFrame:
    """Postings from a mention table carrying ``title_key``, ``stamp`` and
    ``n_body_segs``. ``title_mode='once'`` emits title mentions once per article
    (``seg_no`` null) instead of once per body segment."""
    is_body = F.col("part") == "body"
    looked = (mentions.withColumn("_w", F.when(is_body, F.lower("term")))
              .join(bounded_broadcast(country_words(aliases)), F.col("_w") == F.col("_word"), "left"))
    once = title_mode == "once"
    hits = F.coalesce("countries", F.array().cast("array<string>"))
    # A body mention comes first and its countries after it; a title is repeated, and the
    # position is the number of the segment.
    terms = (F.when(is_body, F.concat(F.array("term"), hits))
             .otherwise(F.array_repeat("term", F.lit(1) if once else F.col("n_body_segs"))))
    rows = looked.select("article_id", "part", "seg_no", "label", "title_key", "stamp",
                         F.posexplode(terms).alias("_pos", "term"))
    is_country = is_body & (F.col("_pos") > 0)
    title_seg = F.lit(None) if once else F.col("_pos")
    return (rows.withColumn("origin", F.when(is_country, "country").otherwise(F.col("part")))
            .withColumn("label", F.when(is_country, "LOC").otherwise(F.col("label")))
            .withColumn("seg_no", F.when(is_body, F.col("seg_no")).otherwise(title_seg).cast("int"))
            .select(*POSTING_COLUMNS))


def title_postings_once(mentions: DataFrame) -> DataFrame:
    """Title mentions once per article, whatever the number of body segments."""
    return (mentions.where(F.col("part") == "title")
            .select("article_id", "term", "label", "title_key", "stamp"))


def format_postings(postings: DataFrame) -> DataFrame:
    """Render ``term&&title_key&&stamp`` lines (label and origin dropped; null stamp as
    an empty string)."""
    line = F.concat(F.col("term"), F.lit("&&"), F.col("title_key").cast("string"),
                    F.lit("&&"), F.coalesce(F.col("stamp"), F.lit("")))
    return postings.select(line.alias("value"))


def with_title_key(articles: DataFrame, title: str = "title") -> DataFrame:
    """Add ``title_key``, the Java string hash of the title (null as ``''``)."""
    return articles.withColumn("title_key", java_string_hash(F.col(title)))
