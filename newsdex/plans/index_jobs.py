"""Jobs of the entity index over raw articles, the gazetteer and the country table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdex.operators import pipeline
from newsdex.operators.aliases import alias_pairs, build_aliases, suffix_stems
from newsdex.operators.chunks import chunk_tokens
from newsdex.operators.people import link_surnames
from newsdex.operators.postings import title_postings_once as title_once
from newsdex.operators.segments import empty_articles, segment, segment_words
from newsdex.operators.table_change import country_changes
from newsdex.functions.text import java_string_hash
from newsdex.session import bounded_broadcast, scratch_path
from newsdex.sources.posting_files import (
    read_posting_folder, read_postings_csv, write_posting_lines, write_postings_csv,
)
from newsdex.sources.tables import Tables

TOKEN_OUT = ["article_id", "part", "seg_no", "tok_no", "word", "begin_pos", "end_pos"]


def tokenize_articles(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Token table of every article (titles and body segments), written as Parquet."""
    tokens = pipeline.article_tokens(Tables(spark, folder).news_articles, carry=False)
    path = out or scratch_path(spark, "tokens")
    tokens.select(*TOKEN_OUT).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def tag_articles_gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    """Every token labelled from the gazetteer, longest phrase first, else ``O``."""
    t = Tables(spark, folder)
    return pipeline.tagged_article_tokens(t.news_articles, t.gazetteer, carry=False).select(
        *TOKEN_OUT, "label")


def extract_gazetteer_mentions(spark: SparkSession, folder: str,
                               out: str | None = None) -> DataFrame:
    """Mentions of every article with gazetteer labels, written for reuse."""
    t = Tables(spark, folder)
    mentions = pipeline.gazetteer_mentions(t.news_articles, t.gazetteer, carry=False)
    path = out or scratch_path(spark, "mentions")
    mentions.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_country_aliases(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The alias map, written as a small Parquet table for broadcast lookups."""
    aliases = build_aliases(Tables(spark, folder).country_forms)
    path = out or scratch_path(spark, "aliases")
    aliases.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def build_country_aliases_from_file(spark: SparkSession, tsv_path: str,
                                    out: str | None = None) -> DataFrame:
    """The alias map from the original tab-separated country file (header with
    ``Country`` and ``PeopleOrAdjective``; ragged lines tolerated), written as a small
    Parquet table for broadcast lookups."""
    from newsdex.sources.feeds import read_country_tsv
    aliases = build_aliases(read_country_tsv(spark, tsv_path))
    path = out or scratch_path(spark, "aliases")
    aliases.coalesce(1).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def articles_mentioning_country(spark: SparkSession, folder: str,
                                country: str = "Corralland") -> DataFrame:
    """Articles with a body token that resolves to ``country`` (exact alias, else an
    inflection stem), with their stamps. No tagger needed."""
    t = Tables(spark, folder)
    aliases = build_aliases(t.country_forms)
    wanted = aliases.where(F.col("country") == country).select("alias")
    every = bounded_broadcast(aliases.select(F.col("alias").alias("_any")))
    mine = bounded_broadcast(wanted.select(F.col("alias").alias("_mine")))
    articles = t.news_articles.select("article_id", "stamp", "body")
    words = segment_words(segment(articles, with_title=False, carry=("stamp",)), carry=("stamp",))
    lowered = (words.select("article_id", "stamp", F.lower("word").alias("_w"))
               .join(every, F.col("_w") == F.col("_any"), "left"))
    keys = F.when(F.col("_any").isNotNull(), F.array("_w")).otherwise(suffix_stems(F.col("_w")))
    hits = (lowered.select("article_id", "stamp", F.explode(keys).alias("_k"))
            .join(mine, F.col("_k") == F.col("_mine")))
    return hits.groupBy("article_id").agg(F.first("stamp").alias("stamp"))


def entity_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The bag of postings of every article (lazy; nothing written)."""
    t = Tables(spark, folder)
    return pipeline.entity_postings(t.news_articles, t.gazetteer, t.country_forms)


def build_entity_postings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The whole job: postings written as text part files to a new folder (``out``, or
    one under the checkpoint folder), failing if it exists. Returns the postings with
    all their columns. They are computed once into a Parquet table in the checkpoint
    folder, which also cuts the lineage; the text files are rendered from that table."""
    table_path = scratch_path(spark, "postings-table")
    entity_postings(spark, folder).write.mode("errorifexists").parquet(table_path)
    table = spark.read.parquet(table_path)
    write_posting_lines(table, out or scratch_path(spark, "postings"))
    return table


def countries_in_order(files: DataFrame) -> DataFrame:
    """Country rows of several files as one table: later files, by name, come after earlier
    ones. ``ord`` is renumbered with the number of the file in front."""
    names = bounded_broadcast(files.select("src_file").distinct().withColumn(
        "_file", F.row_number().over(Window.orderBy("src_file"))))
    return (files.join(names, "src_file")
            .withColumn("ord", F.col("_file") * F.lit(1 << 32) + F.col("ord"))
            .select("ord", "country", "forms", "extra"))


def index_raw_files(spark: SparkSession, articles_path: str, countries_path: str,
                    gazetteer: DataFrame, out_path: str | None = None) -> DataFrame:
    """The postings of raw article CSV files, with raw country TSV files as the country
    table. With ``out_path``, they are also written there as posting files."""
    from newsdex.sources.feeds import read_article_csv, read_country_tsv
    postings = pipeline.entity_postings(read_article_csv(spark, articles_path), gazetteer,
                                        countries_in_order(read_country_tsv(spark, countries_path)))
    if out_path:
        write_posting_lines(postings, out_path)
    return postings


def run_index(spark: SparkSession, articles_path: str, gazetteer_path: str,
              countries_path: str, out_path: str) -> None:
    """Entry point of the batch job: input in, posting files out (the output folder must
    not exist). Articles and countries are Parquet tables, or raw files where their path
    does not end in ``.parquet``: headerless CSV and tab-separated text."""
    from newsdex.sources.feeds import read_article_csv, read_country_tsv
    from newsdex.sources.tables import read_table
    articles = (read_table(spark, articles_path, "news_articles")
                if articles_path.endswith(".parquet") else read_article_csv(spark, articles_path))
    countries = (read_table(spark, countries_path, "country_forms")
                 if countries_path.endswith(".parquet")
                 else countries_in_order(read_country_tsv(spark, countries_path)))
    gazetteer = read_table(spark, gazetteer_path, "gazetteer")
    write_posting_lines(pipeline.entity_postings(articles, gazetteer, countries), out_path)


def preview_country_table(spark: SparkSession, folder: str, countries_path: str) -> DataFrame:
    """Per country, how its postings would change with the raw country TSV files at
    ``countries_path`` in place of the folder's country table. The articles are tagged once."""
    from newsdex.sources.feeds import read_country_tsv
    t = Tables(spark, folder)
    after = build_aliases(countries_in_order(read_country_tsv(spark, countries_path)))
    mentions = pipeline.gazetteer_mentions(t.news_articles, t.gazetteer, carry=False)
    return country_changes(mentions, build_aliases(t.country_forms), after)


def link_surnames_to_people(spark: SparkSession, folder: str) -> DataFrame:
    """Which person each surname standing alone means, by the full names in its article."""
    t = Tables(spark, folder)
    return link_surnames(pipeline.tagged_article_tokens(t.news_articles, t.gazetteer, carry=False))


def title_postings_once(spark: SparkSession, folder: str) -> DataFrame:
    """Title mentions once per article, whatever its number of body segments."""
    t = Tables(spark, folder)
    return title_once(pipeline.gazetteer_mentions(t.news_articles, t.gazetteer))


def article_title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The Java string hash of every article's title."""
    return Tables(spark, folder).news_articles.select(
        "article_id", java_string_hash(F.col("title")).alias("title_key"))


def empty_body_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose body is null or empty, with their titles."""
    return empty_articles(Tables(spark, folder).news_articles)


def longest_entity_chunks(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` longest gazetteer chunks. Each task keeps its own best ``top``
    before the global ranking, so only a few rows per partition meet in the end."""
    t = Tables(spark, folder)
    tokens = pipeline.tagged_article_tokens(t.news_articles, t.gazetteer, carry=False)
    chunks = chunk_tokens(tokens)
    sizes = chunks.groupBy("article_id", "part", "seg_no", "chunk_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_tokens"), F.min("chunk_label").alias("label"),
        F.min_by("word", "tok_no").alias("first_word"))
    order = [F.desc("n_tokens"), F.asc("article_id"), F.asc("part"), F.asc("seg_no"),
             F.asc("chunk_no")]
    best = sizes.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "article_id", "part", "seg_no", "chunk_no", "n_tokens", "label",
                       "first_word")


def search_entity_articles(spark: SparkSession, folder: str,
                           term: str = "Corralland") -> DataFrame:
    """Articles with postings of ``term`` (exact), with title key, stamp and count."""
    postings = entity_postings(spark, folder)
    return (postings.where(F.col("term") == term)
            .groupBy("article_id")
            .agg(F.first("title_key").alias("title_key"), F.first("stamp").alias("stamp"),
                 F.count(F.lit(1)).alias("n_postings")))


def write_posting_lines_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the posting lines as text part files and read them back."""
    path = out or scratch_path(spark, "posting-lines")
    write_posting_lines(entity_postings(spark, folder), path)
    return read_posting_folder(spark, path).select("value")


def write_postings_csv_job(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the postings as CSV with a header and read the folder back."""
    path = out or scratch_path(spark, "postings-csv")
    write_postings_csv(entity_postings(spark, folder), path)
    return read_postings_csv(spark, path)
