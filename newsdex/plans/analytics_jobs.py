"""Reports over the entity postings: mentions per day, co-occurrence, graphs, sketches.

Each computes the postings of the folder's articles or, with ``stored``, reads them from a
table that ``build_entity_postings`` or ``store_postings`` wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsdex.functions.stamps import stamp_day, stamp_time
from newsdex.operators import pipeline
from newsdex.operators.aliases import build_aliases, match_countries
from newsdex.operators.graph import connected_components, contracted, pagerank
from newsdex.operators.lexicon import score_segments
from newsdex.operators.ranking import top_k_per_group
from newsdex.operators.segments import segment, tokenize
from newsdex.session import article_partitions, bounded_broadcast, by_article, write_once
from newsdex.sources.tables import Tables


def postings(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """The postings of every article of the folder's tables, or those in ``stored``."""
    if stored is not None:
        return stored
    t = Tables(spark, folder)
    return pipeline.entity_postings(t.news_articles, t.gazetteer, t.country_forms)


def _entities(p: DataFrame) -> DataFrame:
    """Body postings with an entity label."""
    return p.where((F.col("origin") == "body") & (F.col("label") != "O"))


def country_daily_mentions(spark: SparkSession, folder: str,
                           stored: DataFrame | None = None) -> DataFrame:
    """Country postings and distinct articles per country and valid publication day."""
    p = postings(spark, folder, stored).where(F.col("origin") == "country")
    dated = p.withColumn("day", stamp_day(F.col("stamp"))).where(F.col("day").isNotNull())
    return (dated.groupBy(F.col("term").alias("country"), "day")
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count_distinct("article_id").alias("n_articles")))


def top_entities_per_day(spark: SparkSession, folder: str, top: int = 10,
                         stored: DataFrame | None = None) -> DataFrame:
    """The ``top`` entity terms in the most articles on each valid day (ties by term)."""
    p = _entities(postings(spark, folder, stored))
    dated = p.withColumn("day", stamp_day(F.col("stamp"))).where(F.col("day").isNotNull())
    counts = (dated.select("day", "term", "article_id").distinct()
              .groupBy("day", "term").agg(F.count(F.lit(1)).alias("n_articles")))
    ranked = top_k_per_group(counts, "day", [F.desc("n_articles"), F.asc("term")], top)
    return ranked.select("day", "rank", "term", "n_articles")


def _article_terms(p: DataFrame, with_entities: bool = True) -> DataFrame:
    kinds = F.col("origin") == "country"
    if with_entities:
        kinds = kinds | ((F.col("origin") == "body") & (F.col("label") != "O"))
    return p.where(kinds).select("article_id", "term").distinct()


def numbered_pairs(article_terms: DataFrame, min_articles: int = 1) -> tuple[DataFrame, DataFrame]:
    """Pairs of terms that share articles, with numbers in place of the terms.

    Returns the terms ``(term, id)`` and the pairs ``(a, b, n_articles)`` with a < b, both
    written to the checkpoint folder. There are far more pairs than terms, and two numbers are
    much smaller and faster to compare than two names. Terms found in fewer than ``min_articles``
    articles cannot be part of a pair that reaches the threshold, so they get no number.
    """
    spark = article_terms.sparkSession
    rows = write_once(article_terms, "article-terms")
    counts = rows.groupBy("term").agg(F.count(F.lit(1)).alias("_df"))
    terms = write_once(counts.where(F.col("_df") >= min_articles)
                   .select("term", F.monotonically_increasing_id().alias("id")), "terms")
    sets = (rows.join(bounded_broadcast(terms), "term").groupBy("article_id")
            .agg(F.sort_array(F.collect_list("id")).alias("ids")))
    # One article has many pairs, so the parts must not be merged by the size of these lists.
    sets = sets.repartition(4 * article_partitions(rows), "article_id")
    firsts = sets.select("ids", F.posexplode("ids").alias("pos", "a"))
    later = F.slice("ids", F.col("pos") + 2, F.size("ids"))
    pairs = (firsts.select("a", F.explode(later).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n_articles"))
             .where(F.col("n_articles") >= min_articles))
    return terms, write_once(pairs, "term-pairs")


def cooccurrence(article_terms: DataFrame, min_articles: int = 1,
                 a: str = "term_a", b: str = "term_b") -> DataFrame:
    """Unordered pairs of different terms sharing at least ``min_articles`` articles, with their
    article counts; the smaller term comes first."""
    terms, pairs = numbered_pairs(article_terms, min_articles)
    names = bounded_broadcast(terms)
    first = names.select(F.col("id").alias("a"), F.col("term").alias("_x"))
    second = names.select(F.col("id").alias("b"), F.col("term").alias("_y"))
    return (pairs.join(first, "a").join(second, "b")
            .select(F.least("_x", "_y").alias(a), F.greatest("_x", "_y").alias(b), "n_articles"))


def entity_cooccurrence_pairs(spark: SparkSession, folder: str,
                              stored: DataFrame | None = None) -> DataFrame:
    """Pairs of entity and country terms found together in at least two articles."""
    return cooccurrence(_article_terms(postings(spark, folder, stored)), min_articles=2)


def country_cooccurrence(spark: SparkSession, folder: str,
                         stored: DataFrame | None = None) -> DataFrame:
    """Pairs of countries mentioned in the same articles, with their article counts."""
    terms = _article_terms(postings(spark, folder, stored), with_entities=False)
    return cooccurrence(terms, 1, "country_a", "country_b")


def person_mention_index(spark: SparkSession, folder: str,
                         stored: DataFrame | None = None) -> DataFrame:
    """Person terms: postings, articles and first and last valid stamp."""
    p = postings(spark, folder, stored).where((F.col("origin") == "body") & (F.col("label") == "PERSON"))
    valid = F.when(stamp_time(F.col("stamp")).isNotNull(), F.col("stamp"))
    return (p.groupBy("term")
            .agg(F.count(F.lit(1)).alias("n_postings"),
                 F.count_distinct("article_id").alias("n_articles"),
                 F.min(valid).alias("first_stamp"), F.max(valid).alias("last_stamp")))


def entity_first_seen(spark: SparkSession, folder: str,
                      stored: DataFrame | None = None) -> DataFrame:
    """First stamp of each entity term, the smallest article then, and how many
    articles share that minute. One aggregate, no join back."""
    p = _entities(postings(spark, folder, stored)).where(stamp_time(F.col("stamp")).isNotNull())
    per_minute = (p.groupBy("term", "stamp")
                  .agg(F.min("article_id").alias("_first"),
                       F.count_distinct("article_id").alias("_n")))
    best = F.min(F.struct("stamp", "_first", "_n"))
    return (per_minute.groupBy("term").agg(best.alias("_b"))
            .select("term", F.col("_b.stamp").alias("first_stamp"),
                    F.col("_b._first").alias("first_article"),
                    F.col("_b._n").alias("n_articles_that_minute")))


def postings_per_article_stats(spark: SparkSession, folder: str,
                               stored: DataFrame | None = None) -> DataFrame:
    """Distribution of postings per article, from a histogram of the per-article counts.

    The histogram has one row per distinct count value (bounded by the longest article,
    not by the number of articles), so the running sums that locate the median are cheap.
    The median is the value at 1-based position ceil(n/2) of the ascending counts.
    """
    counts = postings(spark, folder, stored).groupBy("article_id").agg(F.count(F.lit(1)).alias("c"))
    hist = counts.groupBy("c").agg(F.count(F.lit(1)).alias("k"))
    ordered = Window.orderBy("c").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cum = (hist.withColumn("_cum", F.sum("k").over(ordered))
           .withColumn("_n", F.sum("k").over(whole)))
    return (cum.agg(F.sum("k").alias("n_articles"),
                    F.sum(F.col("c") * F.col("k")).cast("long").alias("n_postings"),
                    F.min("c").alias("min_postings"),
                    F.min(F.when(F.col("_cum") >= F.ceil(F.col("_n") / 2), F.col("c")))
                    .alias("median_postings"),
                    F.max("c").alias("max_postings"))
            .select(F.col("n_articles").cast("long"), "n_postings", "min_postings",
                    "median_postings",
                    (F.col("n_postings") / F.col("n_articles")).alias("mean_postings"),
                    "max_postings",
                    (F.col("max_postings") / F.col("n_postings")).alias("top_share")))


def term_label_votes(spark: SparkSession, folder: str,
                     stored: DataFrame | None = None) -> DataFrame:
    """Per entity term the rows per label and the majority label (ties to the smallest)."""
    p = _entities(postings(spark, folder, stored))
    per_label = p.groupBy("term", "label").agg(F.count(F.lit(1)).alias("_n"))

    def n_of(label: str):
        return F.sum(F.when(F.col("label") == label, F.col("_n")).otherwise(0)).cast("long")

    known = ["PERSON", "LOCATION", "ORGANIZATION", "MISC"]
    other = F.sum(F.when(~F.col("label").isin(*known), F.col("_n")).otherwise(0)).cast("long")
    majority = F.min(F.struct((-F.col("_n")).alias("neg"), F.col("label").alias("label")))
    return (per_label.groupBy("term")
            .agg(n_of("PERSON").alias("n_person"), n_of("LOCATION").alias("n_location"),
                 n_of("ORGANIZATION").alias("n_organization"), n_of("MISC").alias("n_misc"),
                 other.alias("n_other"), majority["label"].alias("majority")))


def article_entity_profile(spark: SparkSession, folder: str,
                           stored: DataFrame | None = None) -> DataFrame:
    """Per article its distinct people, places, organisations and countries, sorted."""
    p = postings(spark, folder, stored)
    body = F.col("origin") == "body"

    def terms_of(cond):
        return F.array_sort(F.array_distinct(F.collect_list(F.when(cond, F.col("term")))))

    return (p.groupBy("article_id")
            .agg(F.first("title_key").alias("title_key"), F.first("stamp").alias("stamp"),
                 terms_of(body & (F.col("label") == "PERSON")).alias("persons"),
                 terms_of(body & (F.col("label") == "LOCATION")).alias("places"),
                 terms_of(body & (F.col("label") == "ORGANIZATION")).alias("orgs"),
                 terms_of(F.col("origin") == "country").alias("countries")))


def entity_weekly_trend(spark: SparkSession, folder: str,
                        stored: DataFrame | None = None) -> DataFrame:
    """Weekly article counts per entity term and the change from the week before.

    The previous week's count comes from a range window over the week number (exactly
    one week back, none if that week had no posting), not from a self-join, so the
    postings are computed once.
    """
    p = _entities(postings(spark, folder, stored))
    weekly = (p.withColumn("week", F.date_trunc("week", stamp_time(F.col("stamp"))).cast("date"))
              .where(F.col("week").isNotNull())
              .groupBy("term", "week").agg(F.count_distinct("article_id").alias("n_articles")))
    week_no = F.floor(F.datediff("week", F.lit("1970-01-05")) / 7)
    back = Window.partitionBy("term").orderBy("_wk").rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("n_articles").over(back), F.lit(0)).cast("long")
    return (weekly.withColumn("_wk", week_no.cast("long"))
            .withColumn("prev_articles", prev)
            .select("term", "week", "n_articles", "prev_articles",
                    (F.col("n_articles") - F.col("prev_articles")).cast("long").alias("change")))


def countries_never_mentioned(spark: SparkSession, folder: str,
                              stored: DataFrame | None = None) -> DataFrame:
    """Countries of the alias map without any country posting, with their alias counts."""
    t = Tables(spark, folder)
    aliases = build_aliases(t.country_forms)
    counts = aliases.groupBy("country").agg(F.count(F.lit(1)).alias("n_aliases"))
    hit = (postings(spark, folder, stored).where(F.col("origin") == "country")
           .select(F.col("term").alias("country")).distinct())
    return counts.join(hit, "country", "left_anti")


def segment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment score of every title and body segment (blank ones included)."""
    t = Tables(spark, folder)
    articles = by_article(t.news_articles.select("article_id", "title", "body"))
    tokens = tokenize(segment(articles), keep_empty=True)
    return score_segments(tokens, t.word_lexicon)


def score_segment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon sentiment of every title and body segment, 0 to 4 around a neutral 2."""
    return segment_scores(spark, folder).select("article_id", "part", "seg_no", "raw", "score")


def score_article_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment of each article from its first body segment that has tokens."""
    scores = segment_scores(spark, folder)
    first = F.min(F.when((F.col("part") == "body") & (F.col("n_tokens") > 0),
                         F.struct("seg_no", "score")))
    return (scores.groupBy("article_id").agg(first.alias("_f"))
            .select("article_id", F.col("_f.seg_no").alias("first_seg"),
                    F.col("_f.score").alias("score")))


def country_sentiment(spark: SparkSession, folder: str,
                      stored: DataFrame | None = None) -> DataFrame:
    """Mean body-segment sentiment of the segments that mention each country."""
    segs = (postings(spark, folder, stored).where(F.col("origin") == "country")
            .select(F.col("term").alias("country"), "article_id", "seg_no").distinct())
    scores = (segment_scores(spark, folder).where(F.col("part") == "body")
              .select("article_id", "seg_no", "score"))
    return (segs.join(scores, ["article_id", "seg_no"])
            .groupBy("country").agg(F.count(F.lit(1)).alias("n_segments"),
                                    F.avg("score").alias("mean_score")))


def approx_distinct_terms_per_day(spark: SparkSession, folder: str, rsd: float = 0.01,
                                  stored: DataFrame | None = None) -> DataFrame:
    """Distinct posting terms per valid day, estimated with HyperLogLog++."""
    p = postings(spark, folder, stored).withColumn("day", stamp_day(F.col("stamp")))
    return (p.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("term", rsd).cast("double").alias("n_terms_est")))


def approx_postings_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000,
                              stored: DataFrame | None = None) -> DataFrame:
    """Approximate quantiles 0.5, 0.9 and 0.99 of the postings per article."""
    counts = postings(spark, folder, stored).groupBy("article_id").agg(F.count(F.lit(1)).alias("c"))
    qs = [0.5, 0.9, 0.99]
    est = counts.agg(F.percentile_approx("c", qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"),
                                            F.col("v").alias("value"))))


def approx_country_reach(spark: SparkSession, folder: str, rsd: float = 0.01,
                         stored: DataFrame | None = None) -> DataFrame:
    """Distinct articles per country and month, estimated with HyperLogLog++."""
    p = postings(spark, folder, stored).where(F.col("origin") == "country")
    month = F.trunc(stamp_day(F.col("stamp")), "month")
    return (p.withColumn("month", month).where(F.col("month").isNotNull())
            .groupBy(F.col("term").alias("country"), "month")
            .agg(F.approx_count_distinct("article_id", rsd).cast("double")
                 .alias("n_articles_est")))


def entity_graph_components(spark: SparkSession, folder: str,
                            stored: DataFrame | None = None) -> DataFrame:
    """Connected components of the co-occurrence graph, named by their smallest term."""
    terms, pairs = numbered_pairs(_article_terms(postings(spark, folder, stored)), 2)
    comp = connected_components(contracted(pairs, "a", "b"), "a", "b")
    named = terms.join(comp, F.col("id") == F.col("node")).select("term", F.col("component").alias("_c"))
    sizes = named.groupBy("_c").agg(F.min("term").alias("component"),
                                    F.count(F.lit(1)).alias("component_size"))
    return named.join(sizes, "_c").select("term", "component", "component_size")


def entity_rank(spark: SparkSession, folder: str, stored: DataFrame | None = None) -> DataFrame:
    """Weighted PageRank of the terms of the co-occurrence graph."""
    terms, pairs = numbered_pairs(_article_terms(postings(spark, folder, stored)), 2)
    ranks = pagerank(pairs, "a", "b", "n_articles")
    return terms.join(ranks, F.col("id") == F.col("node")).select("term", "rank")


def postings_by_origin_daily(spark: SparkSession, folder: str,
                             stored: DataFrame | None = None) -> DataFrame:
    """Per valid publication day and origin (title, body, country): postings, distinct
    terms and articles, and each origin's share of the day's postings. Shows how much
    of the index is title mentions repeated once per body segment."""
    p = postings(spark, folder, stored).withColumn("day", stamp_day(F.col("stamp")))
    per = (p.where(F.col("day").isNotNull()).groupBy("day", "origin")
           .agg(F.count(F.lit(1)).alias("n_postings"), F.count_distinct("term").alias("n_terms"),
                F.count_distinct("article_id").alias("n_articles")))
    day_total = F.sum("n_postings").over(Window.partitionBy("day"))
    return per.withColumn("share", F.col("n_postings") / day_total)


def country_suffix_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the country rule: per rule (``exact`` alias or the inflection suffix that
    was stripped) and country, the hits, distinct terms and articles, over the body
    mentions of every article with gazetteer labels."""
    t = Tables(spark, folder)
    mentions = pipeline.gazetteer_mentions(t.news_articles, t.gazetteer, carry=False)
    hits = match_countries(mentions.where(F.col("part") == "body"), "term",
                           build_aliases(t.country_forms), with_rule=True)
    return (hits.groupBy("rule", "country")
            .agg(F.count(F.lit(1)).alias("n_hits"), F.count_distinct("term").alias("n_terms"),
                 F.count_distinct("article_id").alias("n_articles")))


def gazetteer_phrase_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per gazetteer source list and label: its usable phrases, how many of them occur
    in at least one article (as written, whatever longer phrase wins the tokens), their
    occurrences and the articles they occur in. Finds dead dictionary entries."""
    from newsdex.functions.text import phrase_words
    from newsdex.operators.gazetteer import GazetteerIndex, phrase_occurrences
    t = Tables(spark, folder)
    index = GazetteerIndex(t.gazetteer)
    tokens = pipeline.article_tokens(t.news_articles, carry=False)
    found = (phrase_occurrences(tokens, index).groupBy("n", "key", "article_id")
             .agg(F.count(F.lit(1)).alias("_occ")))
    words = phrase_words(F.col("phrase"))
    phrases = (t.gazetteer
               .where(F.col("phrase").isNotNull() & (F.col("phrase") != "")
                      & F.col("label").isNotNull() & (F.col("label") != ""))
               .select("list_name", "label", "phrase", words.alias("_w"))
               .where(F.size("_w") >= 1)
               .select("list_name", "label", "phrase", F.size("_w").cast("int").alias("n"),
                       F.array_join("_w", " ").alias("key"))
               .distinct())
    # A list may match in every article, so its articles are counted and never gathered.
    matched = (found.join(bounded_broadcast(phrases), ["n", "key"]).groupBy("list_name", "label")
               .agg(F.count_distinct("phrase").alias("n_matched"),
                    F.sum("_occ").alias("n_occurrences"),
                    F.count_distinct("article_id").alias("n_articles")))
    sizes = phrases.groupBy("list_name", "label").agg(F.count(F.lit(1)).alias("n_phrases"))
    same = (sizes["list_name"].eqNullSafe(matched["list_name"])
            & (sizes["label"] == matched["label"]))
    return sizes.join(matched, same, "left").select(
        sizes["list_name"], sizes["label"], "n_phrases",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
          for c in ("n_matched", "n_occurrences", "n_articles")])
