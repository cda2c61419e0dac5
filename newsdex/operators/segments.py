"""Articles to segments and tokens.

An article is hash-partitioned by ``article_id`` once, before any text is expanded.
Every later step keys its windows and aggregates by ``article_id`` first, so the
token table is never shuffled: Spark only sorts within the partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdex.session import by_article
from newsdex.functions.text import (
    LETTERS_PATTERN, SPACED_TOKEN_PATTERN, WHITESPACE_CHARS, body_segments, is_capitalised, java_string_hash,
)

SEGMENT_KEYS = ["article_id", "part", "seg_no"]


# Window order of tokens. Token tables built here have one row per position; tables from
# an external tagger may repeat a position with different labels, and the longer order
# makes their processing deterministic.
TOKEN_ORDER = ("tok_no",)
TAGGER_ORDER = ("tok_no", "word", "begin_pos", "end_pos", "label")


def segment_window(order: tuple[str, ...] = TOKEN_ORDER) -> Window:
    """Tokens of one segment in order."""
    return Window.partitionBy(*SEGMENT_KEYS).orderBy(*order)


def running(window: Window) -> Window:
    """The window frame from the segment start to the current token."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def clean_body(articles: DataFrame) -> DataFrame:
    """Delete every ``/`` from the body (``und/oder`` becomes ``undoder``)."""
    return articles.withColumn("body", F.translate("body", "/", ""))


def prepare_articles(articles: DataFrame, partition: bool = True) -> DataFrame:
    """Keep the columns the index needs and add the per-article constants.

    ``title_key`` (Java hash of the title) and ``n_body_segs`` (how many body segments
    the segment rule gives) are computed once per article, not once per posting.
    With ``partition`` the rows are hash-partitioned by ``article_id``, the only
    exchange of the index plan.
    """
    prepared = articles.select(
        "article_id", "title", "stamp", "body",
        java_string_hash(F.col("title")).alias("title_key"),
    )
    if partition:
        prepared = by_article(prepared)
    return prepared


def segment(articles: DataFrame, with_title: bool = True,
            carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per segment: ``(article_id, part, seg_no, text)`` plus ``carry`` columns.

    Body segments follow the Java split rule (see ``body_segments``); the title, null as
    ``''``, is one unsplit segment with ``part='title'`` and ``seg_no=0``. Titles are
    emitted in the same pass, so no union re-reads the articles.
    """
    # A precomputed ``_segs`` column (see ``pipeline.article_tokens``) is used as is, so
    # the split runs once per article.
    segs = F.col("_segs") if "_segs" in articles.columns else body_segments(F.col("body"))
    body = F.transform(segs,
                       lambda s, i: F.struct(F.lit("body").alias("part"),
                                             i.cast("int").alias("seg_no"),
                                             s.alias("text")))
    if with_title:
        title = F.array(F.struct(F.lit("title").alias("part"), F.lit(0).alias("seg_no"),
                                 F.coalesce(F.col("title"), F.lit("")).alias("text")))
        pieces = F.concat(title, body)
    else:
        pieces = body
    keep = ["article_id", *carry]
    return articles.select(*keep, F.inline(pieces))


def tokenize(segments: DataFrame, carry: tuple[str, ...] = (),
             keep_empty: bool = False, lookahead: int = 0) -> DataFrame:
    """The token table: one row per token of each segment, whitespace runs dropped.

    ``begin_pos``/``end_pos`` are code-point offsets (end exclusive). One regex pass
    pairs each token with the whitespace in front of it; the offsets are a running
    sum of those pieces, so no whitespace rows are ever materialised. ``keep_empty``
    keeps one all-null token row for a segment without tokens. ``lookahead`` > 0 adds
    ``_next``, the words of the token and the ``lookahead - 1`` tokens after it, computed
    in the same window pass as the offsets (the gazetteer tagger reads it).
    """
    # Always an outer explode: before a plain one, Spark looks for empty arrays, which would
    # scan every text a second time.
    spaced = segments.select(
        *SEGMENT_KEYS, *carry,
        F.posexplode_outer(F.regexp_extract_all("text", F.lit(SPACED_TOKEN_PATTERN), 0))
        .alias("tok_no", "piece"))
    if not keep_empty:
        spaced = spaced.where(F.col("piece").isNotNull())
    word = F.ltrim(F.col("piece"), F.lit(WHITESPACE_CHARS))
    seg = segment_window()
    windowed = [F.sum(F.length("piece")).over(running(seg)).cast("int").alias("end_pos")]
    extra = []
    if lookahead > 0:
        windowed.append(F.collect_list("word").over(seg.rowsBetween(0, lookahead - 1))
                        .alias("_next"))
        extra = ["_next"]
    with_words = (spaced.withColumn("tok_no", F.col("tok_no").cast("int"))
                  .withColumn("word", word))
    return (with_words.select(*with_words.columns, *windowed)
            .withColumn("begin_pos", (F.col("end_pos") - F.length("word")).cast("int"))
            .select(*SEGMENT_KEYS, "tok_no", "word", "begin_pos", "end_pos", *carry, *extra))


def likely_tokens(segments: DataFrame, vocabulary: DataFrame, lookahead: int,
                  carry: tuple[str, ...] = ()) -> DataFrame:
    """The tokens that a mention can have: those in ``vocabulary`` (the distinct ``known`` words of
    all phrases), and capitalised ones right after such a token or another capitalised one. Most
    tokens of a text are neither, so they go before anything is sorted.

    ``_next`` are the words of the token and the ``lookahead - 1`` tokens after it. Instead of
    offsets, ``near`` is the ``tok_no`` of the token that ends one character before this one, if
    any: the token before, or the one before a single character such as a comma.
    """
    # Neighbours are read from the segment's pieces, so no window is needed to find them.
    pieces = segments.select(*SEGMENT_KEYS, *carry, F.regexp_extract_all(
        "text", F.lit(SPACED_TOKEN_PATTERN), 0).alias("_p"))
    tokens = (pieces.select("*", F.posexplode_outer("_p").alias("tok_no", "_piece"))
              .where(F.col("_piece").isNotNull()))

    def word_at(step: int) -> Column:
        return F.ltrim(F.get("_p", F.col("tok_no") + step), F.lit(WHITESPACE_CHARS))

    known = (tokens.withColumn("word", F.ltrim("_piece", F.lit(WHITESPACE_CHARS)))
             .join(vocabulary, F.col("word") == F.col("known"), "left")
             .where(F.col("known").isNotNull() | is_capitalised(F.col("word"))))
    before = vocabulary.select(F.col("known").alias("_known_before"))
    likely = (known.withColumn("_before", F.when(F.col("known").isNull(), word_at(-1)))
              .join(before, F.col("_before") == F.col("_known_before"), "left")
              .where(F.col("known").isNotNull() | F.col("_known_before").isNotNull()
                     | is_capitalised(F.col("_before"))))
    space = F.length("_piece") - F.length("word")
    near = (F.when(space == 1, F.col("tok_no") - 1)
            .when((space == 0) & (F.length(F.get("_p", F.col("tok_no") - 1)) == 1), F.col("tok_no") - 2))
    ahead = F.slice(F.array("word", *[word_at(k) for k in range(1, lookahead)]), F.lit(1),
                    F.least(F.lit(lookahead), F.size("_p") - F.col("tok_no")))
    return likely.select(*SEGMENT_KEYS, "tok_no", "word", near.alias("near"), *carry, ahead.alias("_next"))


def segment_words(segments: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The words of each segment, without positions. No window, so nothing has to be shuffled
    or sorted: for jobs that only count words."""
    piece = F.explode_outer(F.regexp_extract_all("text", F.lit(SPACED_TOKEN_PATTERN), 0))
    return (segments.select(*SEGMENT_KEYS, *carry, piece.alias("_p")).where(F.col("_p").isNotNull())
            .select(*SEGMENT_KEYS, *carry, F.ltrim("_p", F.lit(WHITESPACE_CHARS)).alias("word")))


def word_counts(articles: DataFrame) -> DataFrame:
    """``(article_id, word, n_tokens, n_articles, n_title)`` rows to add up for each lower-cased
    word: one for each occurrence, and one with ``n_articles`` for each distinct word of a row."""
    def words(text: Column) -> Column:
        return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(LETTERS_PATTERN), 0), F.lower)

    rows = articles.select("article_id", words(F.col("title")).alias("_title"),
                           words(F.replace("body", F.lit("/"), F.lit(""))).alias("_body"))
    every = F.concat("_title", "_body")
    listed = rows.select("article_id", F.size("_title").alias("_t"), (F.size("_title") + F.size("_body")).alias("_n"),
                         F.posexplode_outer(F.concat(every, F.array_distinct(every))).alias("_pos", "word"))
    return listed.where(F.col("word").isNotNull()).select(
        "article_id", "word", *[c.cast("long").alias(name) for name, c in (
            ("n_tokens", F.col("_pos") < F.col("_n")), ("n_articles", F.col("_pos") >= F.col("_n")),
            ("n_title", F.col("_pos") < F.col("_t")))])


def tokenize_articles(articles: DataFrame, partition: bool = True) -> DataFrame:
    """Articles to the token table of titles and body segments."""
    prepared = prepare_articles(articles, partition=partition)
    return tokenize(segment(prepared))


def empty_articles(articles: DataFrame) -> DataFrame:
    """Articles whose body is null or the empty string, with their titles."""
    return articles.where(F.coalesce(F.col("body"), F.lit("")) == "").select("article_id", "title")


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix``, compared exactly."""
    return df.where(F.col(column).startswith(F.lit(prefix)))


def body_segment_count(body: Column) -> Column:
    """Number of body segments under the segment rule."""
    return F.size(body_segments(body))
