"""The index pipeline composed from its operators.

Two entry shapes share everything after labelling:

* raw articles + gazetteer: segment, tokenise, tag from the dictionary;
* an external tagger's token table (``tagged_tokens``): deduplicate, normalise labels.

Then: keep (carry), chunk, emit mentions, match countries, assemble postings. The only
exchange is the hash partitioning of the article rows (or of the tagger's tokens) by
``article_id``; every later window, aggregate and explode runs inside those partitions,
and dictionaries are hash-joined from broadcasts of measured size.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.functions.text import body_segments, java_string_hash
from newsdex.operators.aliases import build_aliases
from newsdex.operators.chunks import chunk_tokens, distinct_tokens, normalise_labels
from newsdex.operators.gazetteer import GazetteerIndex, tag_tokens, vocabulary, with_gaps
from newsdex.operators.mentions import emit_mentions
from newsdex.operators.postings import ARTICLE_CONSTANTS, article_constants, build_postings
from newsdex.operators.segments import TAGGER_ORDER, TOKEN_ORDER, likely_tokens, segment, tokenize
from newsdex.session import bounded_broadcast, by_article

Tagger = Callable[[DataFrame], DataFrame]


def article_tokens(articles: DataFrame, carry: bool = True, lookahead: int = 0) -> DataFrame:
    """Token table of titles and bodies, hash-partitioned by ``article_id``.

    With ``carry`` each token row also holds its article's ``title_key``, ``stamp`` and
    ``n_body_segs``, which the postings need.
    """
    segments, cols = _article_segments(articles, carry)
    return tokenize(segments, carry=cols, lookahead=lookahead)


def _article_segments(articles: DataFrame, carry: bool) -> tuple[DataFrame, tuple[str, ...]]:
    """Segments hash-partitioned by ``article_id``, and the article columns they carry."""
    prepared = (articles.select("article_id", "title", "stamp", "body")
                .where(F.col("article_id").isNotNull()))
    prepared = by_article(prepared)
    if not carry:
        return segment(prepared), ()
    prepared = (prepared
                .select("article_id", "title", "stamp",
                        java_string_hash(F.col("title")).alias("title_key"),
                        body_segments(F.col("body")).alias("_segs"))
                .withColumn("n_body_segs", F.size("_segs")))
    return segment(prepared, carry=ARTICLE_CONSTANTS), ARTICLE_CONSTANTS


def gazetteer_tagger(gazetteer: DataFrame) -> Tagger:
    """The default tagger: longest-match dictionary labels."""
    return lambda tokens: tag_tokens(tokens, gazetteer)


def _lookahead(index: GazetteerIndex) -> int:
    return index.lookahead if index.broadcastable else 0


def tagged_article_tokens(articles: DataFrame, gazetteer: "DataFrame | GazetteerIndex",
                          carry: bool = True) -> DataFrame:
    """Article tokens labelled from the gazetteer. The tagger's look-ahead window is
    computed in the tokenizer's window pass."""
    index = gazetteer if isinstance(gazetteer, GazetteerIndex) else GazetteerIndex(gazetteer)
    tokens = article_tokens(articles, carry=carry, lookahead=_lookahead(index))
    return tag_tokens(tokens, index).drop("_next")


def likely_tagged_tokens(articles: DataFrame, gazetteer: "DataFrame | GazetteerIndex",
                         carry: bool = True) -> DataFrame:
    """Labelled tokens for mentions: those that are neither part of any phrase nor capitalised
    after such a token are left out, as they never belong to one. A gazetteer too large to
    broadcast needs all."""
    index = gazetteer if isinstance(gazetteer, GazetteerIndex) else GazetteerIndex(gazetteer)
    if not index.broadcastable:
        return tagged_article_tokens(articles, index, carry=carry)
    segments, cols = _article_segments(articles, carry)
    tokens = likely_tokens(segments, F.broadcast(vocabulary(index)), index.lookahead, carry=cols)
    return with_gaps(tag_tokens(tokens, index).drop("_next"))


def extract_mentions(tokens: DataFrame, max_tokens: int | None = None, max_gap: int = 1,
                     carry: tuple[str, ...] = (),
                     order: tuple[str, ...] = TOKEN_ORDER) -> DataFrame:
    """Keep, chunk and emit mentions of a labelled token table."""
    return emit_mentions(chunk_tokens(tokens, max_gap=max_gap, order=order),
                         max_tokens=max_tokens, carry=carry, order=order)


def gazetteer_mentions(articles: DataFrame, gazetteer: DataFrame,
                       max_tokens: int | None = None, carry: bool = True) -> DataFrame:
    """Mentions of every article with gazetteer labels (titles and bodies)."""
    cols = ARTICLE_CONSTANTS if carry else ()
    return extract_mentions(likely_tagged_tokens(articles, gazetteer, carry=carry),
                            max_tokens=max_tokens, carry=cols)


def entity_postings(articles: DataFrame, gazetteer: DataFrame | None,
                    country_forms: DataFrame | None, tagger: Tagger | None = None,
                    title_mode: str = "per_segment", gazetteer_index: GazetteerIndex | None = None,
                    aliases: DataFrame | None = None) -> DataFrame:
    """The whole job: articles, dictionary and country table to the bag of postings.

    ``tagger`` maps the token table to the same table plus ``label``; the default is
    the gazetteer. The alias map is built before any matching. Already prepared
    dictionaries (``gazetteer_index``, ``aliases``) replace the raw tables.
    """
    if aliases is None:
        aliases = build_aliases(country_forms)
    if tagger is not None:
        labelled = normalise_labels(tagger(article_tokens(articles)))
    else:
        labelled = likely_tagged_tokens(articles, gazetteer_index or gazetteer)
    mentions = extract_mentions(labelled, carry=ARTICLE_CONSTANTS)
    return build_postings(mentions, aliases, title_mode=title_mode)


def tagger_tokens(tagged_tokens: DataFrame, articles: DataFrame | None = None) -> DataFrame:
    """Tagger output, deduplicated, with each article's constants when ``articles`` is
    given (inner join: only articles present in both)."""
    tokens = distinct_tokens(tagged_tokens)
    if articles is None:
        return tokens
    ids = tokens.select("article_id").distinct()
    sample = articles.join(bounded_broadcast(ids), "article_id", "left_semi")
    consts = bounded_broadcast(article_constants(sample))
    return tokens.join(consts, "article_id")


def tagger_mentions(tagged_tokens: DataFrame, max_tokens: int | None = None,
                    max_gap: int = 1) -> DataFrame:
    """Mentions of an external tagger's token table."""
    return extract_mentions(tagger_tokens(tagged_tokens), max_tokens=max_tokens, max_gap=max_gap,
                            order=TAGGER_ORDER)


def tagger_postings(tagged_tokens: DataFrame, articles: DataFrame,
                    country_forms: DataFrame) -> DataFrame:
    """Postings of the articles an external tagger labelled, with its labels."""
    aliases = build_aliases(country_forms)
    tokens = tagger_tokens(tagged_tokens, articles)
    mentions = extract_mentions(tokens, carry=ARTICLE_CONSTANTS, order=TAGGER_ORDER)
    return build_postings(mentions, aliases)
