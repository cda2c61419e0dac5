"""Dictionary tagging: label every token from a gazetteer of phrases.

A token gets the label of the longest gazetteer phrase occurrence covering it; ties go
to the earliest start, then to the smallest label. Matching is exact over whole tokens.

Plan: a bounded window gives every token the next L words (L = longest phrase of
at most ``HEAD`` tokens). For each phrase length present in the gazetteer, the n-gram starting at the
token is looked up with a hash join against the entries of that length (broadcast when
the gazetteer's measured size allows). A second bounded window lets each token see the
occurrences starting in the L-1 tokens before it. Both windows are partitioned by the
segment, so the token table is only sorted, never shuffled.

Phrases of more than ``HEAD`` tokens would make both windows long for every token. They are cut
into pieces of ``HEAD`` tokens; only where all pieces of a phrase stand in a row is it spread over
the tokens that it covers. So a phrase of hundreds of tokens costs about as much as a short one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsdex.functions.text import phrase_words
from newsdex.operators.segments import segment_window
from newsdex.session import fits_broadcast, size_columns


HEAD = 8
TOKEN_KEY = ["article_id", "part", "seg_no", "tok_no"]


def prepare_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Usable entries as ``(n, key, label)``: ``key`` is the phrase's tokens joined by
    one space (tokens never contain a space), ``n`` their number.

    Entries with a null or empty phrase or label, or a phrase without tokens, are
    ignored; repeats count once; two labels for the same tokens keep the smaller one,
    as the tie rule would.
    """
    words = phrase_words(F.col("phrase"))
    return (gazetteer
            .where(F.col("phrase").isNotNull() & (F.col("phrase") != "")
                   & F.col("label").isNotNull() & (F.col("label") != ""))
            .select(words.alias("words"), "label")
            .where(F.size("words") >= 1)
            .select(F.size("words").cast("int").alias("n"),
                    F.array_join("words", " ").alias("key"), "label")
            .groupBy("n", "key").agg(F.min("label").alias("label")))


class GazetteerIndex:
    """A gazetteer prepared once: its entries, phrase lengths and broadcast decision.

    Streaming jobs build it at start and reuse it for every micro-batch.
    """

    def __init__(self, gazetteer: DataFrame, persist: bool = False,
                 max_broadcast_rows: int | None = None):
        entries = prepare_gazetteer(gazetteer)
        if persist:
            entries = entries.cache()
        self.entries = entries
        # One pass gives the distinct phrase lengths (a handful of small integers,
        # bounded by the longest phrase, never by the size of the gazetteer or the
        # corpus) and the measured size that decides between broadcast and shuffle.
        stats = entries.agg(F.sort_array(F.collect_set("n")).alias("lengths"),
                            *size_columns(entries)).first()
        self.lengths = list(stats["lengths"] or [])
        self.short = [n for n in self.lengths if n <= HEAD]
        # How many words ahead of a token decide about the phrases that start there.
        self.lookahead = min(self.lengths[-1], HEAD) if self.lengths else 0
        limits = {} if max_broadcast_rows is None else {"max_rows": max_broadcast_rows}
        self.broadcastable = bool(self.lengths) and fits_broadcast(
            stats["_rows"], stats["_bytes"], **limits)


def vocabulary(index: GazetteerIndex) -> DataFrame:
    """The distinct words of all entries, as ``known``."""
    return index.entries.select(F.explode(F.split("key", " ")).alias("known")).distinct()


def with_gaps(tokens: DataFrame) -> DataFrame:
    """For a table of some tokens of each segment: ``_apart``, whether the token right before is
    missing."""
    before = F.lag("tok_no").over(segment_window())
    return tokens.withColumn("_apart", F.coalesce(before < F.col("tok_no") - 1, F.lit(True)))


def tag_tokens(tokens: DataFrame, gazetteer: "DataFrame | GazetteerIndex") -> DataFrame:
    """Add ``label`` to a token table (``article_id, part, seg_no, tok_no, word``...)."""
    index = gazetteer if isinstance(gazetteer, GazetteerIndex) else GazetteerIndex(gazetteer)
    entries, lengths = index.entries, index.short
    if not index.lengths:
        return tokens.withColumn("label", F.lit("O"))
    if not index.broadcastable:
        return _with_labels(tokens, phrase_occurrences(tokens, index))
    seg = segment_window()
    if "_next" in tokens.columns:
        tagged = tokens
    else:
        tagged = tokens.withColumn(
            "_next", F.collect_list("word").over(seg.rowsBetween(0, index.lookahead - 1)))
    long = _long_occurrences(tagged, index) if lengths != index.lengths else None
    if not lengths:
        return _with_labels(tagged, long).drop("_next")
    for n in lengths:
        side = entries.where(F.col("n") == n).select(F.col("key").alias(f"_k{n}"),
                                                    F.col("label").alias(f"_l{n}"))
        if index.broadcastable:
            side = F.broadcast(side)
        gram = F.when(F.size("_next") >= n, F.array_join(F.slice("_next", 1, n), " "))
        tagged = tagged.withColumn(f"_g{n}", gram).join(side, F.col(f"_g{n}") == F.col(f"_k{n}"),
                                                       "left")
    start = F.coalesce(*[
        F.when(F.col(f"_l{n}").isNotNull(),
               F.struct(F.lit(-n).alias("neg_n"), F.col("tok_no").alias("start"),
                        F.col(f"_l{n}").alias("label")))
        for n in reversed(lengths)])
    helper = ["_next", *[c for n in lengths for c in (f"_g{n}", f"_k{n}", f"_l{n}")]]
    tagged = tagged.withColumn("_start", start).drop(*helper)
    # The occurrence starting k tokens back covers this token when it is longer than k.
    # ``least`` over the (-n, start, label) structs picks the longest, then the earliest,
    # then the smallest label, and skips nulls.
    candidates = []
    for k in range(lengths[-1]):
        back = F.col("_start") if k == 0 else F.lag("_start", k).over(seg)
        candidates.append(F.when(back["start"] - back["neg_n"] > F.col("tok_no"), back))
    best = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    tagged = tagged.withColumn("_best", best)
    if long is not None:
        return _with_labels(tagged, long, F.col("_best")).drop("_start", "_best")
    return (tagged.withColumn("label", F.coalesce(F.col("_best.label"), F.lit("O")))
            .drop("_start", "_best"))


def _grams(lengths: list[int]):
    """The n-grams that start at a token, as ``(n, key)`` structs, from its next words."""
    return F.array_compact(F.array(*[
        F.when(F.size("_next") >= n, F.struct(
            F.lit(n).alias("n"), F.array_join(F.slice("_next", 1, n), " ").alias("key")))
        for n in lengths]))


def _long_occurrences(ahead: DataFrame, index: GazetteerIndex) -> DataFrame:
    """Occurrences of the phrases of more than ``HEAD`` tokens. ``ahead`` has the tokens with
    their next words. The last piece of a phrase may overlap the one before it."""
    words = F.split("key", " ")
    at = F.explode(F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.floor((F.col("n") - 1) / HEAD).cast("int")),
        lambda i: F.least(i * HEAD, F.col("n") - HEAD))))
    pieces = (index.entries.where(F.col("n") > HEAD).select("n", "key", "label", at.alias("_at"))
              .select("n", "key", "label", "_at",
                      F.array_join(F.slice(words, F.col("_at") + 1, HEAD), " ").alias("_piece")))
    if index.broadcastable:
        pieces = F.broadcast(pieces)
    grams = ahead.select(*TOKEN_KEY, F.inline(_grams([HEAD]))).select(
        *TOKEN_KEY, F.col("key").alias("_piece"))
    found = grams.join(pieces, "_piece").withColumn("tok_no", F.col("tok_no") - F.col("_at"))
    return (found.groupBy(*TOKEN_KEY, "n", "key", "label").agg(F.count("*").alias("_found"))
            .where(F.col("_found") == F.ceil(F.col("n") / HEAD)).drop("_found"))


def phrase_occurrences(tokens: DataFrame, index: GazetteerIndex) -> DataFrame:
    """Every occurrence of every usable gazetteer entry: ``(article_id, part, seg_no,
    tok_no, n, key, label)`` with ``tok_no`` the first token. The n-gram candidates meet
    the entries in one join (broadcast when the entries were measured small)."""
    if not index.lengths:
        return tokens.where(F.lit(False)).select(*TOKEN_KEY, F.lit(0).alias("n"),
                                                    F.lit("").alias("key"), F.lit("").alias("label"))
    ahead = tokens.select(*TOKEN_KEY, F.collect_list("word").over(
        segment_window().rowsBetween(0, index.lookahead - 1)).alias("_next"))
    entries = F.broadcast(index.entries) if index.broadcastable else index.entries
    columns = [*TOKEN_KEY, "n", "key", "label"]
    parts = []
    if index.short:
        parts.append(ahead.select(*TOKEN_KEY, F.inline(_grams(index.short)))
                     .join(entries, ["n", "key"]).select(columns))
    if index.short != index.lengths:
        parts.append(_long_occurrences(ahead, index).select(columns))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def _with_labels(tokens: DataFrame, occurrences: DataFrame, best=None) -> DataFrame:
    """Label the tokens that occurrences cover; others, if given, compete as ``best`` structs.

    The occurrences are few; each is spread over the tokens it covers, reduced to the best one
    per token, and joined back to the token table on the token's position. With
    ``spark.sql.requireAllClusterKeysForCoPartition`` off (as ``build_session`` sets it), that
    join shuffles only the small match side, because the token table is already partitioned
    by ``article_id``.
    """
    covered = occurrences.select(
        "article_id", "part", "seg_no",
        F.explode(F.sequence(F.col("tok_no"), F.col("tok_no") + F.col("n") - 1)).alias("tok_no"),
        F.struct((-F.col("n")).alias("neg_n"), F.col("tok_no").alias("start"),
                 F.col("label").alias("label")).alias("_occ"))
    found = covered.groupBy(*TOKEN_KEY).agg(F.min("_occ").alias("_occ"))
    chosen = F.col("_occ") if best is None else F.least(F.col("_occ"), best)
    return (tokens.join(found, TOKEN_KEY, "left")
            .withColumn("label", F.coalesce(chosen["label"], F.lit("O"))).drop("_occ"))
