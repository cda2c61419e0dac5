"""Country dictionary: canonical names, demonym forms, the alias map and country hits.

The alias map is a small dictionary (one row per alias). It is joined with a
broadcast only after its size has been measured (``bounded_broadcast``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdex.session import bounded_broadcast

# German inflection suffixes tried, in this order, when a lower-cased term is no alias.
COUNTRY_SUFFIXES = ("e", "er", "en", "es", "s", "ern", "nen")

# Words dropped from the demonym forms (articles in front of the nouns).
FORM_STOPWORDS = ("der", "die")


def canonical_name(country: Column, letters_only: bool = False) -> Column:
    """Delete from the first ``(`` to the last ``)``, then every hyphen and space.

    ``letters_only`` also turns every character that is not an ASCII letter into a
    space before the squeeze (an optional stricter cleaning; off by default)."""
    name = F.regexp_replace(country, r"(?s)\(.*\)", "")
    if letters_only:
        name = F.regexp_replace(name, "[^a-zA-Z]", " ")
    return F.translate(name, "- ", "")


def alias_forms(forms: Column, stopwords: tuple[str, ...] = FORM_STOPWORDS) -> Column:
    """Lower-cased forms: commas deleted, ``-`` and ``/`` as spaces, split at spaces,
    empty pieces and stopwords dropped. A null cell gives no forms."""
    cleaned = F.translate(F.lower(forms), "-/,", "  ")
    pieces = F.coalesce(F.split(cleaned, " ", -1), F.array().cast("array<string>"))
    banned = F.array(*[F.lit(w) for w in stopwords])
    return F.filter(pieces, lambda x: (x != "") & ~F.array_contains(banned, x))


def alias_pairs(source: DataFrame, stopwords: tuple[str, ...] = FORM_STOPWORDS,
                letters_only: bool = False) -> DataFrame:
    """Every ``(alias, country, ord)`` pair before conflicts are resolved: each form of a
    row, plus its lower-cased canonical name. Rows without a country are skipped."""
    named = source.where(F.col("country").isNotNull()).select(
        "ord", canonical_name(F.col("country"), letters_only).alias("country"),
        alias_forms(F.col("forms"), stopwords).alias("_forms"))
    return named.select(
        F.explode(F.array_append("_forms", F.lower("country"))).alias("alias"),
        "country", "ord")


def resolve_aliases(pairs: DataFrame) -> DataFrame:
    """One country per alias: the pair from the latest row (highest ``ord``) wins."""
    return pairs.groupBy("alias").agg(F.max_by("country", "ord").alias("country"))


def build_aliases(source: DataFrame) -> DataFrame:
    """The alias map of a country table: pairs resolved so the latest row wins."""
    return resolve_aliases(alias_pairs(source))


def alias_conflicts(pairs: DataFrame) -> DataFrame:
    """Aliases claimed by two or more countries, countries ordered by their last claim."""
    per_country = pairs.groupBy("alias", "country").agg(F.max("ord").alias("last_ord"))
    ordered = F.sort_array(F.collect_list(F.struct("last_ord", "country")))
    return (per_country.groupBy("alias")
            .agg(ordered.alias("_c"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= 2)
            .select("alias", F.col("_c.country").alias("countries"),
                    F.element_at(F.col("_c.country"), -1).alias("winner")))


def lookup_first(keys: DataFrame, key: str, pairs: DataFrame) -> DataFrame:
    """Resolve ``key`` against ``(alias, country, ord)``: the lowest ``ord`` wins, a key
    without a pair gives null and an empty key ``''``."""
    first = pairs.groupBy("alias").agg(F.min_by("country", "ord").alias("_country"))
    joined = keys.join(bounded_broadcast(first), F.col(key) == F.col("alias"), "left")
    return joined.select(
        key, F.when(F.col(key) == "", F.lit("")).otherwise(F.col("_country")).alias("country"))


def suffix_stems(word: Column, suffixes_list: tuple[str, ...] = COUNTRY_SUFFIXES) -> Column:
    """Stems of ``word`` for each inflection suffix it ends with (possibly several).

    Built from plain conditional expressions (no lambda), so it compiles with the rest
    of the projection."""
    stems = [F.when(word.endswith(s), word.substr(F.lit(1), F.length(word) - len(s)))
             for s in suffixes_list]
    return F.array_compact(F.array(*stems))


def country_words(aliases: DataFrame,
                  suffixes: tuple[str, ...] = COUNTRY_SUFFIXES) -> DataFrame:
    """``(_word, countries)``: every lower-cased word that names a country, with all its hits.

    An alias has its own country. Any other word has one for each inflection suffix that
    makes it from an alias, as in ``match_countries``, which strips the words instead.
    """
    endings = F.array(*[F.lit(s) for s in ("", *suffixes)])
    words = (aliases.select("alias", "country", F.explode(endings).alias("_end"))
             .select(F.concat("alias", "_end").alias("_word"), "country", (F.col("_end") == "").alias("_own")))
    own = F.collect_list(F.when(F.col("_own"), F.col("country")))
    return (words.groupBy("_word").agg(own.alias("_exact"), F.collect_list("country").alias("_all"))
            .select("_word", F.when(F.size("_exact") > 0, F.col("_exact")).otherwise(F.col("_all"))
                    .alias("countries")))


def match_countries(df: DataFrame, term: str, aliases: DataFrame,
                    with_rule: bool = False,
                    suffixes: tuple[str, ...] = COUNTRY_SUFFIXES) -> DataFrame:
    """Country hits of a term column, keeping every other column of ``df``.

    The lower-cased term is looked up as is; only when that misses, each inflection
    stem is looked up, and every stem found is a hit of its own. One explode and two
    hash joins against the alias map; no union, so ``df`` is read once. With
    ``with_rule`` a ``rule`` column names how the hit was found: ``exact`` or the
    suffix that was stripped.
    """
    small = bounded_broadcast(aliases)
    exact = small.select(F.col("alias").alias("_ea"), F.col("country").alias("_ec"))
    lowered = df.withColumn("_w", F.lower(F.col(term)))
    looked = lowered.join(exact, F.col("_w") == F.col("_ea"), "left")
    candidates = F.when(F.col("_ec").isNotNull(),
                        F.array(F.struct(F.col("_ec").alias("hit"),
                                         F.lit(None).cast("string").alias("stem"),
                                         F.lit("exact").alias("rule"))))
    suffix_array = F.array(*[F.lit(s) for s in suffixes])
    stems = F.filter(F.transform(suffix_array, lambda s: F.when(F.col("_w").endswith(s), F.struct(
        F.lit(None).cast("string").alias("hit"),
        F.col("_w").substr(F.lit(1), F.length("_w") - F.length(s)).alias("stem"),
        s.alias("rule")))), lambda x: x.isNotNull())
    candidates = candidates.otherwise(stems)
    exploded = looked.withColumn("_c", F.explode(candidates)).drop("_ea", "_ec", "_w")
    by_stem = small.select(F.col("alias").alias("_sa"), F.col("country").alias("_sc"))
    hits = exploded.join(by_stem, F.col("_c.stem") == F.col("_sa"), "left")
    out = (hits.withColumn("country", F.coalesce(F.col("_c.hit"), F.col("_sc")))
           .where(F.col("country").isNotNull()))
    if with_rule:
        out = out.withColumn("rule", F.col("_c.rule"))
    return out.drop("_c", "_sa", "_sc")


def match_exact(mentions: DataFrame, aliases: DataFrame, term: str = "term") -> DataFrame:
    """Mentions whose lower-cased term is an alias, with that alias's country."""
    small = bounded_broadcast(aliases)
    return mentions.join(small, F.lower(F.col(term)) == F.col("alias")).drop("alias")


def match_suffix(mentions: DataFrame, aliases: DataFrame, term: str = "term",
                 suffixes: tuple[str, ...] = COUNTRY_SUFFIXES) -> DataFrame:
    """For mentions whose lower-cased term is no alias: one row per inflection suffix the
    term ends with whose stem is an alias, with that country."""
    hits = match_countries(mentions, term, aliases, with_rule=True, suffixes=suffixes)
    return hits.where(F.col("rule") != "exact").drop("rule")
