"""Language identification by compression.

A text compresses best with a dictionary of its own language. Each language's dictionary
is raw text from labelled documents; a text is cut into short blocks, all of them are
compressed with every dictionary, and the smallest total wins.
"""

from __future__ import annotations

from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text

UNKNOWN = "und"
# Bounds of the sample that the dictionaries are made of.
SAMPLE_DOCS = 400
SAMPLE_CHARS = 500
DICTIONARY_BYTES = 110 * 1024
BLOCK_BYTES = 4096
LEVEL = 6
# A lead of this many bytes doubles the odds of a language against another.
ODDS_BYTES = 2.0
# The best language must be likelier than all others together.
MIN_SCORE = 0.5


def learn_dictionaries(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang", sample_docs: int = SAMPLE_DOCS,
                       sample_chars: int = SAMPLE_CHARS) -> dict[str, bytes]:
    """A raw-content dictionary for each non-null label.

    About ``sample_docs`` documents of each language, picked by a hash of their id and
    text, give up to ``sample_chars`` characters each: a bounded sample, whatever the size
    of the table. Documents without text are not used.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"),
                       F.col(id_col).alias("doc_id")).where("lang is not null and text <> ''")
    sizes = rows.groupBy("lang").count().collect()
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes
                           for x in (r["lang"], min(1.0, sample_docs / r["count"]))])
    draw = F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 40)), F.lit(1 << 30)) / (1 << 30)
    picked = (rows.where(draw < share[F.col("lang")])
              .select("lang", F.substring("text", 1, sample_chars).alias("text"))
              .orderBy(F.xxhash64("text")).collect())
    texts: dict[str, list[str]] = {}
    for row in picked:
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: "\n".join(x).lower().encode()[:DICTIONARY_BYTES] for lang, x in sorted(texts.items())}


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]):
    out = []
    for lang, content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, min_match=3, dict_size=len(content), source_size=BLOCK_BYTES)
        words.precompute_compress(compression_params=settings)
        out.append((lang, zstandard.ZstdCompressor(dict_data=words, compression_params=settings)))
    return out


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float]:
    """Best language and its share of the odds among all languages (0 to 1)."""
    if text is None or not any(map(str.isalpha, text)) or not dictionaries:
        return UNKNOWN, 0.0
    data = text.lower().encode()
    blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
    sizes = [(sum(len(c.compress(b)) for b in blocks), lang)
             for lang, c in _compressors(dictionaries)]
    best, lang = min(sizes)
    return lang, 1 / sum(2 ** (max(-1000, best - size) / ODDS_BYTES) for size, _ in sizes)


def language_column(dictionaries: dict[str, bytes]):
    """A column function from text to ``lang_pred``, ``score`` and ``accepted``.

    ``accepted`` is false where the lead over the second language is narrow (a score
    under ``MIN_SCORE``) and for ``und``: texts that are null or have no letter. With equal
    sizes the alphabetically first language wins.
    """
    known = tuple(sorted(dictionaries.items()))

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = [classify(t, known) for t in texts]
        return pd.DataFrame([(lang, score, lang != UNKNOWN and score >= MIN_SCORE)
                             for lang, score in rows], columns=["lang_pred", "score", "accepted"])

    return predict


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score``, ``accepted`` for every whole text."""
    predict = language_column(dictionaries)
    return (keyed_text(docs, id_col, text_col)
            .select("doc_id", predict("text").alias("p")).select("doc_id", "p.*"))
