"""Quality rules: simple counts of a text, and the perplexity under an n-gram model.

The model is a modified Kneser-Ney model of byte trigrams. Spark counts the trigrams of the
whole corpus; the model is a few sorted arrays of n-gram codes with their probabilities,
whose size is bounded by the number of byte triples and not by the corpus. Texts far above
the perplexity that is usual in their language are noise, those far below are repetition.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsdex.llm.batches import keyed_text, stored
from newsdex.llm.words import buffers
from newsdex.session import bounded_broadcast

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
# Documents outside the median by more than this many times the usual deviation go.
BAND = 6.0
# Deviations below this many bits a byte count as usual.
LEAST_SPREAD = 0.005


def trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all byte trigrams that lie within one row, and where each row's begin."""
    data, offsets = buffers(column)
    part = data[offsets[0]:offsets[-1]].astype(np.uint32)
    offsets = offsets - offsets[0]
    codes = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) if len(part) > 2 else part[:0]
    keep = np.ones(len(codes), bool)
    for back in (1, 2):
        over = offsets[1:-1] - back
        keep[over[(over >= 0) & (over < len(codes))]] = False
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[np.minimum(offsets, len(codes))]


def count_trigrams(texts: DataFrame) -> DataFrame:
    """``code``, ``n`` for all byte trigrams of the column ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 24, np.uint32)
        for batch in batches:
            codes, n = np.unique(trigrams(batch["text"])[0], return_counts=True)
            total[codes] += n.astype(np.uint32)
        codes = np.flatnonzero(total)
        for i in range(0, len(codes), 100_000):
            part = codes[i:i + 100_000]
            yield pa.record_batch([pa.array(part, pa.int64()), pa.array(total[part], pa.int64())],
                                  names=["code", "n"])

    return (texts.mapInArrow(count, "code long, n long").groupBy("code")
            .agg(F.sum("n").alias("n")))


def _discounts(counts: np.ndarray) -> np.ndarray:
    """The three discounts of modified Kneser-Ney, for counts of 1, 2 and more."""
    n1, n2, n3, n4 = ((counts == k).sum() + 1.0 for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3],
                   [0, 0.1, 0.1, 0.1], [0, 0.9, 1.9, 2.9])


class NgramModel:
    """Interpolated byte trigrams in sorted arrays."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        self.tri, counts = codes[order].astype(np.uint32), counts[order].astype(np.float64)
        # Lower orders count how many different bytes come before.
        two, before = np.unique(self.tri & 0xFFFF, return_counts=True)
        one, first = np.unique(two & 0xFF, return_counts=True)
        unigram = np.full(256, 0.5 / 256)
        unigram[one] += 0.5 * first / max(1, first.sum())
        self.bi = two.astype(np.uint32)
        self.bi_p, self.rest1 = self._smooth(two >> 8, before.astype(float), unigram[two & 0xFF], 256)
        self.unigram = unigram
        self.tri_p, self.rest2 = self._smooth(self.tri >> 8, counts, self._bigram(self.tri & 0xFFFF),
                                              65536)
        self.tri_p = -np.log2(self.tri_p)

    @staticmethod
    def _smooth(context, counts, lower, n_contexts):
        discount = _discounts(counts)[np.minimum(counts, 3).astype(int)]
        total = np.bincount(context, counts, n_contexts)
        rest = np.bincount(context, discount, n_contexts) / np.maximum(total, 1)
        rest[total == 0] = 1.0
        return (counts - discount) / total[context] + rest[context] * lower, rest

    def _bigram(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.bi, codes), max(0, len(self.bi) - 1))
        known = self.bi[at] == codes if len(self.bi) else np.zeros(len(codes), bool)
        low = self.rest1[codes >> 8] * self.unigram[codes & 0xFF]
        return np.where(known, self.bi_p[at], low) if len(self.bi) else low

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Information of the last byte of each trigram, in bits."""
        if not len(self.tri):
            return np.full(len(codes), 8.0)
        at = np.minimum(np.searchsorted(self.tri, codes), len(self.tri) - 1)
        out = self.tri_p[at]
        new = np.flatnonzero(self.tri[at] != codes)
        out[new] = -np.log2(self.rest2[codes[new] >> 8] * self._bigram(codes[new] & 0xFFFF))
        return out


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, their characters, symbols, repeated lines, and words in repeated windows."""
    data = text.encode()
    words = data.split()
    chars = len(text) - sum(map(text.count, " \t\n\r\x0b\x0c"))
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [x for x in data.split(b"\n") if x.split(None, 1)]
    windows = list(zip(*(words[k:] for k in range(WINDOW))))
    repeated = 0
    if len(set(windows)) < len(windows):
        counts, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if counts[window] > 1:
                repeated += i + WINDOW - max(i, end)
                end = i + WINDOW
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated


_STATS = StructType()
for _name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"):
    _STATS = _STATS.add(_name, "long")
_STATS = _STATS.add("n_bytes", "long").add("bits", "double")


def measure(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            lang_col: str = "lang") -> DataFrame:
    """Counts of every whole text, and ``bits``: the model's bits a byte, the logarithm of
    the perplexity (null for texts under three bytes). Null texts count as empty."""
    texts = keyed_text(docs, id_col, text_col, F.coalesce(F.col(lang_col), F.lit("")).alias("lang"))
    grams = count_trigrams(texts.select("text")).toPandas()
    model = docs.sparkSession.sparkContext.broadcast(
        NgramModel(grams["code"].to_numpy(np.int64), grams["n"].to_numpy(np.int64)))

    @F.pandas_udf(_STATS)
    def stats(text: pd.Series) -> pd.DataFrame:
        codes, first = trigrams(pa.array(text, pa.string()))
        total = np.concatenate([[0.0], np.cumsum(model.value.bits(codes))])
        n = np.diff(first)
        bits = pd.Series(np.diff(total[first]) / np.maximum(n, 1)).where(n > 0)
        out = pd.DataFrame([text_counts(t) for t in text], columns=_STATS.names[:5])
        return out.assign(n_bytes=n, bits=bits)

    return texts.select("doc_id", "lang", stats("text").alias("s")).select("doc_id", "lang", "s.*")


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang", band: float = BAND) -> DataFrame:
    """All columns of ``measure`` and ``fluent``: whether the perplexity is usual.

    Each language has an upper and a lower bound around its median. They narrow with the
    square root of a text's length, as chance deviations do: ``band`` times the median of the
    deviations, measured on that scale. Null languages form a class of their own. Texts
    without a perplexity are fluent.
    """
    table = stored(measure(docs, id_col, text_col, lang_col), "perplexity")
    # A row for each language; the join falls back to a shuffle if labels are no languages.
    middle = bounded_broadcast(table.groupBy("lang").agg(
        F.percentile_approx("bits", 0.5, 1000).alias("middle")))
    off = F.abs(F.col("bits") - F.col("middle"))
    root = F.sqrt(F.greatest("n_bytes", F.lit(1)))
    spread = stored(table.join(middle, "lang").groupBy("lang", "middle").agg(
        F.percentile_approx(off * root, 0.5, 1000).alias("spread")), "bands")
    usual = off <= band * F.greatest(F.col("spread") / root, F.lit(LEAST_SPREAD))
    return (table.join(bounded_broadcast(spread), "lang", "left")
            .withColumn("fluent", F.coalesce(usual, F.lit(True))))
