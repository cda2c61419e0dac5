"""Text quality by the votes of similar labelled documents.

A text is described by its words, and by the forms of its words (how they end, and how long
ago the same word stood there). A singular value decomposition of labelled documents turns
these terms into short latent-semantic vectors. The vectors of the labelled documents go to all
tasks; each document is compared with every one of them, and the nearest vote.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from newsdex.llm.batches import keyed_text

# Bound of the labelled sample that votes, and sizes of the term and latent spaces.
SAMPLE_DOCS = 3000
TERMS = 4096
RANK = 32
NEIGHBOURS = 15
# Documents compared at once.
BLOCK = 256
# Letters, capitals and digits as one of each; other ASCII characters stand for themselves.
FORM = bytes(65 if 65 <= c <= 90 else 48 if 48 <= c <= 57 else 97 if c >= 128 or chr(c).isalpha() else c
             for c in range(256))


@lru_cache(maxsize=1 << 16)
def _word_terms(word: bytes) -> tuple[int, int]:
    """Term of a word without case and punctuation, and checksum of its last characters' form."""
    return (zlib.crc32(word.lower().strip(b".,;:!?")) % TERMS, zlib.crc32(word.translate(FORM)[-3:]))


def term_vector(text: str) -> np.ndarray:
    """Logarithmic counts of all terms of a text, scaled to length 1 (zeros without words)."""
    terms, seen = [], {}
    for i, word in enumerate(text.encode().split()):
        own, form = _word_terms(word)
        # Distances to the last occurrence are told apart by their binary logarithm, up to 128.
        ago = min((i - seen.get(word, -128)).bit_length(), 8)
        seen[word] = i
        terms += (own, ago, (form ^ ago * 0x9E3779B1) % TERMS)
    counts = np.log1p(np.bincount(np.array(terms, np.int64), minlength=TERMS)).astype(np.float32)
    return counts / max(float(np.linalg.norm(counts)), 1e-9)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


class Voters:
    """Latent-semantic vectors of labelled documents, and their labels (0 to 1)."""

    def __init__(self, vectors: np.ndarray, labels: np.ndarray, rank: int = RANK):
        self.labels = labels
        # Subspace iteration finds the strongest directions of the term space.
        basis = np.random.default_rng(1).standard_normal((TERMS, rank + 16)).astype(np.float32)
        for _ in range(6):
            basis = np.linalg.qr(vectors.T @ (vectors @ basis))[0]
        turned = np.linalg.svd(vectors @ basis, full_matrices=False)[2]
        self.basis = (basis @ turned.T)[:, :rank]
        self.latent = _unit(vectors @ self.basis)

    def vote(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """Mean label of each vector's nearest neighbours, weighted by cosine similarity.

        Vectors without a similar neighbour get the mean of all labels.
        """
        alike = _unit(vectors @ self.basis) @ self.latent.T
        k = min(neighbours, len(self.labels))
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(alike, near, 1), 0).astype(np.float64)
        total = weight.sum(1)
        said = (weight * self.labels[near]).sum(1) / np.maximum(total, 1e-9)
        return np.clip(np.where(total > 1e-6, said, self.labels.mean()), 0, 1)


@F.pandas_udf(BinaryType())
def _vectors(texts: pd.Series) -> pd.Series:
    # Most terms are missing in a text, so that a vector packs well.
    return texts.map(lambda t: zlib.compress(term_vector(t).tobytes(), 1))


def learn_voters(docs: DataFrame, labels: DataFrame, label_col: str, id_col: str = "doc_id",
                 text_col: str = "text", sample_docs: int = SAMPLE_DOCS) -> Voters | None:
    """Voters from at most ``sample_docs`` labelled texts, picked by a hash of the text alone.

    Equal texts are one voter with the mean of their labels. Null labels and texts without words
    are not used. None if no labelled text is left.
    """
    said = (labels.where(F.col(label_col).isNotNull())
            .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
            .agg(F.avg(F.col(label_col).cast("double")).alias("label")))
    # About twice the sample is drawn before the join, so that few texts travel.
    share = min(1.0, 2 * sample_docs / max(1, said.count()))
    texts = keyed_text(docs, id_col, text_col).withColumn("hash", F.xxhash64("text"))
    texts = texts.where(F.pmod("hash", F.lit(1 << 30)) <= share * (1 << 30)).where(r"text rlike '\\S'")
    drawn = (texts.join(said, "doc_id").groupBy("hash")
             .agg(F.any_value("text").alias("text"), F.avg("label").alias("label"))
             .orderBy("hash").limit(sample_docs))
    rows = drawn.select(_vectors("text").alias("vector"), "label").collect()
    vectors = np.zeros((len(rows), TERMS), np.float32)
    for i, row in enumerate(rows):
        vectors[i] = np.frombuffer(zlib.decompress(row["vector"]), np.float32)
    return Voters(vectors, np.array([r["label"] for r in rows])) if rows else None


def score_texts(docs: DataFrame, voters: Voters | None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) for every whole text.

    Null texts count as empty; texts without words get the mean label, and all texts 0.5 if there
    are no voters.
    """
    known = docs.sparkSession.sparkContext.broadcast(voters)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if known.value is None or texts.empty:
            return pd.Series(0.5, texts.index)
        blocks = [np.stack([term_vector(t) for t in texts[i:i + BLOCK]])
                  for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([known.value.vote(b) for b in blocks]), texts.index)

    return keyed_text(docs, id_col, text_col).select("doc_id", score("text").alias("score"))
