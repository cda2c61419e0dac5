"""Byte-level BPE encoding and decoding as a tree reduction.

Texts are encoded by halves. Neighbouring halves are joined by encoding a window around
their border again, which grows until both its ends lie where a token must begin whatever
stands on the other side; the tokens outside it are then final. Decoding joins the bytes of
halves of the token list.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text

# The split pattern that belongs to the rank files.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LEAF = 1 << 15
# The same pattern for the regex library, whose \s has four control characters more.
_SPLIT = regex.compile(SPLIT.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))
# Every split after a non-space character and before white space begins a new match of the
# pattern: no alternative goes on from the one to the other.
_BORDER = regex.compile(r"(?<=\P{White_Space})(?=\p{White_Space})")


class TreeEncoder:
    """Encodes and decodes texts of any length with one rank file."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF):
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                     special_tokens={})
        self.leaf = leaf
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.sizes[rank] = len(token)

    def _unbroken(self, text: str) -> np.ndarray:
        """A long text without a border inside: each match of the pattern by itself."""
        ids = [t for m in _SPLIT.finditer(text)
               for t in self.bpe._encode_single_piece(m[0].encode())]
        return np.array(ids, np.uint32)

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self.leaf:
            return np.array(self.bpe.encode_ordinary(text), np.uint32)
        middle = len(text) // 2
        reach = self.leaf // 4
        while True:
            lo, hi = max(0, middle - reach), min(len(text), middle + reach)
            first = _BORDER.search(text, lo, middle) if lo else None
            last = _BORDER.search(text, middle, hi) if hi < len(text) else None
            if (first or not lo) and (last or hi == len(text)):
                break
            reach *= 2
        lo, hi = first.start() if first else 0, last.start() if last else len(text)
        if hi - lo == len(text):
            return self._unbroken(text)
        window = self._unbroken(text[lo:hi]) if hi - lo > self.leaf else self.encode(text[lo:hi])
        left, right = self.encode(text[:middle]), self.encode(text[middle:])
        # The window takes the place of the tokens that cover its bytes on either side.
        cut = len(text[lo:middle].encode())
        left = left[:len(left) - int(np.searchsorted(np.cumsum(self.sizes[left[::-1]]), cut)) - 1
                    ] if cut else left
        cut = len(text[middle:hi].encode())
        right = right[int(np.searchsorted(np.cumsum(self.sizes[right]), cut)) + 1:] if cut else right
        return np.concatenate([left, window, right])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self.leaf:
            return self.bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def read_ranks(path: str) -> bytes:
    """Content of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return f.read()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> TreeEncoder:
    """The encoder of a rank file's content, made once in each Python process."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return TreeEncoder({base64.b64decode(token): int(rank) for token, rank in pairs})


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array of token ids) of every whole text.

    The rank file is read where the job is submitted and sent to the executors. No special
    tokens are made. A null text counts as empty; an empty text has no ids.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        tree = encoder(ranks.value)
        return texts.map(lambda t: tree.encode(t).astype(np.int32))

    return keyed_text(docs, id_col, text_col).select("doc_id", encode("text").alias("ids"))


def decode_ids(spark: SparkSession, ranks_path: str):
    """A column function from token ids to the bytes they stand for (null: null)."""
    ranks = spark.sparkContext.broadcast(read_ranks(ranks_path))

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        tree = encoder(ranks.value)
        return ids.map(lambda x: None if x is None else tree.decode(np.asarray(x)))

    return decode
