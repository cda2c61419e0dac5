"""Finding benchmark passages in training texts with spaced seeds.

Fixed masks read some of the tokens in a short window and ignore the others, so that a
changed word hides few of the windows around it. Windows that training texts and benchmark
items share are checked token by token along the whole overlap, with changed words allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text
from newsdex.llm.words import NOT_ALPHANUMERIC, window_hashes, word_hashes

# Offsets that each mask reads. Wherever the changed words of a passage of 12 or more tokens
# stand, one of the masks fits between them as long as 80% of the tokens are equal.
MASKS = ((0, 2, 3, 5, 9, 10), (0, 1, 2, 4, 5, 6), (0, 1, 3, 6, 9, 10))
MIN_TOKENS = 12
# Equal tokens that make up for a changed one: a similarity of 80%.
EQUAL_PER_CHANGED = 4
# Benchmark items are compared in blocks of this many characters, however many there are.
BLOCK_CHARS = 16 << 20

_OUT = "doc_id long, item_id long, doc_token long, n_tokens int, n_equal int"


def _seeds(words: np.ndarray, first: np.ndarray, mask: tuple[int, ...]):
    """Positions whose window lies within one row, and their seed hashes."""
    hashes = window_hashes(words, mask)
    row_end = np.repeat(first[1:], np.diff(first))[:len(hashes)]
    at = np.flatnonzero(np.arange(len(hashes)) + mask[-1] < row_end)
    return at, hashes[at]


def short_masks(size: int) -> list[tuple[int, ...]]:
    """Masks for items of fewer than 12 tokens, which are matched as a whole.

    The item is cut into two blocks more than it may have changed tokens, so two are equal.
    """
    changed = size // (EQUAL_PER_CHANGED + 1)
    if not changed:
        return [tuple(range(size))]
    blocks = np.array_split(np.arange(size), changed + 2)
    return [tuple(np.concatenate(pair).tolist()) for pair in combinations(blocks, 2)]


class SeedIndex:
    """Seeds of a block of benchmark items, and the check of a hit."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        self.words, self.first = word_hashes(pa.array([t for _, t in items], pa.string()),
                                             NOT_ALPHANUMERIC)
        sizes = np.diff(self.first)
        short = sorted({int(n) for n in sizes if 0 < n < MIN_TOKENS})
        self.tables = []
        for mask, size in [*((m, 0) for m in MASKS), *((m, n) for n in short for m in short_masks(n))]:
            at, seeds = _seeds(self.words, self.first, mask)
            if size:
                whole = np.isin(at, self.first[:-1][sizes == size])
                at, seeds = at[whole], seeds[whole]
            order = np.argsort(seeds, kind="stable")
            bits = np.zeros(1 << 20, bool)
            bits[seeds & np.uint64(0xFFFFF)] = True
            self.tables.append((mask, bits, seeds[order], at[order]))

    def hits(self, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int, int]]:
        """Row, item and shift (position in the rows less that in the items) of all hits."""
        found = set()
        for mask, bits, seeds, places in self.tables:
            at, mine = _seeds(words, first, mask)
            likely = np.flatnonzero(bits[mine & np.uint64(0xFFFFF)])
            at, mine = at[likely], mine[likely]
            lo, hi = np.searchsorted(seeds, mine, "left"), np.searchsorted(seeds, mine, "right")
            for p, a, b in zip(at[lo < hi], lo[lo < hi], hi[lo < hi]):
                row = int(np.searchsorted(first, p, "right")) - 1
                for q in places[a:b]:
                    item = int(np.searchsorted(self.first, q, "right")) - 1
                    found.add((row, item, int(p - q)))
        return found

    def overlap(self, words: np.ndarray, first: np.ndarray, row: int, item: int,
                shift: int) -> tuple[int, int, int]:
        """Longest passage along a shift: its first token in the row, length and equal tokens.

        It is the whole item or begins and ends with equal tokens, and 80% of it are equal:
        equal tokens count 1 and changed ones -4, and the sum is not negative.
        """
        lo = max(int(self.first[item]), int(first[row]) - shift)
        hi = min(int(self.first[item + 1]), int(first[row + 1]) - shift)
        same = self.words[lo:hi] == words[lo + shift:hi + shift]
        total = np.concatenate([[0], np.cumsum(np.where(same, 1, -EQUAL_PER_CHANGED))])
        begin, end = 0, hi - lo
        if total[-1] < 0 or end < self.first[item + 1] - self.first[item]:
            ends = np.flatnonzero(same) + 1
            if not len(ends):
                return 0, 0, 0
            # For each end, the first equal token before which the sum was not higher.
            lowest = np.minimum.accumulate(np.where(same, total[:-1], len(total)))
            begins = np.searchsorted(-lowest, -total[ends])
            longest = int(np.argmax(ends - begins))
            begin, end = int(begins[longest]), int(ends[longest])
        return lo + shift + begin - int(first[row]), end - begin, int(same[begin:end].sum())


def _search(index: SeedIndex, min_tokens: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            words, first = word_hashes(batch["text"], NOT_ALPHANUMERIC)
            best: dict[tuple[int, int], tuple] = {}
            for row, item, shift in index.hits(words, first):
                at, n, equal = index.overlap(words, first, row, item, shift)
                size = int(index.first[item + 1] - index.first[item])
                if n >= min(min_tokens, size):
                    best[row, item] = max(best.get((row, item), (0, 0, 0)), (n, equal, -at))
            rows = [(ids[r], index.ids[i], -at, n, equal)
                    for (r, i), (n, equal, at) in sorted(best.items())]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "item_id", "doc_token", "n_tokens", "n_equal"])
    return search


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
               text_col: str = "text", min_tokens: int = MIN_TOKENS) -> DataFrame:
    """Documents that hold a passage of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Tokens are runs of letters and digits, A-Z
    in lower case. A passage counts if it has at least ``min_tokens`` tokens (or the whole
    item, where that is shorter), and at least 80% of them are equal at the same places. It
    begins and ends with equal tokens, unless it is the whole item.
    Returns one row for each document and item: ``doc_id``, ``item_id``, ``doc_token``
    (where the longest passage begins in the document), ``n_tokens`` and ``n_equal``.
    Null and empty texts match nothing. The benchmark is taken in blocks of bounded size,
    each sent to all executors, so that a larger one needs more passes and not more memory.
    """
    texts = keyed_text(docs, id_col, text_col)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    out = None
    for k in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == k)
        index = SeedIndex([tuple(r) for r in block.collect()])
        index = docs.sparkSession.sparkContext.broadcast(index)
        found = texts.mapInArrow(lambda b, i=index: _search(i.value, min_tokens)(b), _OUT)
        out = found if out is None else out.unionByName(found)
    return out
