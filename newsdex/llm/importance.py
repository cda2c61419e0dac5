"""Resampling of documents towards a target collection.

A feature is a word or a pair of neighbouring words, known by the bucket of its CRC-32. Every
dictionary word carries its checksum and length as the payload of an Aho-Corasick automaton.
One scan of a text emits the payloads of its words, and the checksum of a pair follows from the
payloads of its two words, so that no pair is ever put together as text. Documents whose
buckets are more common in the target than in the collection are drawn more often.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text, stored

BUCKETS = 10_000
# Bounds of the dictionary. Checksums of all other words are computed where they are met.
DICTIONARY_WORDS = 20_000
LONGEST_WORD = 64
# Bytes scanned at once, and distinct words counted in a task before it passes them on.
BLOCK = 1 << 20
HELD_WORDS = 200_000
# A-Z become a-z; everything but ASCII letters, digits and non-ASCII bytes becomes a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if chr(c).isalnum() or c >= 128 else 32
             for c in range(256))


def _shift_tables() -> list[np.ndarray]:
    """How a checksum changes when zero bytes follow: ``tables[k][n]`` for ``n * 256**k`` bytes,
    with a row for each of the four bytes of the checksum."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0xEDB88320), one >> 1)
    start = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])

    def step(c: np.ndarray) -> np.ndarray:
        return one[c & 255] ^ (c >> 8)

    tables = []
    for _ in range(4):
        rows = [start]
        for _ in range(255):
            rows.append(step(rows[-1]))
        tables.append(np.stack(rows))

        def step(c: np.ndarray, last=rows[-1], before=step) -> np.ndarray:
            return before(_looked_up(last, c))
    return tables


def _looked_up(rows: np.ndarray, c: np.ndarray) -> np.ndarray:
    return rows[0][c & 255] ^ rows[1][c >> 8 & 255] ^ rows[2][c >> 16 & 255] ^ rows[3][c >> 24]


TABLES = _shift_tables()
SPACE = zlib.crc32(b" ")


def payload(word: bytes) -> int:
    """Length and checksum of a word in one number."""
    return len(word) << 32 | zlib.crc32(word)


def joined_checksums(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Checksums of ``left + " " + right`` from the payloads of both words."""
    c = (left & 0xFFFFFFFF).astype(np.uint32)
    c = _looked_up(TABLES[0][1], c) ^ np.uint32(SPACE)
    length = right >> 32
    for table in TABLES:
        digit = length & 255
        c = (table[digit, 0, c & 255] ^ table[digit, 1, c >> 8 & 255]
             ^ table[digit, 2, c >> 16 & 255] ^ table[digit, 3, c >> 24])
        length = length >> 8
        if not length.any():
            break
    return c ^ (right & 0xFFFFFFFF).astype(np.uint32)


class WordScanner:
    """Payloads of the words of texts, read from an automaton of delimited dictionary words."""

    def __init__(self, words: list[bytes]):
        self.automaton = ahocorasick.Automaton()
        for word in words:
            self.automaton.add_word(f" {word.decode('latin-1')} ", payload(word))
        if words:
            self.automaton.make_automaton()

    def _block(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        gap = np.frombuffer(data, np.uint8) == 32
        first = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1
        end = np.flatnonzero(~gap[:-1] & gap[1:]) + 1
        out = np.zeros(len(first), np.int64)
        if len(self.automaton):
            hits = self.automaton.iter(data.decode("latin-1"))
            hits = np.fromiter(chain.from_iterable(hits), np.int64).reshape(-1, 2)
            out[np.searchsorted(end, hits[:, 0])] = hits[:, 1]
        for i in np.flatnonzero(out == 0).tolist():
            out[i] = payload(data[first[i]:end[i]])
        return first, out

    def scan(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Payloads of all words in order, and where each text's words begin."""
        parts = [(t or "").encode().translate(FOLD) for t in texts]
        data = b" ".join([b"", *parts, b""])
        firsts, out, lo = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
        while lo < len(data) - 1:
            hi = data.find(b" ", min(lo + BLOCK, len(data) - 1))
            first, found = self._block(data[lo:hi + 1])
            firsts.append(first + lo)
            out.append(found)
            lo = hi
        begins = np.cumsum([0, *(len(p) + 1 for p in parts)])
        return np.concatenate(out), np.searchsorted(np.concatenate(firsts), begins + 1)


def buckets_of(payloads: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, and of the pair that begins at each word (-1: none does)."""
    one = (payloads & 0xFFFFFFFF) % BUCKETS
    two = np.full(len(one), -1, np.int64)
    if len(one) > 1:
        two[:-1] = joined_checksums(payloads[:-1], payloads[1:]) % BUCKETS
    two[first[1:][first[1:] > first[:-1]] - 1] = -1
    return one, two


def common_words(texts: DataFrame, size: int = DICTIONARY_WORDS) -> list[bytes]:
    """The most frequent words of the column ``text``, at most ``size``; very long ones are left out.

    Only words above the count that ``size`` words reach are sent to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.record_batch([pa.array(list(held), pa.binary()),
                                   pa.array(list(held.values()), pa.int64())], names=["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch["text"].to_pylist():
                held.update(text.encode().translate(FOLD).split())
                if len(held) > HELD_WORDS:
                    yield flush()
        yield flush()

    found = texts.mapInArrow(count, "word binary, n long").where(F.length("word") <= LONGEST_WORD)
    level = F.floor(8 * F.log2("n")).alias("level")
    counts = stored(found.groupBy("word").agg(F.sum("n").alias("n")).select("word", level), "words")
    least, taken = 0, 0
    for row in counts.groupBy("level").count().orderBy(F.desc("level")).collect():
        taken += row["count"]
        if taken > size:
            least = row["level"] + 1
            break
    return [bytes(r["word"]) for r in counts.where(F.col("level") >= least).select("word").collect()]


def count_buckets(texts: DataFrame, scanner) -> np.ndarray:
    """Number of features in each bucket over all rows of the column ``text``.

    ``scanner`` is a broadcast ``WordScanner``. A task adds up its rows before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS + 1, np.int64)
        words = WordScanner(scanner.value)
        for batch in batches:
            for part in buckets_of(*words.scan(batch["text"].to_pylist())):
                total += np.bincount(part + 1, minlength=BUCKETS + 1)
        found = np.flatnonzero(total[1:])
        yield pa.record_batch([pa.array(found), pa.array(total[1:][found])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    for row in (texts.mapInArrow(count, "bucket long, n long").groupBy("bucket")
                .agg(F.sum("n").alias("n")).collect()):
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm by which each bucket is likelier in the target, floored."""
    odds = (target + 1) * float(source.sum() + BUCKETS) / ((source + 1) * float(target.sum() + BUCKETS))
    return np.floor(1000 * np.log(odds)).astype(np.int64)


def weigh(docs: DataFrame, target: DataFrame, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` for every row of ``docs``.

    ``weight`` is the floored mean gain of a document's features, repeats counted, and 0 without
    features. Both tables are counted whole. Null texts have no words.
    """
    texts = keyed_text(docs, id_col, text_col)
    wanted = target.select(F.coalesce(text_col, F.lit("")).alias("text"))
    context = docs.sparkSession.sparkContext
    known = context.broadcast(common_words(texts.select("text").unionByName(wanted)))
    gains = context.broadcast(bucket_gains(count_buckets(texts.select("text"), known),
                                           count_buckets(wanted, known)))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, gain = WordScanner(known.value), np.concatenate([gains.value, [0]])
        for batch in batches:
            payloads, first = words.scan(batch["text"].to_pylist())
            one, two = buckets_of(payloads, first)
            total = np.concatenate([[0], np.cumsum(gain[one] + gain[two])])
            n = np.diff(first)
            features = n + np.maximum(n - 1, 0)
            weight = np.diff(total[first]) // np.maximum(features, 1)
            yield pa.record_batch([batch["doc_id"], pa.array(n), pa.array(features), pa.array(weight)],
                                  names=["doc_id", "n_words", "n_features", "weight"])

    return texts.mapInArrow(measure, "doc_id long, n_words long, n_features long, weight long")


def with_rank(table: DataFrame, order: list[F.Column]) -> DataFrame:
    """Add ``rank``, the place of each row (from 1) in the order of all rows.

    Rows are range-partitioned and sorted, and each range begins where the ones before it end:
    no task ever sees more than its own range.
    """
    ordered = stored(table.repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("place", F.monotonically_increasing_id()), "ordered")
    # The upper bits of a place number the range, the lower 33 the row in it.
    part = F.shiftright("place", 33)
    sizes = sorted(ordered.groupBy(part.alias("part")).count().collect())
    starts = np.cumsum([1, *(r["count"] for r in sizes)]).tolist()
    begin = ordered.sparkSession.createDataFrame(
        [(r["part"], start) for r, start in zip(sizes, starts)], "part long, begin long")
    return (ordered.withColumn("part", part).join(F.broadcast(begin), "part")
            .withColumn("rank", F.col("begin") + F.col("place").bitwiseAND((1 << 33) - 1))
            .drop("part", "begin", "place"))


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
             percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, without replacement
    and with odds that rise with the weight (Gumbel top-k).

    Returns ``doc_id``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1,
    null if not drawn) for every row. The noise comes from ``seed`` and the id, so a rerun draws
    the same documents; rows that repeat an id get the same noise, null ids count as empty.
    """
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(draw, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    noise = F.floor(-1000 * F.log(-F.log(chance))).cast("long")
    weights = stored(weigh(docs, target, id_col, text_col), "weights")
    scored = weights.select("*", (F.col("weight") + noise).alias("score"),
                            (F.col("n_words") >= min_words).alias("fit"))
    ranked = with_rank(scored, [F.desc("fit"), F.desc("score"), F.asc("doc_id")])
    drawn = ranked.where("fit").count() * percent // 100
    rank = F.when(F.col("fit") & (F.col("rank") <= drawn), F.col("rank"))
    return ranked.withColumn("rank", rank).drop("fit")
