"""Removal of long byte strings that occur more than once in a collection of texts.

Repeated strings are found in sorted suffixes. Suffixes are sorted in two stages: those that
are smaller than their successors directly, the others by one scan of the buckets in order.
Neighbours in that order with a long common prefix are repetitions.

No machine sorts the whole collection. Each window of a text has an anchor, the smallest
hash in it, and equal windows have the same anchor. Windows are brought together by anchor,
and only text around anchors that occur in different surroundings has to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text, stored
from newsdex.llm.words import BASE, INVERSE, _powers, buffers, mix
from newsdex.session import bounded_broadcast

# Length of the byte strings that an anchor is chosen by.
GRAM = 64
# Window starts handled at once; a longer text is taken in parts.
PART = 1 << 18
# Surroundings of one anchor that are sorted together. The windows of a more frequent anchor
# are counted by their hashes instead, spread over all tasks.
MAX_GROUP = 2000
# Text sorted at once.
BLOCK = 1 << 19
SENT_BYTES = 64 << 20
_UP, _DOWN = _powers(BASE, PART + 4096), _powers(INVERSE, PART + 4096)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest value (the first of equals) in each window of ``width``."""
    n = len(values)
    packed = (values & ~np.uint64((1 << 20) - 1)) | np.arange(n, dtype=np.uint64)
    padded = np.full(-(-n // width) * width, ~np.uint64(0))
    padded[:n] = packed
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    smallest = np.minimum(back[:n - width + 1], ahead[width - 1:n])
    return (smallest & np.uint64((1 << 20) - 1)).astype(np.int64)


def pieces(data: np.ndarray, length: int):
    """Split the windows of ``length`` bytes of a text into runs with the same anchor.

    Arrays ``anchor``, ``content``, ``start``, ``n``. The anchor of a window is the smallest
    hash of ``GRAM`` bytes in it, so equal windows have equal anchors at the same place.
    ``content`` is a hash of all bytes of the run's windows.
    """
    out = []
    for lo in range(0, len(data) - length + 1, PART):
        part = data[lo:lo + PART + length - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)], out=total[1:])
        n = len(part) - GRAM + 1
        grams = mix((total[GRAM:] - total[:n]) * _DOWN[:n])
        at = _sliding_argmin(grams, length - GRAM + 1)
        start = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
        count = np.diff(np.concatenate([start, [len(at)]]))
        end = start + count + length - 1
        content = mix(mix((total[end] - total[start]) * _DOWN[start]) + count.astype(np.uint64))
        out.append((grams[at[start]].astype(np.int64), content.astype(np.int64), start + lo, count))
    return [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, np.int64)] * 4


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of a byte array in the order of their first ``depth`` bytes (at least)."""
    n = len(text)
    # A suffix is smaller than its successor if the next different byte is larger.
    change = np.flatnonzero(text[:-1] != text[1:])
    rising = np.zeros(n, bool)
    if len(change):
        upto = np.searchsorted(change, np.arange(change[-1] + 1))
        rising[:change[-1] + 1] = (text[change] < text[change + 1])[upto]
    data = text.tobytes()
    places = np.flatnonzero(rising)
    keys = [data[i:i + depth] for i in places.tolist()]
    direct = places[np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)]
    del keys
    bounds = np.searchsorted(text[direct], np.arange(257))

    # ``induced[c]``: the other suffixes that begin with the byte c, in order.
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        waves = induced[byte]
        for wave in waves:  # grows in the loop: runs of the same byte
            before = wave[wave > 0] - 1
            before = before[text[before] == byte]
            if len(before):
                waves.append(before)
        bucket = np.concatenate([*waves, direct[bounds[byte]:bounds[byte + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > byte]
        first = text[before]
        order = np.argsort(first, kind="stable")
        cuts = np.searchsorted(first[order], np.arange(byte + 1, 257))
        for c in np.flatnonzero(np.diff(cuts)):
            induced[byte + 1 + c].append(before[order[cuts[c]:cuts[c + 1]]])
    return np.concatenate(out)


def window_hashes(text: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` bytes at each place where there are so many."""
    out = [np.zeros(0, np.uint64)]
    for lo in range(0, len(text) - length + 1, PART):
        part = text[lo:lo + PART + length - 1]
        total = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * _UP[:len(part)], out=total[1:])
        n = len(part) - length + 1
        out.append(mix((total[length:] - total[:n]) * _DOWN[:n]))
    return np.concatenate(out)


def repeated_windows(texts: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes occur again in the texts."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    ends = np.cumsum([len(t) for t in texts])
    whole = np.ones(len(joined), bool)  # the window does not run into the next text
    for end in ends:
        whole[max(0, end - length + 1):end] = False
    order = suffix_array(joined, length)
    order = order[order <= len(joined) - length]
    # Adjacent suffixes whose common prefix has the full length form one run.
    hashes = window_hashes(joined, length)[order]
    run = np.cumsum(np.concatenate([[0], hashes[1:] != hashes[:-1]]))
    own = whole[order]
    again = np.zeros(len(joined), bool)
    again[order[own & (np.bincount(run, own)[run] > 1)]] = True
    return [again[end - len(t):max(end - len(t), end - length + 1)] for t, end in zip(texts, ends)]


def spans(windows: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Stretches of bytes that marked windows cover, one for each run of windows."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], windows.astype(np.int8), [0]])))
    return [(int(a), int(b) + length - 1) for a, b in zip(edges[::2], edges[1::2])]


def _find_pieces(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch["text"])
            found, rows = [[np.zeros(0, np.int64)] * 4], [np.zeros(0, np.int64)]
            for row, lo, hi in zip(batch["row"].to_pylist(), offsets[:-1], offsets[1:]):
                if hi - lo >= length:
                    found.append(pieces(data[lo:hi], length))
                    rows.append(np.full(len(found[-1][0]), row))
            columns = [np.concatenate(rows), *map(np.concatenate, zip(*found))]
            yield pa.record_batch([pa.array(c.astype(np.int64)) for c in columns],
                                  names=["row", "anchor", "content", "start", "n"])
    return find


def _cut_contexts(length: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, anchors, starts, texts = [], [], [], []
            data, offsets = buffers(batch["text"])
            for row, lo, parts in zip(batch["row"].to_pylist(), offsets, batch["parts"].to_pylist()):
                for p in parts:
                    rows.append(row)
                    anchors.append(p["anchor"])
                    starts.append(p["start"])
                    begin = int(lo) + p["start"]
                    texts.append(data[begin:begin + p["n"] + length - 1].tobytes())
                    if len(rows) >= 20_000:
                        yield _contexts(rows, anchors, starts, texts)
                        rows, anchors, starts, texts = [], [], [], []
            yield _contexts(rows, anchors, starts, texts)
    return cut


def _contexts(rows: list, anchors: list, starts: list, texts: list) -> pa.RecordBatch:
    return pa.record_batch([pa.array(rows, pa.int64()), pa.array(anchors, pa.int64()),
                            pa.array(starts, pa.int64()), pa.array(texts, pa.binary())],
                           names=["row", "anchor", "start", "bytes"])


def _spans_batch(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = list(zip(*found)) or [[]] * 3
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["row", "a", "b"])


def _sort_groups(length: int):
    """Sort the suffixes of a partition that is ordered by anchor, some anchors at a time."""
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None

        def flush() -> pa.RecordBatch:
            marks = repeated_windows([h[2] for h in held], length)
            return _spans_batch([(row, start + a, start + b) for (row, start, _), m in zip(held, marks)
                                 for a, b in spans(m, length)])

        for batch in batches:
            for row, anchor, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != last and size >= BLOCK:
                    yield flush()
                    held, size = [], 0
                held.append((row, start, text))
                size += len(text)
                last = anchor
        if held:
            yield flush()
    return sort


_WINDOWS = "row long, anchor long, share int, hashes binary, at binary"


def _hash_windows(length: int):
    """Deal the window hashes of each piece into ``shares``, one row for each share."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row, anchor, start, text, shares in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = window_hashes(np.frombuffer(text, np.uint8), length)
                share = hashes % np.uint64(shares)
                for k in np.unique(share).tolist():
                    own = np.flatnonzero(share == k)
                    out.append((row, anchor, k, hashes[own].tobytes(), (start + own).tobytes()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(
                list(zip(*out)) or [[]] * 5,
                (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                names=["row", "anchor", "share", "hashes", "at"])
    return hashed


def _count_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of windows whose hash repeats, in a partition ordered by anchor and share."""
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for _, group in groupby(rows, key=itemgetter(1, 2)):
        ids, _, _, hashes, places = zip(*group)
        _, kind, times = np.unique(np.frombuffer(b"".join(hashes), np.uint64),
                                   return_inverse=True, return_counts=True)
        again, found, lo = times[kind] > 1, [], 0
        for row, at in zip(ids, places):
            at = np.frombuffer(at, np.int64)
            own = at[again[lo:lo + len(at)]]
            lo += len(at)
            if len(own):
                found.append((row, own.tobytes()))
        yield pa.record_batch([pa.array([f[0] for f in found], pa.int64()),
                               pa.array([f[1] for f in found], pa.binary())], names=["row", "at"])


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """``row``, ``a``, ``b``, ``at``: byte ranges covered by repeated strings; they may overlap.

    Where ``at`` is not null, it holds the places (64-bit integers) of several windows, and the
    range counts from each of them. ``texts`` has ``row`` (unique) and ``text``.
    """
    found = stored(texts.mapInArrow(
        _find_pieces(length), "row long, anchor long, content long, start long, n long"), "pieces")
    contents = stored(found.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.min(F.struct("row", "start", "n")).alias("p")), "contents")
    # The same bytes elsewhere: every window in them is repeated.
    copies = contents.where("times > 1").select("anchor", "content")
    whole = found.join(copies, ["anchor", "content"]).select(
        "row", F.col("start").alias("a"), (F.col("start") + F.col("n") + (length - 1)).alias("b"))

    # Different bytes around the same anchor: they may have some windows in common.
    groups = contents.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    parts = (contents.join(groups, "anchor")
             .groupBy("p.row").agg(F.collect_list(F.struct("anchor", "p.start", "p.n")).alias("parts")))
    context = stored(texts.join(bounded_broadcast(stored(parts, "parts"), max_bytes=SENT_BYTES), "row")
                     .select("row", "text", "parts")
                     .mapInArrow(_cut_contexts(length), "row long, anchor long, start long, bytes binary"),
                     "contexts")
    # At most one anchor in MAX_GROUP contexts is so frequent. Its windows are dealt by their
    # hashes into shares of about as many windows as MAX_GROUP contexts have.
    many = bounded_broadcast(stored(groups.where(F.col("size") > MAX_GROUP).select(
        "anchor", F.ceil(F.col("size") / MAX_GROUP).alias("shares")), "many"))
    sorted_spans = (context.join(many, "anchor", "left_anti").select("row", "anchor", "start", "bytes")
                    .repartition("anchor").sortWithinPartitions("anchor")
                    .mapInArrow(_sort_groups(length), "row long, a long, b long"))
    counted = (context.join(many, "anchor").select("row", "anchor", "start", "bytes", "shares")
               .mapInArrow(_hash_windows(length), _WINDOWS)
               .repartition("anchor", "share").sortWithinPartitions("anchor", "share")
               .mapInArrow(_count_windows, "row long, at binary")
               .select("row", F.lit(0).alias("a"), F.lit(length).alias("b"), "at"))
    ranges = whole.unionByName(sorted_spans).withColumn("at", F.lit(None).cast("binary"))
    return ranges.unionByName(counted)


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges as one, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The few disjoint ranges of each text, so that little has to travel to the texts."""
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))
    for batch in batches:
        out = []
        for ranges in batch["ranges"].to_pylist():
            found = merged([(p + r["a"], p + r["b"]) for r in ranges
                            for p in ([0] if r["at"] is None else np.frombuffer(r["at"], np.int64).tolist())])
            out.append([{"a": a, "b": b} for a, b in found])
        yield pa.record_batch([batch["row"], pa.array(out, kind)], names=["row", "ranges"])


_CUT = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, n_spans = [], [], []
        data, offsets = buffers(batch["text"])
        for lo, hi, ranges in zip(offsets, offsets[1:], batch["ranges"].to_pylist()):
            text = data[lo:hi].tobytes()
            gone = ranges or []
            ends = [0, *(r["b"] for r in gone)]
            starts = [*(r["a"] for r in gone), len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(ends, starts)))
            removed.append(len(text) - len(kept[-1]))
            n_spans.append(len(gone))
        yield pa.record_batch(
            [batch["doc_id"], pa.array(kept, pa.binary()), pa.array(np.diff(offsets), pa.int64()),
             pa.array(removed, pa.int64()), pa.array(n_spans, pa.int64())],
            names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def drop_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  length: int = 400) -> DataFrame:
    """Remove every byte covered by a string of ``length`` UTF-8 bytes that also starts
    anywhere else in the texts, the same text included.

    All occurrences go, the first as well. Returns for each row of ``docs``: ``doc_id``,
    ``kept`` (the bytes that are left), ``n_bytes`` before, ``n_removed`` and ``n_spans``, the
    number of stretches removed. Null texts count as empty. Rows that repeat an id are texts
    of their own. Strings are compared by 64-bit hashes within the texts of one anchor.
    """
    # Row numbers depend on how the files are split, which changes with the executors present:
    # they are given once and stored with the texts.
    texts = stored(keyed_text(docs, id_col, text_col)
                   .withColumn("row", F.monotonically_increasing_id()), "texts")
    ranges = repeated_spans(texts.select("row", "text"), length)
    ranges = stored(ranges.groupBy("row").agg(F.collect_list(F.struct("a", "b", "at")).alias("ranges"))
                    .mapInArrow(_merge_ranges, "row long, ranges array<struct<a:long,b:long>>"), "ranges")
    return (texts.join(bounded_broadcast(ranges, max_bytes=SENT_BYTES), "row", "left")
            .select("doc_id", "text", "ranges").mapInArrow(_cut, _CUT))
