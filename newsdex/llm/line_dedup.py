"""Removal of lines that many documents share.

Line hashes are range-partitioned and sorted by document and position. A single pass over
each partition streams the lines that go, and every document gets a compressed bitmap of
the lines it keeps; text is never sorted or grouped.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructType

from newsdex.llm.batches import keyed_text, stored
from newsdex.session import bounded_broadcast

SENT_BYTES = 64 << 20
WHITE = " \t\n\r\x0b\x0c"
_OUT = "key binary, doc_id long, line int, n_docs long"
_ARROW = pa.schema([("key", pa.binary()), ("doc_id", pa.int64()), ("line", pa.int32()),
                    ("n_docs", pa.int64())])


def line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """``key``, ``doc_id``, ``line`` for every line of at least ``min_chars`` characters."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, lines = [], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                for n, line in enumerate(text.split("\n")):
                    key = line.strip(WHITE)
                    if len(key) >= min_chars:
                        # bytes.lower() changes A-Z only.
                        keys.append(blake2b(key.encode().lower(), digest_size=16).digest())
                        ids.append(doc_id)
                        lines.append(n)
            yield pa.record_batch([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()),
                                   pa.array(lines, pa.int32())], names=["key", "doc_id", "line"])

    return docs.mapInArrow(hashed, "key binary, doc_id long, line int")


def _scan(min_docs: int):
    """Stream a sorted partition: rows of lines to drop, and what its edges leave open.

    Rows come by key, then by falling document id, so the first document of a key is the
    one that keeps it. A key at the edge of a partition may go on in the next one. There
    the lines of its first documents are passed on with their key, for a later decision,
    with one row (``line`` null) that counts its documents here.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        out: list[tuple] = []

        def flush() -> pa.RecordBatch:
            columns = list(zip(*out)) or [[]] * 4
            out.clear()
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _ARROW)],
                                   schema=_ARROW)

        first, last = True, None
        for key, run in groupby(rows, key=itemgetter(0)):
            if last and first:
                out.extend(last)
                first = False
            # ``held``: lines of the documents that stay unless more documents follow.
            held: list[tuple] = []
            n_docs, top = 0, None
            for doc_id, lines in groupby(run, key=itemgetter(1)):
                n_docs += 1
                top = doc_id if top is None else top
                if n_docs < min_docs:
                    held.extend((key, doc_id, x[2], None) for x in lines)
                    continue
                if n_docs == min_docs:
                    out.extend((None, *x[1:]) for x in held if x[1] != top)
                    held = [x for x in held if x[1] == top]
                for x in lines:
                    out.append((None, doc_id, x[2], None))
                    if len(out) >= 50_000:
                        yield flush()
            last = [*held, (key, top, None, n_docs)]
            if len(out) >= 50_000:
                yield flush()
        if last:
            out.extend(last)
        yield flush()

    return scan


def lines_to_drop(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``line`` of every line whose key at least ``min_docs`` documents hold,
    except in the largest ``doc_id`` with that key. ``docs`` has ``doc_id`` and ``text``.
    """
    keys = stored(line_keys(docs.where("doc_id is not null"), min_chars), "line-keys")
    # Ranges over both columns: a key that millions of documents hold spans partitions.
    marked = (keys.repartitionByRange("key", F.desc("doc_id"))
              .sortWithinPartitions("key", F.desc("doc_id"), "line")
              .mapInArrow(_scan(min_docs), _OUT))
    marked = stored(marked, "line-marks")
    edges = marked.where("key is not null")
    totals = (edges.where("line is null").groupBy("key")
              .agg(F.sum("n_docs").alias("n"), F.max("doc_id").alias("top")))
    late = (edges.where("line is not null").join(totals, "key")
            .where((F.col("n") >= min_docs) & (F.col("doc_id") != F.col("top"))))
    return (marked.where("key is null").select("doc_id", "line")
            .unionByName(late.select("doc_id", "line")))


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def pack(lines) -> bytes:
        gone = np.zeros(int(max(lines)) + 1, bool)
        gone[lines] = True
        return zlib.compress((~np.packbits(gone)).tobytes())
    return dropped.map(pack)


def keep_bitmaps(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``doc_id``, ``keep``: for each document that loses lines, a zlib-compressed bitmap
    with a bit for each line up to the last one lost (1: kept). Later lines are kept."""
    return (lines_to_drop(docs, min_chars, min_docs).groupBy("doc_id")
            .agg(F.collect_list("line").alias("lines"))
            .select("doc_id", _bitmap("lines").alias("keep")))


def kept_lines(text: str, keep: bytes | None) -> tuple[str, int, int]:
    """Text without the lines that the bitmap drops, number of lines before, and dropped."""
    lines = text.split("\n")
    if keep is None:
        return text, len(lines), 0
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)]
    out = [x for x, bit in zip(lines, bits) if bit] + lines[len(bits):]
    return "\n".join(out), len(lines), len(lines) - len(out)


@F.pandas_udf(StructType().add("text", "string").add("n_lines", "long").add("n_dropped", "long"))
def _cut(text: pd.Series, keep: pd.Series) -> pd.DataFrame:
    rows = [kept_lines(t, k) for t, k in zip(text, keep)]
    return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Remove the lines that at least ``min_docs`` documents share.

    Lines are compared without outer white space and with A-Z in lower case. A shared line
    of at least ``min_chars`` characters stays only in the largest document id that holds
    it; there all its occurrences stay. Returns ``docs`` (struct of all input columns),
    ``text`` (what is left), ``n_lines`` and ``n_dropped``.

    A null text is one empty line. Rows without an id keep all lines and count nowhere.
    Rows that repeat an id count as one document and lose the same line numbers.
    """
    keep = stored(keep_bitmaps(keyed_text(docs, id_col, text_col), min_chars, min_docs), "bitmaps")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.struct("*").alias("docs"))
    text = F.coalesce(F.col("docs")[text_col], F.lit(""))
    # Small bitmaps go to the texts; only a larger table makes the texts move.
    return (rows.join(bounded_broadcast(keep, max_bytes=SENT_BYTES), "doc_id", "left")
            .select("docs", _cut(text, "keep").alias("cut")).select("docs", "cut.*"))
