"""Secrets in texts, told from copied examples by who else has them.

A value that many owners hold is an example from a manual or a template. One that belongs
to a single owner looks live. The corpus decides: candidates are hashed, and distinct
repositories and owners are counted for each hash.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text, stored

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "opaque")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
_ASSIGN_WORDS = (b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
# Unnamed values: long, of mixed letters and digits, and close to random.
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{24,}")
MIN_BITS = 3.5
# A value that this many owners hold is an example.
EXAMPLE_OWNERS = 3

_SPAN = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32()),
                   ("value", pa.binary())])


def _bits(value: str) -> float:
    counts = Counter(value).values()
    return -sum(n / len(value) * math.log2(n / len(value)) for n in counts)


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(kind number, start, end, value) of all candidates, by start and kind."""
    found = []
    lower = text.encode().lower()
    if any(word in lower for word in _ASSIGN_WORDS):
        found += [(0, m.start(), m.end(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(1, m.start(), m.end(), m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(2, m.start(), m.end(), m[0]) for m in _HEX.finditer(text)]
    named = [(start, end) for _, start, end, _ in found]
    for m in _OPAQUE.finditer(text):
        if (re.search("[A-Z]", m[0]) and re.search("[a-z]", m[0]) and _bits(m[0]) >= MIN_BITS
                and not any(a < m.end() and m.start() < b for a, b in named)):
            found.append((3, m.start(), m.end(), m[0]))
    return sorted(found, key=lambda x: (x[1], x[0]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans = [[{"kind": k, "start": a, "end": b,
                   "value": blake2b(v.encode(), digest_size=16).digest()}
                  for k, a, b, v in candidates(t)] for t in batch["text"].to_pylist()]
        yield pa.record_batch([batch["doc_id"], batch["repo"], batch["owner"],
                               pa.array(spans, pa.list_(_SPAN))],
                              names=["doc_id", "repo", "owner", "spans"])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repo_col: str = "doc_id", owner_col: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``doc_id`` and ``secrets``: for each row of ``docs``, its candidate spans.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``n_repos`` and
    ``n_owners`` that hold the same value, and ``live``: fewer than ``example_owners`` do.
    Spans of the kind ``opaque`` (values without a telling name) are given only if live.
    Null and empty texts have none. A null owner or repository is not counted.
    """
    texts = keyed_text(docs, id_col, text_col, F.col(repo_col).cast("string").alias("repo"),
                       F.col(owner_col).cast("string").alias("owner"))
    found = stored(texts.mapInArrow(
        _scan, "doc_id long, repo string, owner string, "
        "spans array<struct<kind:int,start:int,end:int,value:binary>>")
        .withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = found.select("row", "repo", "owner", F.explode("spans").alias("s"))
    # Distinct owners first, then counts: a value in millions of documents stays spread out.
    counts = (each.groupBy("s.value").agg(F.count_distinct("owner").alias("n_owners"),
                                          F.approx_count_distinct("repo").alias("n_repos")))
    live = F.col("n_owners") < example_owners
    span = F.struct(F.col("s.start").alias("start"), F.col("s.kind").alias("order"),
                    F.element_at(F.array(*map(F.lit, KINDS)), F.col("s.kind") + 1).alias("kind"),
                    F.col("s.end").alias("end"), "n_repos", "n_owners", live.alias("live"))
    kept = (each.withColumn("value", F.col("s.value")).join(counts, "value")
            .where(live | (F.col("s.kind") != KINDS.index("opaque")))
            .groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("secrets")))
    return (found.select("row", "doc_id").join(kept, "row", "left")
            .select("doc_id", F.coalesce("secrets", F.array().cast(kept.schema["secrets"].dataType))
                    .alias("secrets")))
