"""Near-duplicate documents by circulant MinHash.

One permutation places the word shingles of a document on a circle; a second one, shifted
by one place for each coordinate, gives all coordinates of the signature. Documents that
agree in a band of coordinates are candidates, and the exact similarity of their shingle
sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import keyed_text, stored
from newsdex.llm.words import SHINGLE, mix, shingle_sets
from newsdex.operators.graph import connected_components
from newsdex.session import bounded_broadcast

# 24 bands of 5: a pair at 0.85 is missed by all bands once in 10^6 times.
BANDS, ROWS = 24, 5
CIRCLE = 1 << 20
# Bits in which two sets are compared before their texts are.
PARITY_BITS = 1024
_FACTORS = np.uint64(0x9E3779B97F4A7C15) ** np.arange(1, ROWS + 1, dtype=np.uint64)


@lru_cache(maxsize=1)
def _shifts() -> np.ndarray:
    """Row ``p`` has the values that all coordinates see at place ``p`` of the circle."""
    n = BANDS * ROWS
    ring = np.random.default_rng(7).permutation(CIRCLE).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ring, ring[:n - 1]]), n)


def signature(shingles: np.ndarray) -> np.ndarray:
    """All MinHash coordinates of a non-empty shingle set."""
    places = (mix(shingles + np.uint64(11)) & np.uint64(CIRCLE - 1)).astype(np.int64)
    out = np.full(BANDS * ROWS, CIRCLE, np.uint32)
    for i in range(0, len(places), 2048):
        np.minimum(out, _shifts()[places[i:i + 2048]].min(axis=0), out=out)
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different between bands."""
    rows = coordinates.astype(np.uint64).reshape(BANDS, ROWS)
    return mix((rows * _FACTORS).sum(axis=1) + mix(np.arange(BANDS, dtype=np.uint64))
               ).astype(np.int64)


def parity(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITY_BITS`` parts of the hash range, whether it has an odd number of
    the shingles, packed into 64-bit values.

    Two sets differ in at least as many shingles as their parities do in bits.
    """
    parts = (shingles % np.uint64(PARITY_BITS)).astype(np.int64)
    return np.packbits(np.bincount(parts, minlength=PARITY_BITS) & 1).view(np.int64)


def sketches(texts: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``content`` (digest of the shingle set), ``bands`` and
    ``parity``.

    The last three are null for a text without words.
    """

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch["text"], size)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(map(len, sets), pa.int64()),
                 pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None
                           for s in sets], pa.binary()),
                 pa.array([band_keys(signature(s)) if len(s) else None for s in sets],
                          pa.list_(pa.int64())),
                 pa.array([parity(s) if len(s) else None for s in sets], pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "content", "bands", "parity"])

    return texts.mapInArrow(sketch, "doc_id long, n_shingles long, content binary, "
                                    "bands array<long>, parity array<long>")


def confirm(pairs: DataFrame, texts: DataFrame, percent: int, size: int = SHINGLE) -> DataFrame:
    """The pairs ``a``, ``b`` whose shingle sets have the similarity ``percent`` or more."""
    pairs = stored(pairs, "pairs")
    wanted = bounded_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
                               .distinct())
    texts = texts.join(wanted, "doc_id", "left_semi")
    both = (pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a"))

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["a"].to_numpy(zero_copy_only=False)
            # Rows of one ``a`` follow each other: its set is made once.
            new = np.flatnonzero(np.concatenate([[True], ids[1:] != ids[:-1]])) if len(ids) else []
            sets_a = shingle_sets(batch["text_a"].take(pa.array(new, pa.int64())), size)
            which = np.searchsorted(new, np.arange(len(ids)), "right") - 1
            keep = []
            for k, b in zip(which, shingle_sets(batch["text_b"], size)):
                a = sets_a[k]
                if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
                    keep.append(False)
                    continue
                merged = np.sort(np.concatenate([a, b]), kind="stable")
                common = int((merged[1:] == merged[:-1]).sum())
                keep.append(common > 0 and 100 * common >= percent * (len(merged) - common))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(
                pa.array(keep, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(check, "a long, b long")


def split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """The ``members`` of those buckets that are not all in the group of their leader ``a``.

    Adds ``part``, the group of the member, and ``home``, the one of the leader.
    """
    member = (members.withColumnRenamed("a", "leader")
              .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .withColumn("part", F.coalesce("component", "doc_id")).drop("component"))
    home = member.where("leader = doc_id").select("band", F.col("part").alias("home"))
    member = member.join(home, "band")
    return member.join(member.where("part <> home").select("band").distinct(), "band", "left_semi")


def lone_shingles(texts: DataFrame, ids: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id`` and ``lone``: how many shingles of a document no other one of ``ids`` has."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, shingles in zip(batch["doc_id"], shingle_sets(batch["text"], size)):
                yield pa.record_batch([pa.repeat(doc_id, len(shingles)),
                                       pa.array(shingles.view(np.int64))],
                                      names=["doc_id", "shingle"])

    return (texts.join(ids, "doc_id", "left_semi").select("doc_id", "text")
            .mapInArrow(spread, "doc_id long, shingle long")
            .groupBy("shingle").agg(F.max("doc_id").alias("doc_id"), F.count("*").alias("n"))
            .where("n = 1").groupBy("doc_id").agg(F.count("*").alias("lone")))


def possible_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of a bucket, one of them outside the group of the leader, that may
    still be linked.

    A pair shares at most the smaller of its two ``common`` counts, and differs in at least as
    many shingles as the ``parity`` values do in bits. Both bound its similarity. Members that
    no partner of the bucket can be similar enough to go first.
    """
    def enough(common: Column, total: Column) -> Column:
        return (100 + percent) * common >= percent * total

    least = members.groupBy("band").agg(F.min("n").alias("least"))
    members = stored(members.join(least, "band")
                     .where(enough(F.col("common"), F.col("n") + F.col("least"))), "possible")
    x = members.where("part <> home").select(
        "band", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "part", "n", "common", "parity")])
    total = F.col("n") + F.col("x_n")
    differ = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("x_parity")[i]))
                 for i in range(PARITY_BITS // 64))
    alike = (100 + percent) * (total - differ) >= 2 * percent * total
    return (members.join(x, "band").where("part <> x_part")
            .where(enough(F.least("common", "x_common"), total))
            .where(F.coalesce(alike, F.lit(True)))
            .select(F.least("x_doc_id", "doc_id").alias("a"),
                    F.greatest("x_doc_id", "doc_id").alias("b")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, size: int = SHINGLE) -> DataFrame:
    """Group documents that near-duplicate links connect.

    Two documents are linked if their sets of ``size``-word shingles (A-Z in lower case)
    have a Jaccard similarity of ``percent`` / 100 or more. Returns a row for each row of
    ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to. A text with fewer words has its whole sequence as its only shingle. Null and
    empty texts are linked with nothing. Rows without an id stay alone, with a null
    component. Of rows that repeat an id, each is judged by its own text.

    Equal shingle sets are merged first, so copies cost one row each. In every band, each
    document is compared with the smallest id of its bucket, and where that leaves members
    apart, with the one that has the most in common with others. That connects nearly all of
    a large bucket with few comparisons. Members that are still apart are compared with all
    others of the bucket outside their group, but for pairs whose counts and parities rule a
    link out. So no link between candidates is lost.
    """
    texts = keyed_text(docs, id_col, text_col)
    table = stored(sketches(texts, size), "sketches")
    known = table.where("content is not null and doc_id is not null")
    sets = known.groupBy("content").agg(F.min("doc_id").alias("first"))
    first = known.join(sets, "content").where("doc_id = first")
    buckets = stored(first.select(F.explode("bands").alias("band"), "doc_id").distinct(), "buckets")

    leaders = buckets.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n"))
    leaders = leaders.where("n > 1").drop("n")
    pairs = (buckets.join(leaders, "band").where("a <> doc_id")
             .select("a", F.col("doc_id").alias("b")).distinct())
    links = stored(confirm(pairs, texts, percent, size), "links")
    groups = connected_components(links, "a", "b")

    split = stored(split_buckets(buckets.join(leaders, "band"), groups), "split")
    if not split.isEmpty():
        apart = bounded_broadcast(split.select("doc_id").distinct())
        sizes = first.join(apart, "doc_id", "left_semi").groupBy("doc_id").agg(
            F.min("n_shingles").alias("n"), F.count("*").alias("rows"),
            F.max("n_shingles").alias("most"), F.min("parity").alias("parity"))
        lone = lone_shingles(texts, apart, size)
        # Rows that share an id are not told apart here, so all their shingles may be common
        # and their parity is unknown.
        common = F.when(F.col("rows") == 1, F.col("n") - F.coalesce("lone", F.lit(0))).otherwise(
            F.col("most")).alias("common")
        split = stored(split.join(sizes, "doc_id").join(lone, "doc_id", "left")
                       .select("band", "leader", "doc_id", "part", "n", common,
                               F.when(F.col("rows") == 1, F.col("parity")).alias("parity")),
                       "members")
        centres = split.groupBy("band").agg(F.max_by(
            F.struct("doc_id", "part"), F.struct(F.col("common") / F.col("n"), "doc_id")).alias("centre"))
        tried = (split.join(centres, "band").where("part <> centre.part")
                 .select(F.least("doc_id", "centre.doc_id").alias("a"),
                         F.greatest("doc_id", "centre.doc_id").alias("b")).distinct())
        links = links.unionByName(stored(confirm(tried, texts, percent, size), "centre-links"))
        groups = connected_components(links, "a", "b")

        rest = possible_pairs(split_buckets(split.drop("part").withColumnRenamed("leader", "a"),
                                            groups), percent)
        more = stored(confirm(rest, texts, percent, size), "more-links")
        if not more.isEmpty():
            groups = connected_components(links.unionByName(more), "a", "b")

    named = (sets.join(groups.withColumnRenamed("node", "first"), "first", "left")
             .select("content", F.coalesce("component", "first").alias("component")))
    return (table.join(named, "content", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
                    .alias("component_id")))
