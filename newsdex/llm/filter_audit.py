"""How the filters of a text collection interact.

Each document gets one bit for each filter that it fails. Documents with the same bits are
counted together, and from these few counts follows what every filter removes at every place
in every order, how much of that another one removes as well, and what good text is lost.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import stored
from newsdex.session import bounded_broadcast

COPY = "E"
_WHITE = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters by letter; each is true for a text that fails it.

    A: under 200 words. B: less than half of the words are different. C: more than 2% capitals
    A-Z. D: holds one of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, _WHITE), "")
    n = F.size(words)
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < 200, "B": 100 * F.size(F.array_distinct(words)) < 50 * n,
            "C": 100 * capitals > 2 * F.length(text), "D": text.rlike(r"[#$%&*|]")}


def later_copies(texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` whose text a row with a smaller ``doc_id`` has as well.

    ``texts`` has ``doc_id``, ``text`` and its ``hash``. Only texts whose hash repeats travel, and
    the copies of a text are reduced to the smallest id before they meet the others. These are
    stored first, so that Spark can split the many copies of one text over several tasks.
    """
    repeated = bounded_broadcast(stored(
        texts.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated"))
    copies = texts.join(repeated, "hash", "left_semi")
    first = stored(copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first_id")), "first")
    a, b = copies.alias("a"), first.alias("b")
    return a.join(b, (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text"))
                  & (F.col("b.first_id") < F.col("a.doc_id")), "left_semi")


def failure_counts(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None,
                   id_col: str = "doc_id", text_col: str = "text",
                   part_col: str = "source") -> DataFrame:
    """``part``, ``bits``, ``n``, ``good``, ``toxic``: documents by the filters that they fail.

    ``failures`` maps letters to conditions on the column ``text`` (by default
    ``text_failures``); the last bit marks copies of a document with a smaller id. Null texts
    count as empty and null parts as the empty string. Rows that repeat an id count each, and
    none is a copy because of the other. A document is good or toxic if any of its labels says so.
    """
    failures = failures or text_failures(F.col("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.xxhash64("text"))
    own = sum(F.when(failed, F.lit(1 << i)).otherwise(0) for i, failed in enumerate(failures.values()))
    row = ["doc_id", "part", "hash"]
    found = texts.select(*row, own.alias("bits"), F.lit(1).alias("n")).unionByName(
        later_copies(texts).select(*row, F.lit(1 << len(failures)).alias("bits"), F.lit(0).alias("n")))
    each = found.groupBy(*row).agg(F.bit_or("bits").alias("bits"), F.sum("n").alias("n"))
    said = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    return each.join(said, "doc_id", "left").groupBy("part", "bits").agg(
        F.sum("n").alias("n"), *[F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("n")).alias(c)
                                 for c in ("good", "toxic")])


def _steps(letters: str) -> list[dict]:
    bit = {c: 1 << i for i, c in enumerate(letters)}
    return [{"filter_order": "".join(order), "step": k + 1, "bit": bit[c],
             "before": sum(bit[x] for x in order[:k])}
            for order in permutations(letters) for k, c in enumerate(order)]


def interactions(counts: DataFrame, letters: str = "ABCD" + COPY) -> DataFrame:
    """A row for each part, order of the filters and step, from the table of ``failure_counts``.

    ``kept`` documents pass all filters up to this one, ``removed`` ones fail it first,
    ``redundant`` ones fail it after another, ``unique_fails`` fail no other. ``good_lost`` and
    ``toxic_lost`` are labelled documents removed here. ``shapley`` adds up what the filter
    removes over all orders: a document that fails k filters is removed by each of them in one
    order of k.
    """
    steps = F.from_json(F.lit(json.dumps(_steps(letters))),
                        "array<struct<filter_order:string,step:int,bit:int,before:int>>")
    table = counts.select("*", F.explode(steps).alias("s")).select("*", "s.*")
    fails = F.col("bits").bitwiseAND(F.col("bit")) != 0
    clear = F.col("bits").bitwiseAND(F.col("before")) == 0
    orders = len(list(permutations(letters)))

    def total(condition: Column, value: Column = F.col("n")) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).cast("long")

    return table.groupBy("part", "filter_order", "step").agg(
        total(clear & ~fails).alias("kept"), total(clear & fails).alias("removed"),
        total(~clear & fails).alias("redundant"),
        total(F.col("bits") == F.col("bit")).alias("unique_fails"),
        total(clear & fails, F.col("good")).alias("good_lost"),
        total(clear & fails, F.col("toxic")).alias("toxic_lost"),
        total(fails, F.col("n") * (orders / F.greatest(F.bit_count("bits"), F.lit(1)))).alias("shapley"))
