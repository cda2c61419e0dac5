"""The filter audit against filters that are applied one after another in plain Python."""

import os
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from newsdex.llm import filter_audit, jobs
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost",
           "toxic_lost", "shapley"]


def expected(docs, labels):
    """All rows for (doc_id, text, source) rows and (doc_id, quality, toxic) rows."""
    smallest = {}
    for i, text, _ in docs:
        if i is not None:
            smallest[text or ""] = min(i, smallest.get(text or "", i))
    good, toxic = ({r[0] for r in labels if r[k] == 1 and r[0] is not None} for k in (1, 2))
    parts = defaultdict(list)
    for i, text, source in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {c for c, failed in (
            ("A", len(words) < 200), ("B", 100 * len(set(words)) < 50 * len(words)),
            ("C", 100 * len(re.findall("[A-Z]", text)) > 2 * len(text)),
            ("D", re.search(r"[#$%&*|]", text)), ("E", i is not None and smallest[text] < i)) if failed}
        parts[source or ""].append((fails, i in good, i in toxic))
    out = Counter()
    for part, rows in parts.items():
        shapley, found = Counter(), []
        for order in permutations("ABCDE"):
            left = rows
            for step, c in enumerate(order, 1):
                gone = [r for r in left if c in r[0]]
                left = [r for r in left if c not in r[0]]
                shapley[c] += len(gone)
                found.append((c, (part, "".join(order), step, len(left), len(gone),
                                  sum(c in r[0] for r in rows) - len(gone),
                                  sum(r[0] == {c} for r in rows), sum(r[1] for r in gone),
                                  sum(r[2] for r in gone))))
        out.update((*row, shapley[c]) for c, row in found)
    return out


def bag(df):
    return Counter(tuple(r) for r in df.select(COLUMNS).collect())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_matches_filters_in_turn(spark, folder):
    path = data_dir(folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text", "source")
    labels = spark.read.parquet(os.path.join(path, "labels.parquet")).select("doc_id", "quality", "toxic")
    assert bag(jobs.filter_interactions(spark, path)) == expected(
        [tuple(r) for r in docs.collect()], [tuple(r) for r in labels.collect()])


def test_audit_takes_odd_and_empty_tables(spark):
    long = " ".join(f"word{i}" for i in range(300))
    rows = [(1, long, "a", 0), (2, long, "a", 0), (2, long, "a", 0), (3, long, None, 0), (None, long, "", 0),
            (4, None, None, 0), (5, "", "b", 0), (6, "x " * 100_000, "b", 0), (6, long, "b", 0)]
    said = [(1, 1, 0), (2, 0, 1), (2, 1, None), (None, 1, 1), (4, None, None), (9, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, hash int")
    labels = spark.createDataFrame(said, "doc_id long, quality int, toxic int")
    for some, known in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        counts = filter_audit.failure_counts(some, known)
        assert bag(filter_audit.interactions(counts)) == expected(
            [tuple(r)[:3] for r in some.collect()], [tuple(r) for r in known.collect()])
