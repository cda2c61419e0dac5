"""The weighted draw of documents against a plain-Python version."""

import math
import os
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from newsdex.llm import importance, jobs
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def expected(docs, target, percent=25, min_words=20):
    """doc_id, n_features, weight, score, rank of each (doc_id, text)."""
    rows = [(i, *features(t)) for i, t in docs]
    source = Counter(b for r in rows for b in r[2])
    wanted = Counter(b for t in target for b in features(t)[1])
    n, m = source.total() + 10000, wanted.total() + 10000
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * n / ((source[b] + 1) * m))) for b in range(10000)]
    scored = []
    for i, words, found in rows:
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        scored.append((words >= min_words, i, len(found), weight, weight + noise))
    fit = sorted((r for r in scored if r[0]), key=lambda r: (-r[4], r[1] is not None, r[1] or 0))
    drawn = percent * len(fit) // 100
    ranks = [*range(1, drawn + 1), *[None] * (len(fit) - drawn)]
    return Counter([(*r[1:], k) for r, k in zip(fit, ranks)]
                   + [(*r[1:], None) for r in scored if not r[0]])


def test_checksums_of_pairs_follow_from_their_words():
    words = [b"", b"a", b"the", "é".encode() * 9, b"x" * 255, b"y" * 256, b"z" * 70_000, b"w" * (1 << 17)]
    pairs = [(a, b) for a in words for b in words]
    left = np.array([importance.payload(a) for a, _ in pairs])
    right = np.array([importance.payload(b) for _, b in pairs])
    got = importance.joined_checksums(left, right).tolist()
    assert got == [zlib.crc32(a + b" " + b) for a, b in pairs]


@pytest.mark.parametrize("known", [[], [b"the"], [b"the", b"a", b"river", "é".encode()]])
def test_scans_find_all_words(monkeypatch, known):
    monkeypatch.setattr(importance, "BLOCK", 16)
    texts = [None, "", "The river the  a", "--", "é a1-b " * 20, "longerthanablockofbytes the", "end"]
    payloads, first = importance.WordScanner(known).scan(texts)
    for text, lo, hi in zip(texts, first, first[1:]):
        words = WORD.findall((text or "").lower())
        assert payloads[lo:hi].tolist() == [importance.payload(w.encode()) for w in words]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_draw_matches_plain_python(spark, folder):
    path = data_dir(folder)
    docs = spark.read.parquet(os.path.join(path, "documents.parquet")).select("doc_id", "text").collect()
    target = spark.read.parquet(os.path.join(path, "benchmark.parquet")).select("text").collect()
    got = Counter(map(tuple, jobs.drawn_documents(spark, path).collect()))
    assert got == expected([tuple(r) for r in docs], [r.text for r in target])


def test_draw_takes_odd_and_empty_tables(spark):
    schema = "doc_id long, text string, rank string, part int"
    rows = [(None, "word " * 30, "", 1), (None, None, "", 1), (3, "ö " * 25, "", 1), (3, "ö " * 25, "", 1),
            (4, "", "", 1), (5, "many words here " * 20_000, None, None)]
    docs = spark.createDataFrame(rows, schema)
    for table, target in ((docs, docs.limit(0)), (docs, docs), (docs.limit(0), docs)):
        found = [r[:2] for r in table.collect()], [r.text for r in target.collect()]
        got = importance.resample(table, target, percent=60)
        assert Counter(map(tuple, got.drop("n_words").collect())) == expected(*found, percent=60)
