from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsdex.functions.text import body_segments, java_string_hash
from newsdex.functions.stamps import stamp_time
from newsdex.operators.segments import segment, tokenize

from tests import model

SEGMENT_CASES = [
    ("a.b.", ["a", "b"]),
    (".a..b!?", ["", "a", "", "b"]),
    ("...", []),
    ("", [""]),
    ("a. ", ["a", " "]),
    ("a\r\nb\n", ["a\r", "b"]),
    ("Am 3. Mai um 14:50", ["Am 3", " Mai um 14", "50"]),
    ("und/oder", ["undoder"]),
    ("/", [""]),
    (None, []),
]

HASH_CASES = [
    ("", 0), ("Aa", 2112), ("BB", 2112), ("hello", 99162322),
    ("polygenelubricants", -2147483648), ("Ägäis", 184301067),
    ("Größe zählt", 664507671), ("a\U0001F600", 1866116), (None, 0),
]


def test_segments_follow_java_split(spark):
    df = spark.createDataFrame([(i, b) for i, (b, _) in enumerate(SEGMENT_CASES)],
                               "i int, body string")
    got = {r.i: r.s for r in df.select("i", body_segments(F.col("body")).alias("s")).collect()}
    for i, (body, expected) in enumerate(SEGMENT_CASES):
        assert got[i] == expected, body
        assert model.segments(body) == expected, body


def test_java_string_hash(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(HASH_CASES)], "i int, t string")
    got = {r.i: r.h for r in df.select("i", java_string_hash(F.col("t")).alias("h")).collect()}
    for i, (text, expected) in enumerate(HASH_CASES):
        assert got[i] == expected, text
        assert model.java_hash(text) == expected


def test_tokens_match_model(spark):
    # Made-up strings covering hyphens, punctuation, emoji, tabs and odd spacing.
    texts = ["Anna Maria Berg trifft Jonas Weber in der Schweiz",
             "  ab-cd- x.y\t\tZ--z 3,5 km/h a\U0001F600b  ", "", " ", "Nord-Süd-Achse!",
             "x y", "&&&", "e-mail -dash- 2016-03-31"]
    df = spark.createDataFrame([(i, "body", 0, t) for i, t in enumerate(texts)],
                               "article_id long, part string, seg_no int, text string")
    rows = tokenize(df).collect()
    got = Counter((r.article_id, r.tok_no, r.word, r.begin_pos, r.end_pos) for r in rows)
    expected = Counter()
    for i, t in enumerate(texts):
        for n, (w, b, e) in enumerate(model.tokens(t)):
            expected[(i, n, w, b, e)] += 1
    assert got == expected


def test_stamp_time(spark):
    cases = [("201603311450", True), ("201613011200", False), ("20160331145", False),
             ("2016-03-3114", False), ("", False), (None, False), ("201602300000", False),
             ("201602292359", True), ("２０１６０３３１１４５０", False)]
    df = spark.createDataFrame(cases, "s string, ok boolean")
    for r in df.select("s", "ok", stamp_time(F.col("s")).alias("t")).collect():
        assert (r.t is not None) == r.ok, r.s
