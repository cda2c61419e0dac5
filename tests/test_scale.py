"""Plans and stored rows that stay bounded as the input grows."""

import re
from collections import Counter, defaultdict

import pytest

from newsdex import session
from newsdex.operators import gazetteer, pipeline
from newsdex.sources.tables import Tables

from tests.conftest import data_dir


def test_more_input_gives_more_article_partitions(spark, monkeypatch):
    articles = Tables(spark, data_dir("sf0.01")).news_articles
    size = session.input_bytes(articles.select("article_id", "body").where("article_id > 5"))
    assert size == session.input_bytes(articles) > 100_000
    assert session.by_article(articles).rdd.getNumPartitions() == 8
    monkeypatch.setattr(session, "PARTITION_BYTES", size // 40)
    plan = pipeline.article_tokens(articles)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(article_id" in plan and ", 41)" in plan


def test_long_phrases_label_like_short_ones(spark, monkeypatch):
    """The same tags whether phrases are matched whole or in pieces."""
    words = [f"w{i % 7}" for i in range(700)]
    text = " ".join(words[:400]) + " x " + " ".join(words[3:90]) + " w1 w1"
    phrases = [(" ".join(words[3:303]), "LONG"), (" ".join(words[2:22]), "MID"), ("w5 w6", "SHORT"),
               (" ".join(words[:9]), "NINE"), ("w1 w1", "SHORT"), (" ".join(words[:9]), "AAA")]
    table = spark.createDataFrame([(*p, "x") for p in phrases], "phrase string, label string, list_name string")
    articles = spark.createDataFrame([(1, text, "201601010000", text + ". " + text)],
                                     "article_id long, title string, stamp string, body string")
    tokens = pipeline.article_tokens(articles, carry=False)
    split = [(p.split(), label) for p, label in phrases]
    parts = defaultdict(dict)
    for r in tokens.collect():
        parts[r.part, r.seg_no][r.tok_no] = r.word
    expected = Counter()
    for place, at in parts.items():
        line = [at[i] for i in range(len(at))]
        best = [(0, 0, "O")] * len(line)
        for p, label in split:
            for i in range(len(line) - len(p) + 1):
                if line[i:i + len(p)] == p:
                    for j in range(i, i + len(p)):
                        best[j] = min(best[j], (-len(p), i, label))
        expected.update((*place, i, b[2]) for i, b in enumerate(best))
    for limit in (None, 0):
        index = gazetteer.GazetteerIndex(table, max_broadcast_rows=limit)
        got = gazetteer.tag_tokens(tokens, index).select("part", "seg_no", "tok_no", "label")
        assert Counter(map(tuple, got.collect())) == expected
    only_long = gazetteer.GazetteerIndex(table.where("label = 'LONG'"))
    labels = gazetteer.tag_tokens(tokens, only_long).groupBy("label").count().collect()
    assert {r.label for r in labels} == {"LONG", "O"}
