import math
import os
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from newsdex.operators.graph import connected_components, pagerank
from newsdex.plans import analytics_jobs
from newsdex.sources.feeds import read_article_csv, read_country_tsv
from newsdex.sources.tables import Tables

from tests import model
from tests.conftest import data_dir


def _python_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}


def test_components_and_pagerank_match_python(spark):
    # Made-up graph: a path, a triangle with a tail, and a separate pair.
    edges = [("a", "b", 1), ("b", "c", 2), ("c", "d", 1), ("d", "e", 5), ("x", "y", 1),
             ("p", "q", 1), ("q", "r", 3), ("r", "p", 1), ("r", "s", 2)]
    df = spark.createDataFrame(edges, "term_a string, term_b string, n_articles long")
    got = {r.node: r.component for r in connected_components(df, "term_a", "term_b").collect()}
    assert got == _python_components([(a, b) for a, b, _ in edges])

    nodes = sorted({n for a, b, _ in edges for n in (a, b)})
    w = defaultdict(dict)
    for a, b, x in edges:
        w[a][b] = x
        w[b][a] = x
    r = {n: 1 / len(nodes) for n in nodes}
    for _ in range(1000):
        new = {v: 0.15 / len(nodes) + 0.85 * sum(r[u] * w[u][v] / sum(w[u].values())
                                                  for u in w[v]) for v in nodes}
        delta = sum(abs(new[n] - r[n]) for n in nodes)
        r = new
        if delta < 1e-12:
            break
    ranks = {row.node: row.rank for row in pagerank(df, "term_a", "term_b", "n_articles").collect()}
    for n in nodes:
        assert math.isclose(ranks[n], r[n], rel_tol=1e-6)


def test_graph_jobs_consistent_with_pairs(spark):
    path = data_dir("sf0.001")
    pairs = [(r.term_a, r.term_b) for r in
             analytics_jobs.entity_cooccurrence_pairs(spark, path).collect()]
    comp = _python_components(pairs)
    sizes = Counter(comp.values())
    got = {r.term: (r.component, r.component_size) for r in
           analytics_jobs.entity_graph_components(spark, path).collect()}
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}


def test_tagger_labels_are_normalised(spark):
    """A made-up article; null and empty labels of a tagger name nothing."""
    from newsdex.operators import pipeline
    article = spark.sql("select 1L article_id, 'Anna' title, '201603311450' stamp, 'Anna Berg kam' body")
    countries = Tables(spark, data_dir("sf0.001")).country_forms

    def count(label):
        def tagger(tokens):
            return tokens.withColumn("label", F.lit(label).cast("string"))
        return pipeline.entity_postings(article, None, countries, tagger=tagger).count()

    assert count(None) == count("") == count("O") == 0
    assert count("PERSON") > 0


def test_graph_of_a_long_path(spark):
    edges = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.component for r in connected_components(edges, "a", "b").collect()} == {0}
    with pytest.raises(RuntimeError):
        pagerank(edges.withColumn("w", F.lit(1.0)), "a", "b", "w", max_rounds=5)


def test_feed_readers(spark):
    folder = tempfile.mkdtemp(prefix="newsdex-feeds-")
    # Made-up feed lines: two identical lines get two distinct ids.
    with open(os.path.join(folder, "feed-20160331-14.csv"), "w", encoding="utf-8") as fh:
        fh.write('Titel A,x,y,201603311450,Erster Satz. Zweiter\n')
        fh.write('Titel A,x,y,201603311450,Erster Satz. Zweiter\n')
        fh.write('"Titel, B",,,201603311451,"Text mit ""Zitat""\nund  Umbruch "\n')
    arts = read_article_csv(spark, os.path.join(folder, "*.csv")).collect()
    assert len(arts) == 3 and len({a.article_id for a in arts}) == 3
    assert {a.title for a in arts} == {"Titel A", "Titel, B"}
    assert 'Text mit "Zitat"\nund  Umbruch ' in {a.body for a in arts}
    tsv = os.path.join(folder, "countries.tsv")
    with open(tsv, "w", encoding="utf-8") as fh:
        fh.write("Country\tPeopleOrAdjective\n")
        fh.write("Xland (Republik)\tder Xländer, xländisch\n")
        fh.write("Yland\tder/die Yländer\textra field\n")
        fh.write("Zland\t–\n")
    rows = read_country_tsv(spark, tsv).orderBy("ord").collect()
    assert [(r.ord, r.country, r.forms) for r in rows] == [
        (1, "Xland (Republik)", "der Xländer, xländisch"), (2, "Yland", "der/die Yländer"),
        (3, "Zland", "–")]


def test_index_plan_has_one_article_exchange_and_no_python(spark):
    spark.catalog.clearCache()
    t = Tables(spark, data_dir("sf0.001"))
    from newsdex.operators import pipeline
    plan = pipeline.entity_postings(t.news_articles, t.gazetteer, t.country_forms) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 1 and "REPARTITION_BY_COL" not in plan
