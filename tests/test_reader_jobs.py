"""Related articles, stories, search pages and merged spellings against plain Python."""

import datetime
import math
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from newsdex.operators import pipeline
from newsdex.operators.spellings import merge_spellings
from newsdex.sources.tables import Tables
from tests.conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def news(request, spark):
    """A folder, its current articles and the postings of these that name an entity."""
    path = data_dir(request.param)
    t = Tables(spark, path)
    newest = {}
    for r in t.news_articles.collect():
        key = (r.title or "", r.stamp or "")
        newest[key] = max(newest.get(key, r), r, key=lambda x: (x.fetched_at, x.article_id))
    articles = {r.article_id: r for r in newest.values()}
    rows = pipeline.entity_postings(t.news_articles, t.gazetteer, t.country_forms).collect()
    return path, articles, [r for r in rows if r.article_id in articles and (
        r.origin == "country" or r.origin == "body" and r.label != "O")]


def minute(stamp):
    """The time of a stamp, or None."""
    if stamp is None or len(stamp) != 12 or not (stamp.isascii() and stamp.isdigit()):
        return None
    try:
        return datetime.datetime(*[int(stamp[a:b]) for a, b in ((0, 4), (4, 6), (6, 8), (8, 10), (10, 12))])
    except ValueError:
        return None


def sets_of(hits):
    terms = defaultdict(set)
    for article_id, term in hits:
        terms[article_id].add(term)
    return terms


def check_related(got, terms, top=5):
    count = Counter(t for ts in terms.values() for t in ts)
    weight = {t: math.log(len(terms) / d) ** 2 for t, d in count.items()}
    size = {a: sum(weight[t] for t in ts) for a, ts in terms.items()}
    shown = defaultdict(dict)
    for r in got:
        assert r.rank not in shown[r.article_id]
        shown[r.article_id][r.rank] = r
    for a in terms:
        score = {b: sum(weight[t] for t in terms[a] & terms[b]) / math.sqrt(size[a] * size[b])
                 for b in terms if b != a and size[a] * size[b] > 0}
        best = sorted((s for s in score.values() if s > 0), reverse=True)[:top]
        rows = shown.pop(a, {})
        assert sorted(rows) == list(range(1, len(best) + 1))
        assert len({r.related_id for r in rows.values()}) == len(best)
        for rank, exact in enumerate(best, 1):
            assert rows[rank].score == pytest.approx(score[rows[rank].related_id])
            assert rows[rank].score >= 0.9 * exact
    assert not shown


def story_rows(stamps, terms):
    at = {a: minute(s) for a, s in stamps.items() if minute(s)}
    story = {a: a for a in at}

    def root(a):
        while story[a] != a:
            a = story[a]
        return a

    for a, b in combinations(sorted(at), 2):
        shared = len(terms[a] & terms[b])
        if (abs(at[a] - at[b]) <= datetime.timedelta(hours=48) and shared >= 3
                and 3 * shared >= len(terms[a] | terms[b])):
            low, high = sorted((root(a), root(b)))
            story[high] = low
    groups = defaultdict(list)
    for a in at:
        groups[root(a)].append(stamps[a])
    return Counter((a, root(a), len(groups[root(a)]), min(groups[root(a)]), max(groups[root(a)])) for a in at)


def event_terms(spark):
    """300 articles of one event, each a little different (44,850 pairs, all linked), and one on its own."""
    terms = {i: {"a", "b", "c", "d", f"t{i}"} for i in range(300)} | {300: {"alone"}}
    return spark.createDataFrame([(a, t) for a, ts in terms.items() for t in ts], "article_id long, term string")


def merged(mentions):
    """Spellings joined pair by pair until nothing changes."""
    articles = defaultdict(list)
    for article_id, term in mentions:
        articles[term].append(article_id)
    groups = []
    for term in articles:
        low = term.lower()
        near = [g for g in groups if any(low in (o, o + "s") or o == low + "s" for o in map(str.lower, g))]
        groups = [g for g in groups if g not in near] + [{term}.union(*near)]
    return Counter((min(g, key=lambda t: (-len(set(articles[t])), t)), tuple(sorted(g)),
                    sum(len(articles[t]) for t in g), len({a for t in g for a in articles[t]})) for g in groups)


def entries(df):
    return Counter((r.name, tuple(r.spellings), r.n_mentions, r.n_articles) for r in df.collect())


def test_spellings_connect_through_others(spark):
    rows = [(1, "Kos"), (1, "KOSS"), (2, "Kosss"), (2, "ko"), (3, "Bas"), (4, "Basss"), (4, "BAS"), (5, "s"), (5, "x")]
    df = spark.createDataFrame(rows, "article_id long, term string")
    assert entries(merge_spellings(df)) == merged(rows)
    assert merge_spellings(df.limit(0)).count() == 0
