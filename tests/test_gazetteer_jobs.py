from collections import Counter

import pytest

from newsdex.plans import analytics_jobs, index_jobs
from newsdex.sources.tables import Tables

from tests import model
from tests.conftest import data_dir


def _setup(spark, folder):
    t = Tables(spark, data_dir(folder))
    entries = model.gazetteer_entries([(r.phrase, r.label) for r in t.gazetteer.collect()])
    lengths = sorted({len(k) for k in entries})
    arts = t.news_articles.collect()
    return t, entries, lengths, arts


def _segments(r):
    return [("title", 0, r.title or "")] + [("body", i, s) for i, s in
                                            enumerate(model.segments(r.body))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_gazetteer_mentions_chunks_and_title_once(spark, folder):
    t, entries, lengths, arts = _setup(spark, folder)
    mentions, chunks, once = Counter(), [], Counter()
    for r in arts:
        key = model.java_hash(r.title)
        for part, seg_no, text in _segments(r):
            toks = model.tokens(text)
            labels = model.tag([w for w, _, _ in toks], entries, lengths)
            rows = [(i, w, b, e, lab) for i, ((w, b, e), lab) in enumerate(zip(toks, labels))]
            chunked = model.keep_and_chunk(rows)
            for m in model.mentions(chunked):
                mentions[(r.article_id, part, seg_no) + m] += 1
                if part == "title":
                    once[(r.article_id, m[3], m[4], key, r.stamp)] += 1
            sizes = Counter(c[5] for c in chunked)
            firsts = {}
            for c in chunked:
                firsts.setdefault(c[5], (c[1], c[6]))
            for chunk_no, n in sizes.items():
                chunks.append((r.article_id, part, seg_no, chunk_no, n, firsts[chunk_no][1],
                               firsts[chunk_no][0]))
    path = data_dir(folder)
    got = Counter(tuple(x) for x in index_jobs.extract_gazetteer_mentions(spark, path).collect())
    assert got == mentions
    got_once = Counter(tuple(x) for x in index_jobs.title_postings_once(spark, path).collect())
    assert got_once == once
    chunks.sort(key=lambda c: (-c[4], c[0], c[1], c[2], c[3]))
    expected = [(i + 1, *c) for i, c in enumerate(chunks[:20])]
    got_long = [tuple(x) for x in index_jobs.longest_entity_chunks(spark, path)
                .orderBy("rank").collect()]
    assert got_long == expected


def test_countries_never_mentioned(spark):
    path = data_dir("sf0.001")
    t = Tables(spark, path)
    aliases = model.alias_map([(r.ord, r.country, r.forms) for r in t.country_forms.collect()])
    bag = model.postings([(r.article_id, r.title, r.stamp, r.body) for r in t.news_articles.collect()],
                         [(r.phrase, r.label) for r in t.gazetteer.collect()],
                         [(r.ord, r.country, r.forms) for r in t.country_forms.collect()])
    hit = {k[3] for k in bag if k[2] == "country"}
    n_aliases = Counter(aliases.values())
    expected = {c: n for c, n in n_aliases.items() if c not in hit}
    got = {r.country: r.n_aliases for r in analytics_jobs.countries_never_mentioned(spark, path).collect()}
    assert got == expected


def test_country_sentiment_matches_model(spark):
    path = data_dir("sf0.001")
    t = Tables(spark, path)
    arts = t.news_articles.collect()
    bag = model.postings([(r.article_id, r.title, r.stamp, r.body) for r in arts],
                         [(r.phrase, r.label) for r in t.gazetteer.collect()],
                         [(r.ord, r.country, r.forms) for r in t.country_forms.collect()])
    pol = {}
    for r in t.word_lexicon.collect():
        if r.polarity is not None:
            k = r.form.lower()
            pol[k] = min(pol.get(k, r.polarity), r.polarity)
    score = {}
    for r in arts:
        for i, s in enumerate(model.segments(r.body)):
            raw = sum(pol.get(w.lower(), 0) for w, _, _ in model.tokens(s))
            score[(r.article_id, i)] = min(4, max(0, 2 + raw))
    segs = {}
    for k in bag:
        if k[2] == "country":
            segs.setdefault(k[3], set()).add((k[0], k[1]))
    expected = {c: (len(v), sum(score[x] for x in v) / len(v)) for c, v in segs.items()}
    got = {r.country: (r.n_segments, r.mean_score) for r in
           analytics_jobs.country_sentiment(spark, path).collect()}
    assert got.keys() == expected.keys()
    for c in got:
        assert got[c][0] == expected[c][0] and abs(got[c][1] - expected[c][1]) < 1e-9


def test_gazetteer_phrase_coverage_matches_model(spark):
    path = data_dir("sf0.001")
    t = Tables(spark, path)
    rows = t.gazetteer.collect()
    keys = {}
    for r in rows:
        if not r.phrase or not r.label:
            continue
        words = tuple(w for w, _, _ in model.tokens(r.phrase))
        if words:
            keys.setdefault((r.list_name, r.label), set()).add((r.phrase, words))
    occ, arts = Counter(), {}
    all_words = {w for group in keys.values() for _, w in group}
    lengths = sorted({len(w) for w in all_words})
    for a in t.news_articles.collect():
        segs = [a.title or ""] + model.segments(a.body)
        for text in segs:
            toks = [w for w, _, _ in model.tokens(text)]
            for s in range(len(toks)):
                for n in lengths:
                    key = tuple(toks[s:s + n])
                    if len(key) == n and key in all_words:
                        occ[key] += 1
                        arts.setdefault(key, set()).add(a.article_id)
    expected = {}
    for (lst, label), group in keys.items():
        matched = [w for _, w in group if occ[w] > 0]
        expected[(lst, label)] = (len(group), len(matched), sum(occ[w] for _, w in group),
                                  len(set().union(*[arts[w] for w in matched])) if matched else 0)
    got = {(r.list_name, r.label): (r.n_phrases, r.n_matched, r.n_occurrences, r.n_articles)
           for r in analytics_jobs.gazetteer_phrase_coverage(spark, path).collect()}
    assert got == expected


def test_gazetteer_phrase_coverage_gathers_no_articles(spark):
    got = analytics_jobs.gazetteer_phrase_coverage(spark, data_dir("sf0.001"))
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("collect_" in line for line in groups)
