from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsdex.plans import index_jobs, analytics_jobs
from newsdex.sources.tables import Tables

from tests import model
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def _tagged(spark, folder):
    t = Tables(spark, data_dir(folder))
    rows = [tuple(r) for r in t.tagged_tokens.select(
        "article_id", "part", "seg_no", "tok_no", "word", "begin_pos", "end_pos", "label").collect()]
    return t, model.tagger_segments(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_articles_mentioning_country_match_model(spark, folder):
    t = Tables(spark, data_dir(folder))
    aliases = model.alias_map([(r.ord, r.country, r.forms) for r in t.country_forms.collect()])
    found = {}
    for r in t.news_articles.collect():
        for seg in model.segments(r.body):
            for w, _, _ in model.tokens(seg):
                for c in set(model.country_hits(w, aliases)):
                    found.setdefault(c, set()).add((r.article_id, r.stamp))
    country = max(sorted(found), key=lambda c: len(found[c]))
    got = {tuple(r) for r in index_jobs.articles_mentioning_country(
        spark, data_dir(folder), country=country).collect()}
    assert got == found[country] and len(got) > 0


def test_strip_markup_edge_cases(spark):
    from newsdex.operators.markup import strip_markup
    # Made-up markup: nested case, unclosed script, comment, entity left as is.
    pages = ["<p>Hallo <b>Welt</b></p>", "<SCRIPT type='x'>var a=1;</script>Text",
             "vor<!-- weg -->nach", "a &amp; b", "<style>x{}</style><scripts>bleibt</scripts>",
             "Anfang <script>nie geschlossen", None]
    df = spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")
    got = {r.page_id: r.text for r in strip_markup(df, "html").collect()}
    assert got == {i: model.strip_markup(h) for i, h in enumerate(pages)}
    assert got[1] == "Text" and got[5] == "Anfang" and got[6] == ""


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sentiment_matches_model(spark, folder):
    t = Tables(spark, data_dir(folder))
    pol = {}
    for r in t.word_lexicon.collect():
        if r.polarity is not None:
            k = r.form.lower()
            pol[k] = min(pol.get(k, r.polarity), r.polarity)
    expected, first = {}, {}
    for r in t.news_articles.collect():
        segs = [("title", 0, r.title or "")] + [("body", i, s) for i, s in
                                                enumerate(model.segments(r.body))]
        first[r.article_id] = (None, None)
        for part, i, text in segs:
            toks = model.tokens(text)
            raw = sum(pol.get(w.lower(), 0) for w, _, _ in toks)
            score = min(4, max(0, 2 + raw))
            expected[(r.article_id, part, i)] = (raw, score)
            if part == "body" and toks and first[r.article_id][0] is None:
                first[r.article_id] = (i, score)
    got = {(r.article_id, r.part, r.seg_no): (r.raw, r.score) for r in
           analytics_jobs.score_segment_sentiment(spark, data_dir(folder)).collect()}
    assert got == expected
    got_first = {r.article_id: (r.first_seg, r.score) for r in
                 analytics_jobs.score_article_sentiment(spark, data_dir(folder)).collect()}
    assert got_first == first


def test_country_suffix_hits_match_model(spark):
    from newsdex.plans import analytics_jobs
    t = Tables(spark, data_dir("sf0.001"))
    aliases = model.alias_map([(r.ord, r.country, r.forms) for r in t.country_forms.collect()])
    entries = model.gazetteer_entries([(r.phrase, r.label) for r in t.gazetteer.collect()])
    lengths = sorted({len(k) for k in entries})
    hits = Counter()
    terms, arts = {}, {}
    for r in t.news_articles.collect():
        found = model.article_mentions(r.title, r.body, entries, lengths)
        for (part, _), ms in found.items():
            if part != "body":
                continue
            for _, _, _, term, _ in ms:
                w = term.lower()
                rules = [("exact", aliases[w])] if w in aliases else [
                    (s, aliases[w[:-len(s)]]) for s in model.SUFFIXES
                    if w.endswith(s) and w[:-len(s)] in aliases]
                for rule, c in rules:
                    hits[(rule, c)] += 1
                    terms.setdefault((rule, c), set()).add(term)
                    arts.setdefault((rule, c), set()).add(r.article_id)
    expected = {k: (v, len(terms[k]), len(arts[k])) for k, v in hits.items()}
    got = {(r.rule, r.country): (r.n_hits, r.n_terms, r.n_articles)
           for r in analytics_jobs.country_suffix_hits(spark, data_dir("sf0.001")).collect()}
    assert got == expected
