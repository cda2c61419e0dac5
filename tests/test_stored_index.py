"""Jobs that read what the index job wrote, and jobs that compare or link its mentions."""

from collections import Counter, defaultdict

import pytest

from newsdex.operators import pipeline
from newsdex.operators.people import link_surnames
from newsdex.plans import index_jobs
from newsdex.sources.feeds import read_country_tsv
from newsdex.sources.tables import Tables

from tests import model
from tests.conftest import data_dir


def bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preview_equals_two_full_runs(spark, tmp_path, folder):
    path = data_dir(folder)
    t = Tables(spark, path)
    for f in spark.read.parquet(f"{path}/country_files.parquet").collect():
        (tmp_path / f"{f.file_id:04d}.tsv").write_bytes((f.content or "").encode())
    new = index_jobs.countries_in_order(read_country_tsv(spark, str(tmp_path)))
    counts = []
    for forms in (t.country_forms, new):
        found = defaultdict(Counter)
        runs = pipeline.entity_postings(t.news_articles, t.gazetteer, forms)
        for r in runs.where("origin = 'country'").select("term", "article_id").collect():
            found[r.term][r.article_id] += 1
        counts.append(found)
    old, after = counts
    got = bag(index_jobs.preview_country_table(spark, path, str(tmp_path)))
    assert got == Counter((c, old[c].total(), after[c].total(), len(set(after[c]) - set(old[c])),
                           len(set(old[c]) - set(after[c]))) for c in {*old, *after})


def linked(articles, gazetteer):
    """Surnames with their full names, by a loop over the tokens of each article."""
    entries = model.gazetteer_entries(gazetteer)
    lengths = sorted({len(k) for k in entries})
    out = Counter()
    for article_id, title, body in articles:
        names = []
        for part, seg_no, text in [("title", 0, title or ""), *[
                ("body", i, s) for i, s in enumerate(model.segments(body))]]:
            toks = model.tokens(text)
            last = None
            for i, ((word, begin, end), label) in enumerate(zip(toks, model.tag([w for w, _, _ in toks], entries, lengths))):
                if label == "PERSON" and last is not None and begin == last + 1:
                    names[-1][1].append(word)
                elif label == "PERSON":
                    names.append(((article_id, part, seg_no, i), [word]))
                last = end if label == "PERSON" else None
        for place, words in names:
            if len(words) == 1:
                full = {" ".join(w) for _, w in names if len(w) > 1 and w[-1] == words[0]}
                out[(*place, words[0], len(full), full.pop() if len(full) == 1 else None)] += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_surnames_mean_the_people_of_their_article(spark, folder):
    t = Tables(spark, data_dir(folder))
    articles = t.news_articles.select("article_id", "title", "body").collect()
    gazetteer = [(r.phrase, r.label) for r in t.gazetteer.collect()]
    assert bag(index_jobs.link_surnames_to_people(spark, data_dir(folder))) == linked(articles, gazetteer)


def test_surnames_before_and_after_their_full_names(spark):
    # Made-up people: two share a surname in one article, one stands in the title.
    people = [("Anna", "PERSON"), ("Bert", "PERSON"), ("Kolm", "PERSON"), ("Rast", "PERSON")]
    rows = [(1, "Kolm", "x", "Anna Kolm kam. Dann Bert Kolm, Kolm und Rast"), (2, "Anna Rast", "x", "Rast kam"),
            (3, None, "x", "Anna  Rast, Rast Kolm Kolm")]
    articles = spark.createDataFrame(rows, "article_id long, title string, stamp string, body string")
    table = spark.createDataFrame([(*p, "x") for p in people], "phrase string, label string, list_name string")
    got = bag(link_surnames(pipeline.tagged_article_tokens(articles, table, carry=False)))
    assert got == linked([(r[0], r[1], r[3]) for r in rows], people)
    assert got[(2, "body", 0, 0, "Rast", 1, "Anna Rast")] == 1 and got[(1, "title", 0, 0, "Kolm", 2, None)] == 1
