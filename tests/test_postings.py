from collections import Counter

import pytest

from newsdex.operators import pipeline
from newsdex.sources.tables import Tables

from tests import model
from tests.conftest import data_dir


def _model_bag(t):
    articles = [(r.article_id, r.title, r.stamp, r.body)
                for r in t.news_articles.select("article_id", "title", "stamp", "body").collect()]
    gaz = [(r.phrase, r.label) for r in t.gazetteer.collect()]
    countries = [(r.ord, r.country, r.forms) for r in t.country_forms.collect()]
    return model.postings(articles, gaz, countries)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_entity_postings_match_sequential_model(spark, folder):
    t = Tables(spark, data_dir(folder))
    got = Counter(tuple(r) for r in pipeline.entity_postings(
        t.news_articles, t.gazetteer, t.country_forms).collect())
    expected = _model_bag(t)
    assert sum(got.values()) == sum(expected.values())
    assert got == expected


def test_gazetteer_shuffle_path_equals_broadcast_path(spark):
    from newsdex.operators.gazetteer import GazetteerIndex, tag_tokens
    t = Tables(spark, data_dir("sf0.001"))
    tokens = pipeline.article_tokens(t.news_articles, carry=False)
    small = GazetteerIndex(t.gazetteer)
    large = GazetteerIndex(t.gazetteer, max_broadcast_rows=0)
    assert small.broadcastable and not large.broadcastable
    a = Counter(tuple(r) for r in tag_tokens(tokens, small).collect())
    b = Counter(tuple(r) for r in tag_tokens(tokens, large).select(*tokens.columns, "label").collect())
    assert a == b
