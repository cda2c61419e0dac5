"""Declared schemas of every table the index reads or writes. Nothing is inferred."""

from pyspark.sql import types as T

ARTICLES = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("src_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("field1", T.StringType()),
    T.StructField("field2", T.StringType()),
    T.StructField("stamp", T.StringType()),
    T.StructField("body", T.StringType()),
])

# A headerless feed CSV line: title, two unused fields, 12-digit stamp, body.
ARTICLE_CSV = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("field1", T.StringType()),
    T.StructField("field2", T.StringType()),
    T.StructField("stamp", T.StringType()),
    T.StructField("body", T.StringType()),
])

TAGGED_TOKENS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("part", T.StringType()),
    T.StructField("seg_no", T.IntegerType()),
    T.StructField("tok_no", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("begin_pos", T.IntegerType()),
    T.StructField("end_pos", T.IntegerType()),
    T.StructField("label", T.StringType()),
])

GAZETTEER = T.StructType([
    T.StructField("phrase", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

POSTING_LINES = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("src_file", T.StringType()),
])

COUNTRY_FORMS = T.StructType([
    T.StructField("ord", T.LongType()),
    T.StructField("country", T.StringType()),
    T.StructField("forms", T.StringType()),
    T.StructField("extra", T.StringType()),
])

WORD_LEXICON = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("pos", T.StringType()),
    T.StructField("lemma", T.StringType()),
    T.StructField("polarity", T.IntegerType()),
])

PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
])

POSTINGS = T.StructType([
    T.StructField("article_id", T.LongType()),
    T.StructField("seg_no", T.IntegerType()),
    T.StructField("origin", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("title_key", T.IntegerType()),
    T.StructField("stamp", T.StringType()),
])

TABLE_SCHEMAS = {
    "news_articles": ARTICLES,
    "tagged_tokens": TAGGED_TOKENS,
    "gazetteer": GAZETTEER,
    "posting_lines": POSTING_LINES,
    "country_forms": COUNTRY_FORMS,
    "word_lexicon": WORD_LEXICON,
    "pages": PAGES,
}
