"""Raw feed files and versioned tables as they are found after real use."""

import csv
import io
import os
from collections import Counter

import pytest

from newsdex.operators import pipeline
from newsdex.operators.gazetteer import GazetteerIndex
from newsdex.sources.feeds import read_article_csv
from newsdex.streaming.jobs import current_postings

from tests.conftest import data_dir

FIELDS = ["title", "field1", "field2", "stamp", "body"]


def csv_rows(text):
    """Records by Python's own reader, cut or filled to five fields, empty ones as None."""
    for record in csv.reader(io.StringIO(text, newline="")):
        if record:
            yield tuple(x or None for x in (record + [""] * 5)[:5])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1", "odd"])
def test_feed_files_read_like_python_reads_them(spark, tmp_path, folder):
    files = spark.read.parquet(os.path.join(data_dir(folder), "feed_files.parquet")).collect()
    for f in files:
        (tmp_path / f"{f.file_id}.csv").write_bytes((f.content or "").encode())
    got = Counter(tuple(r) for r in read_article_csv(spark, str(tmp_path)).select(FIELDS).collect())
    assert got == Counter(r for f in files for r in csv_rows(f.content or ""))


def test_line_breaks_in_bodies_stay_and_repeat_titles(spark, tmp_path):
    # Made-up records that end with a carriage return; only the bodies keep theirs.
    text = 'Titel,,,201601010000,"eins\r\nzwei\n\r\ndrei"\r\n\r\nKurz,,,201601010001,Text\r\nNur,,,201601010002\r\n'
    (tmp_path / "a.csv").write_bytes(text.encode())
    articles = read_article_csv(spark, str(tmp_path))
    assert {tuple(r) for r in articles.select(FIELDS).collect()} == set(csv_rows(text))
    tokens = pipeline.article_tokens(articles)
    assert {(r.stamp[-1], r.n_body_segs) for r in tokens.collect()} == {("0", 4), ("1", 1), ("2", 0)}
