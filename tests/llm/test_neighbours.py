"""Quality by similar labelled texts, on held-out documents and against all pairs."""

import os

import numpy as np
from pyspark.sql import functions as F

from newsdex.llm import jobs, neighbours
from tests.conftest import data_dir


def test_held_out_documents_are_judged_right(spark):
    path = data_dir("sf0.1")
    labels = spark.read.parquet(os.path.join(path, "labels.parquet"))
    scores = jobs.predicted_quality(spark, path)
    rows = scores.where("held_out").join(labels, "doc_id").collect()
    bad, good = ([r.predicted for r in rows if r.quality == k] for k in (0, 1))
    assert len(bad) > 50 and np.mean(bad) < 0.05 and np.mean(good) > 0.98


def test_votes_match_all_pairs():
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["a", "bb", "Ccc", "d!", "e", "f9"], 30)) for _ in range(60)]
    vectors = np.stack([neighbours.term_vector(t) for t in texts])
    voters = neighbours.Voters(vectors[:40], np.arange(40) % 2, rank=8)
    latent = vectors @ voters.basis
    for row, got in zip(latent[40:], voters.vote(vectors[40:], 5)):
        alike = [(row @ x / np.linalg.norm(row) / np.linalg.norm(x), i % 2) for i, x in enumerate(latent[:40])]
        near = sorted(alike, reverse=True)[:5]
        assert abs(got - sum(s * label for s, label in near) / sum(s for s, _ in near)) < 1e-4


def test_scores_take_odd_and_empty_tables(spark):
    rows = [(1, "good words stand here", "x"), (1, None, "x"), (2, "", "x"), (None, "bad ### bad ###", "x"),
            (4, "bad ### bad ### bad", "x"), (5, "many words " * 50_000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string")
    labels = spark.createDataFrame([(1, 1), (1, 1), (4, 0), (2, 0), (5, None), (None, 1)],
                                   "doc_id long, mark int")
    voters = neighbours.learn_voters(docs, labels, "mark")
    assert len(voters.labels) == 2
    got = neighbours.score_texts(docs, voters).collect()
    assert len(got) == 6 and all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in got if r.doc_id == 2} == {0.5}
    assert neighbours.score_texts(docs.limit(0), voters).count() == 0
    assert neighbours.learn_voters(docs, labels.limit(0), "mark") is None
    unknown = neighbours.score_texts(docs, None)
    assert unknown.where(F.col("score") == 0.5).count() == 6
