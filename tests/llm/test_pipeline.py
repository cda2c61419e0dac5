"""The document pipeline on a small made-up folder of tables."""

import tempfile

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_text_operators import documents, prose


def test_each_stage_drops_what_it_should_and_keeps_the_rest(spark):
    line = "All documents of this archive share this line of text"
    texts = [prose(i, 60) + "\n" + line for i in range(30)]
    texts += [texts[3], prose(90, 40) + " " + prose(500, 30), None, "12345", ""]
    folder = tempfile.mkdtemp(prefix="newsdex-documents-")
    docs = documents(spark, texts)
    docs.write.parquet(f"{folder}/documents.parquet")
    bench = spark.createDataFrame([(1, prose(500, 30))], "item_id long, text string")
    bench.write.parquet(f"{folder}/benchmark.parquet")

    kept, sizes = docs, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder)
        assert kept.columns == docs.columns
        sizes.append({r.doc_id for r in kept.collect()})
    # No language, a near-duplicate, a benchmark passage.
    assert sizes == [set(range(32)), set(range(32)), {*range(30), 31}, set(range(30))]
    assert kept.where(F.col("text").contains(line)).count() == 0
    got = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in got.where(F.size("ids") > 0).collect()} == set(range(30))
    empty = docs.where("doc_id < 0")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, folder).count() == 0
