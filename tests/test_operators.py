"""Small made-up rows for the building blocks (all names and words here are invented)."""

from pathlib import Path

from pyspark.sql import functions as F

from newsdex.operators import pipeline
from newsdex.operators.aliases import (
    alias_pairs, build_aliases, canonical_name, country_words, match_countries, match_exact, match_suffix,
)
from newsdex.operators.graph import connected_components, contracted, pagerank
from newsdex.operators.lists import join_words, merge_lists
from newsdex.operators.mentions import genitive_variants
from newsdex.operators.postings import format_postings, with_title_key
from newsdex.operators.segments import (
    empty_articles, filter_prefix, likely_tokens, segment_words, tokenize,
)
from newsdex.plans.analytics_jobs import cooccurrence, numbered_pairs
from newsdex.session import checkpoint_root

COUNTRIES = [(1, "Xland", "der Xländer, xländisch", None),
             (2, "Nord Yland (Republik)", "der/die Yländer, nord-yländisch", "extra"),
             (3, "Zland", None, None), (4, None, "der Waise", None), (5, "Wland", "–", None)]
SCHEMA = "ord long, country string, forms string, extra string"


def test_join_and_merge_lists(spark):
    df = spark.createDataFrame([(["a", "b"], ["x"]), ([], []), (["c"], ["c", "d"])],
                               "w array<string>, v array<string>")
    got = [(r.text, r.merged) for r in merge_lists(join_words(df, "w"), "w", "v").collect()]
    assert got == [(" a b", ["a", "b", "x"]), ("", []), (" c", ["c", "c", "d"])]


def test_aliases_and_matches(spark):
    src = spark.createDataFrame(COUNTRIES, SCHEMA)
    aliases = {r.alias: r.country for r in build_aliases(src).collect()}
    assert aliases["xländer"] == "Xland" and aliases["nordyland"] == "NordYland"
    assert aliases["nord"] == "NordYland" and aliases["yländisch"] == "NordYland"
    assert aliases["–"] == "Wland" and "waise" not in aliases and "der" not in aliases
    strict = [r.country for r in spark.createDataFrame([("Ab-c1 (x) d",)], "country string")
              .select(canonical_name(F.col("country"), letters_only=True).alias("country")).collect()]
    assert strict == ["Abcd"]
    m = spark.createDataFrame([(1, "Xländer"), (2, "Xländern"), (3, "Xlandes"), (4, "Yländer")],
                              "id int, term string")
    exact = {(r.id, r.country) for r in match_exact(m, build_aliases(src)).collect()}
    assert exact == {(1, "Xland"), (4, "NordYland")}
    stems = sorted((r.id, r.country) for r in match_suffix(m, build_aliases(src)).collect())
    assert stems == [(3, "Xland")]


def test_variants_keys_formats_and_filters(spark):
    df = spark.createDataFrame([("Paris",), ("Libyens",), ("as",), ("S",)], "term string")
    got = sorted((r.term, r.is_variant) for r in genitive_variants(df).collect())
    assert got == [("Libyen", True), ("Libyens", False), ("Pari", True), ("Paris", False),
                   ("S", False), ("as", False)]
    keys = {r.title: r.title_key for r in with_title_key(spark.createDataFrame(
        [("Aa",), ("hello",), (None,)], "title string")).collect()}
    assert keys == {"Aa": 2112, "hello": 99162322, None: 0}
    p = spark.createDataFrame([("a&&b", -3, None), ("Nord x", 5, "201603311450")],
                              "term string, title_key int, stamp string")
    assert [r.value for r in format_postings(p).collect()] == ["a&&b&&-3&&",
                                                                "Nord x&&5&&201603311450"]
    assert [r.term for r in filter_prefix(p, "term", "Nord").collect()] == ["Nord x"]
    arts = spark.createDataFrame([(1, "t", None), (2, "u", ""), (3, "v", " "), (4, None, "...")],
                                 "article_id long, title string, body string")
    assert sorted(r.article_id for r in empty_articles(arts).collect()) == [1, 2]


def test_versioned_folder_replays_supersede_and_uncommitted_rows_are_ignored(spark, tmp_path):
    from newsdex.sources.versioned import VersionedFolder
    table = VersionedFolder(spark, str(tmp_path / "t"))
    assert table.latest_key() is None
    table.write(1, spark.createDataFrame([(1,)], "x int"))
    table.write(1, spark.createDataFrame([(2,)], "x int"))
    # A write that stopped before its commit marker: rows present, never read.
    spark.createDataFrame([(9,)], "x int").write.parquet(str(tmp_path / "t" / "data" / "k=2" / "a=x"))
    assert table.keys() == [1]
    assert [r.x for r in table.read(1).collect()] == [2]


def test_mentions_need_only_capitalised_and_known_words(spark):
    body = ("gestern traf Anna von Berg Maier,Otto Kurz und Karl. Bund der Alten Eichen tagt,Anna von "
            "Berg Ost\nanna Von Berg, Eichen")
    articles = spark.createDataFrame([(1, "Anna von Berg Nord", None, body)],
                                     "article_id long, title string, stamp string, body string")
    gazetteer = spark.createDataFrame(
        [("Anna von Berg", "PERSON"), ("Bund der Alten Eichen", "ORGANIZATION"), ("Otto", "PERSON"),
         ("tagt", "MISC")], "phrase string, label string")
    likely = pipeline.likely_tagged_tokens(articles, gazetteer)
    words = {r["word"] for r in likely.select("word").collect()}
    assert words.isdisjoint({"gestern", "traf", "und", ",", "anna"}) and {"von", "der", "tagt"} <= words
    every = pipeline.extract_mentions(pipeline.tagged_article_tokens(articles, gazetteer))
    got = pipeline.extract_mentions(likely)
    assert got.count() > 20 and sorted(got.collect()) == sorted(every.collect())


def test_contracted_graph_keeps_nodes_and_components(spark):
    dense = [(i, j) for i in range(10, 40) for j in range(i + 1, 40)]
    chain = [(100 - i, 101 - i) for i in range(9)] + [(95, 200), (1, 300), (300, 301)]
    edges = spark.createDataFrame(dense + chain, "a long, b long")
    fewer = contracted(edges, "a", "b")
    assert fewer.count() < 60
    want = sorted(connected_components(edges, "a", "b").collect())
    assert sorted(connected_components(fewer, "a", "b").collect()) == want


def test_pairs_of_terms_are_counted_by_number(spark):
    rows = [(1, "b"), (1, "a"), (1, "Z"), (2, "a"), (2, "b"), (3, "Z"), (3, "c")]
    terms = spark.createDataFrame(rows, "article_id long, term string")
    names, pairs = numbered_pairs(terms, 2)
    assert dict(pairs.dtypes) == {"a": "bigint", "b": "bigint", "n_articles": "bigint"}
    assert {r["term"] for r in names.collect()} == {"a", "b", "Z"} and pairs.count() == 1
    assert [tuple(r) for r in cooccurrence(terms, 2).collect()] == [("a", "b", 2)]
    assert sorted(map(tuple, cooccurrence(terms).collect())) == [
        ("Z", "a", 1), ("Z", "b", 1), ("Z", "c", 1), ("a", "b", 2)]


def test_pagerank_does_not_copy_the_edges(spark):
    ids = spark.range(300)
    edges = ids.select(F.col("id").alias("a")).join(ids.select(F.col("id").alias("b")), F.expr("a < b"))
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    before = set(root.rglob("*"))
    ranks = pagerank(edges.withColumn("w", F.lit(1)), "a", "b", "w").collect()
    assert len(ranks) == 300 and all(abs(r["rank"] - 1 / 300) < 1e-9 for r in ranks)
    assert sum(f.stat().st_size for f in set(root.rglob("*")) - before if f.is_file()) < 1_000_000


def test_texts_are_scanned_once(spark):
    """Splitting a text into tokens is the costly step, so no plan may repeat it."""
    segments = spark.createDataFrame([(1, "body", 0, "Anna Berg kam"), (1, "body", 1, " ")],
                                     "article_id long, part string, seg_no int, text string")
    known = spark.createDataFrame([("Anna",)], "known string")
    for tokens in (tokenize(segments), segment_words(segments), likely_tokens(segments, known, 2)):
        plan = tokens._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("regexp_extract_all(text") == 1
    assert [r.word for r in tokenize(segments).collect()] == ["Anna", "Berg", "kam"]
    likely = likely_tokens(segments, known, 2).orderBy("tok_no").collect()
    assert [(r.word, r.near, r._next) for r in likely] == [
        ("Anna", None, ["Anna", "Berg"]), ("Berg", 0, ["Berg", "kam"])]


def test_country_words_hit_like_stripped_words(spark):
    aliases = spark.createDataFrame([("nor", "Nor"), ("nore", "Norea"), ("norer", "Norland"), ("", "Leer")],
                                    "alias string, country string")
    words = spark.createDataFrame([(w,) for w in ("nor", "nore", "norer", "norern", "norers", "nores", "er", "x")],
                                  "term string")
    hits = match_countries(words, "term", aliases).select("term", "country").collect()
    table = country_words(aliases)
    found = (words.join(table, words.term == table._word)
             .select("term", F.explode("countries").alias("country")).collect())
    assert sorted(map(tuple, found)) == sorted(map(tuple, hits))
