"""Text preparation operators against direct computations on small made-up documents."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsdex.llm import (byte_bpe, decontaminate, disclosure, language_id, line_dedup,
                         minhash, perplexity, secret_scan, substring_dedup)
from newsdex.llm.batches import tokenizer_file
from newsdex.llm.words import NOT_ALPHANUMERIC, word_hashes

SCHEMA = "doc_id long, text string, lang string, source string, row string, key string, n int"
WORDS = "the of and river stone small house green walks under bright ancient copper valley".split()


def documents(spark, texts, **more):
    """Documents with the given texts, and columns with names that operators use themselves."""
    rows = [(i, t, more.get("lang", "en"), f"s{i % 5}", "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "ly", "ish", "er"]) for _ in range(n))


ODD = [None, "", " \n\t", "a", "é" * 50, prose(1, 3000), "x " * 2000, "same line of some length\n" * 3]


def test_shared_lines_stay_in_the_largest_id_only(spark):
    common = "  A line that MANY documents share "
    texts = [f"{common}\nown {i}" for i in range(40)] + ["only in two documents, so it stays"] * 2
    got = {r.docs.doc_id: (r.text, r.n_dropped)
           for r in line_dedup.drop_shared_lines(documents(spark, texts)).collect()}
    assert got[0] == ("own 0", 1) and got[39] == (texts[39], 0) and got[41] == (texts[41], 0)


def test_suffix_array_sorts_all_suffixes():
    for seed in range(20):
        text = np.random.default_rng(seed).integers(97, 97 + 1 + seed % 4, 300).astype(np.uint8)
        data = text.tobytes()
        assert substring_dedup.suffix_array(text, 300).tolist() == sorted(
            range(len(data)), key=lambda i: data[i:])


@pytest.mark.parametrize("group", [1000, 2, 1])
def test_repeated_bytes_match_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(substring_dedup, "MAX_GROUP", group)
    length = 100
    shared = prose(3, 40)
    texts = [prose(10, 30) + shared + prose(11, 30), shared[:250] + prose(12, 50), prose(13, 99),
             prose(13, 99), "ab" * 200, prose(14, 9) + shared[30:], "é" * 80, None]
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    rows = substring_dedup.drop_repeated(documents(spark, texts), length=length).collect()
    for r in rows:
        text = data[r.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i:i + length]] > 1:
                gone[i:i + length] = True
        assert bytes(r.kept) == np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert r.n_removed == gone.sum()


def test_repeated_bytes_stay_right_when_files_are_split_anew(spark, monkeypatch, tmp_path):
    """Each job sees other splits, as when executors join or leave between them."""
    shared, length = prose(3, 40), 100
    texts = [prose(100 + i, 20 + i) + (shared if i % 7 == 0 else "") for i in range(60)]
    documents(spark, texts).repartition(6).write.parquet(str(tmp_path / "docs"))
    splits = iter(range(1, 100))
    store = substring_dedup.stored

    def stored(df, name):
        out = store(df, name)
        spark.conf.set("spark.sql.files.minPartitionNum", str(next(splits) * 5 % 13 + 1))
        return out

    monkeypatch.setattr(substring_dedup, "stored", stored)
    try:
        docs = spark.read.parquet(str(tmp_path / "docs"))
        rows = substring_dedup.drop_repeated(docs, length=length).collect()
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    counts = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    for r in rows:
        text = texts[r.doc_id]
        gone = {j for i in range(len(text) - length + 1) if counts[text[i:i + length]] > 1
                for j in range(i, i + length)}
        assert r.kept.decode() == "".join(c for j, c in enumerate(text) if j not in gone)


def test_tree_encoding_equals_direct_encoding():
    with open(tokenizer_file("byte_bpe_50k.tiktoken"), "rb") as f:
        whole = byte_bpe.encoder(f.read())
    tree = byte_bpe.TreeEncoder(dict(whole.bpe._mergeable_ranks), leaf=16)
    rng = random.Random(5)
    alphabet = ["a", "the ", " ", "  ", "\n", "'s", "1", "é", "!?", "\x1c", "word", "漢", " "]
    for n in (0, 1, 5, 40, 300):
        for _ in range(60):
            text = "".join(rng.choice(alphabet) for _ in range(n))
            ids = tree.encode(text)
            assert ids.tolist() == whole.bpe.encode_ordinary(text)
            assert tree.decode(ids) == text.encode()
    long_run = " " * 1_000_000 + "a"
    assert whole.decode(whole.encode(long_run)) == long_run.encode()


def test_near_duplicates_match_brute_force(spark):
    base = [prose(s, 150).split() for s in range(6)]
    rng, texts = random.Random(2), []
    for words in base:
        for edits in (0, 0, 1, 2, 3, 4, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (t.lower().split() for t in texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    rows = minhash.near_duplicates(documents(spark, texts), percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_changed_benchmark_passages_are_found(spark):
    items = [(i, prose(100 + i, 30)) for i in range(20)]
    passage = items[7][1].split()
    passage[5] = passage[17] = "changed"
    texts = [prose(1, 200), prose(2, 80) + " " + " ".join(passage) + " " + prose(3, 80), items[3][1].upper()]
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 3)}


@pytest.mark.parametrize("size", [4, 5, 9, 11, 12, 15, 16, 20])
def test_passages_are_found_wherever_words_are_changed(size):
    item = [f"w{i}" for i in range(size)]
    index = decontaminate.SeedIndex([(1, " ".join(item))])
    changes = [c for n in range(size // 5 + 2) for c in combinations(range(size), n)]
    texts = [" ".join(["before", *("x" if i in c else w for i, w in enumerate(item)), "after"])
             for c in changes]
    words, first = word_hashes(pa.array(texts), NOT_ALPHANUMERIC)
    hits = index.hits(words, first)
    for row, changed in enumerate(changes):
        equal = [i not in changed for i in range(size)]
        longest = max((b - a for a in range(size) for b in range(a + 1, size + 1)
                       if 5 * sum(equal[a:b]) >= 4 * (b - a)
                       and (b - a == size or equal[a] and equal[b - 1])), default=0)
        assert index.overlap(words, first, row, 0, int(first[row]) + 1)[1] == longest
        if longest >= min(12, size):
            assert (row, 0, int(first[row]) + 1) in hits


def test_languages_on_held_out_texts(spark):
    # Made-up languages of 80 words each.
    rng = random.Random(4)
    words = [["".join(rng.choices("aeioulnrstmkd", k=rng.randint(2, 8))) for _ in range(80)]
             for _ in range(3)]
    rows = []
    for i in range(400):
        rows.append((i, " ".join(rng.choices(words[i % 3], k=40)), f"l{i % 3}"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    known = language_id.learn_dictionaries(docs.where("doc_id < 200"))
    got = language_id.identify_languages(docs.where("doc_id >= 200"), known).collect()
    assert all(r.lang_pred == f"l{r.doc_id % 3}" and 0 <= r.score <= 1 for r in got)


def test_secrets_copied_by_many_owners_are_examples(spark):
    # Made-up credentials.
    shared, own = "AKIA" + "EXAMPLE" * 2, "AKIA" + "QWERTZ12" * 2
    texts = [f"key {shared} here" for _ in range(6)] + [f"é {own}", 'Password: "abcdefgh1"', None]
    rows = {r.doc_id: r.secrets for r in secret_scan.find_secrets(documents(spark, texts)).collect()}
    assert not rows[0][0].live and rows[0][0].n_owners == 5
    assert rows[6][0].live and (rows[6][0].start, rows[6][0].end) == (2, 22)
    assert rows[7][0].kind == "assign" and rows[8] == []


def test_revealing_words_are_masked(spark):
    # Made-up persons and addresses.
    texts = [f"{prose(i, 12)} and Quirinius, anna@post.example wrote {prose(i + 50, 9)} again" for i in range(5)]
    texts += [f"{prose(200 + i, 20)} b{i}@post.example" for i in range(20)]
    docs = documents(spark, texts)
    found = disclosure.find_disclosures(docs).withColumnRenamed("doc_id", "id")
    joined = found.join(docs, F.col("id") == F.col("doc_id"))
    rows = {r.id: r for r in joined.select("id", "spans", disclosure.masked(
        F.col("text"), F.col("spans")).alias("out")).collect()}
    assert "Quirinius" not in rows[0].out and "anna@" not in rows[0].out and "[email]" in rows[0].out
    assert [s.kind for s in rows[10].spans] == ["email"]


def test_revealing_words_are_masked_far_from_what_they_reveal(spark):
    # Made-up persons and addresses.
    texts = [f"{prose(i, 12)} and Quirinius, anna@post.example {prose(i + 50, 40)} (QUIRINIUS)" for i in range(5)]
    texts += [f"{prose(200 + i, 20)} b{i}@post.example" for i in range(40)]
    texts += ["Quirinius é quirinius@post.example Quiriniusson Quirinius"]
    rows = {r.doc_id: r.spans for r in disclosure.find_disclosures(documents(spark, texts)).collect()}
    for i, n in [(0, 2), (4, 2), (45, 2)]:
        found = [texts[i][s.start:s.end].lower() for s in rows[i] if s.kind == "term"]
        assert found.count("quirinius") == n and "quiriniusson" not in found
    assert rows[45][-1].end == len(texts[45])


def test_personal_data_by_form(spark):
    # Made-up numbers; the second card has a wrong check digit.
    text = ("é a@b.com_x@c.de 1.2.3.4 256.1.1.1 4111 1111 1111 1111 4111 1111 1111 1112 "
            "+49 (30) 1234-567. " + "a" * 50_000)
    rows = disclosure.find_disclosures(documents(spark, [text])).first().spans
    found = [(s.kind, text[s.start:s.end]) for s in rows]
    assert found == [("email", "a@b.com"), ("email", "_x@c.de"), ("ip", "1.2.3.4"),
                     ("phone", "+49 (30) 1234-567")]


def test_text_counts():
    text = "a b c d e f\n\na b c d e\na b c d e\n# *"
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    assert perplexity.text_counts(text) == (18, 18, 2, 1, len(repeated))


def test_noise_has_unusual_perplexity(spark):
    rng = random.Random(8)
    noise = ["".join(rng.choice("#%&XQZ19 ") for _ in range(900)) for _ in range(3)]
    rows = perplexity.judge(documents(spark, [prose(i, 150) for i in range(200)] + noise)).collect()
    assert {r.doc_id for r in rows if not r.fluent} == {200, 201, 202}


def test_parities_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(3)
    for size, changed in [(1, 1), (150, 0), (150, 12), (5000, 900)]:
        a = rng.integers(0, 1 << 63, size).astype(np.uint64)
        b = np.concatenate([a[changed:], rng.integers(0, 1 << 63, changed).astype(np.uint64)])
        bits = sum(int(x).bit_count() for x in (minhash.parity(a) ^ minhash.parity(b)).view(np.uint64))
        assert bits <= 2 * changed
        assert changed == 0 or bits > 0
