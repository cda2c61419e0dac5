"""Personal data in texts, and the words around it that give it away.

Addresses and numbers are found by their form. A word that the corpus shows again and again
next to one of them, and hardly anywhere else, reveals it even after it is masked: the share
of the entity's information content that the word carries is estimated from how often the two
occur together. Words over a threshold are generalised or removed as well, wherever they stand.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsdex.llm.batches import stored
from newsdex.session import bounded_broadcast

# A match can only begin where a run of its first characters begins, or where the match
# before it ended (\G). Possessive quantifiers keep the search linear in long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Without this character a text has no match.
MARKS = {"email": "@", "ip": ".", "phone": "+"}
KINDS = (*PATTERNS, "term")

# Characters looked at on each side of an entity.
REACH = 64
# Different surroundings in which a word must stand next to the same entity.
MIN_CONTEXTS = 3
# Share of the entity's information from which a word is generalised, and removed.
GENERALISE, REMOVE = 0.8, 0.95
_TERM = r"(?<=\s)\p{L}{3,}+(?=[,;:.!?]*+\s)"


def _matches(kind: str) -> Column:
    found = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
    if kind in MARKS:
        return F.when(F.contains("text", F.lit(MARKS[kind])), found)
    return found


def _with_gaps(kind: str) -> Column:
    """For each match, the length of the text since the last one, and what surrounds it."""
    gaps = F.split("text", PATTERNS[kind], -1)
    around = F.transform(gaps, lambda g: F.struct(
        F.length(g).alias("gap"), F.right(F.concat(F.lit(" "), g), F.lit(REACH)).alias("before"),
        F.left(F.concat(g, F.lit(" ")), F.lit(REACH)).alias("after")))
    return F.when(F.size(kind) > 0, F.zip_with(
        F.arrays_zip(F.col(kind).alias("match"), F.slice(around, 1, F.size(kind)).alias("left")),
        F.slice(around, 2, F.size(kind)),
        lambda m, right: F.struct(m["match"].alias("match"), m["left"]["gap"].alias("gap"),
                                  m["left"]["before"].alias("before"),
                                  right["after"].alias("after"))))


def _digits(match: str) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits has a valid Luhn checksum."""
    def value(digit: Column, place: Column) -> Column:
        doubled = digit.cast("int") * (1 + place % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)
    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def _valid() -> Column:
    n = F.length(_digits("match"))
    octet = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{0,2})"
    return (F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^{octet}(?:\.{octet}){{3}}$"))
            .when(F.col("kind") == "card",
                  F.when(n.between(13, 19), luhn(_digits("match"))).otherwise(False))
            .when(F.col("kind") == "phone", n.between(9, 15)).otherwise(True))


def _terms(text: str) -> Column:
    """Words of a short string, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(_TERM), F.lit(0)), F.lower)


def _words() -> Column:
    """All different words of a text, in lower case."""
    return F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))


def find_entities(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
                  ) -> tuple[DataFrame, DataFrame]:
    """All rows of ``docs`` as ``row``, ``doc_id`` and ``text``, and the entities in their texts:
    ``row``, ``kind``, ``start``, ``end`` (code points, end exclusive), ``match``, ``before``
    and ``after``."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"),
                        F.col(id_col).cast("long").alias("doc_id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = texts.select("*", *[_matches(k).alias(k) for k in PATTERNS])
    table = stored(found.select("row", "doc_id", "text", *[_with_gaps(k).alias(k) for k in PATTERNS]),
                   "entities")
    each = None
    for kind in PATTERNS:
        rows = table.where(F.size(kind) > 0).select(
            "row", F.lit(kind).alias("kind"), F.posexplode(kind).alias("i", "m"))
        each = rows if each is None else each.unionByName(rows)
    # The places of matches are running sums; a text with very many stays linear.
    total = ("sum(m.gap + length(m.match)) over (partition by row, kind order by i "
             "rows between unbounded preceding and current row)")
    placed = (each.withColumn("end", F.expr(total).cast("int"))
              .select("row", "kind", (F.col("end") - F.length("m.match")).alias("start"), "end", "m.*"))
    return table.select("row", "doc_id", "text"), placed.where(_valid()).drop("gap")


def revealing_terms(entities: DataFrame, texts: DataFrame, min_contexts: int = MIN_CONTEXTS,
                    threshold: float = GENERALISE) -> DataFrame:
    """Words that reveal an entity they stand near: ``term``, ``share``.

    ``share`` is the pointwise mutual information of word and entity over the information
    content of the entity, both from document counts: 1 if the word occurs with it only.
    """
    near = entities.select(
        "row", F.lower("match").alias("entity"), F.xxhash64("before", "after").alias("context"),
        F.explode(F.concat(_terms("before"), _terms("after"))).alias("term"))
    pairs = (near.groupBy("entity", "term")
             .agg(F.count_distinct("row").alias("both"), F.count_distinct("context").alias("ways"))
             .where(F.col("ways") >= min_contexts))
    seen = entities.groupBy(F.lower("match").alias("entity")).agg(
        F.count_distinct("row").alias("n_entity"))
    n_docs = F.lit(float(max(2, texts.count())))

    def share(n_term: str) -> Column:
        return (F.log2(F.col("both") * n_docs / (F.col(n_term) * F.col("n_entity")))
                / F.log2(n_docs / F.col("n_entity")))

    # Documents with the word near any entity are some of all that have it, so they give an
    # upper bound of the share. Most pairs go here, before they meet the counts of the corpus.
    close = near.groupBy("term").agg(F.count_distinct("row").alias("n_near"))
    pairs = stored(pairs.join(close, "term").join(seen, "entity")
                   .where(share("n_near") >= threshold), "revealing")
    # Counted where the texts are read, so each word is sent once per task, however common.
    spread = texts.select(F.explode(_words()).alias("term")).groupBy("term").agg(
        F.count("*").alias("n_term"))
    return (pairs.join(spread, "term").withColumn("share", share("n_term"))
            .where(F.col("share") >= threshold).groupBy("term").agg(F.max("share").alias("share")))


def find_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """All places of ``terms`` in ``texts``, but for those within e-mail addresses: ``row``,
    ``start``, ``end``, ``share``."""
    terms = bounded_broadcast(stored(terms, "terms"))
    held = stored(texts.select("row", F.explode(_words()).alias("term")).join(terms, "term")
                  .groupBy("row").agg(F.array_join(F.collect_list("term"), "|").alias("held")), "held")
    # Each text is searched for the terms it has. Addresses match first and are no terms.
    pattern = F.concat(F.lit(rf"(?iu){PATTERNS['email']}|(?<!\p{{L}})(?:"), "held", F.lit(r")(?!\p{L})"))
    found = texts.join(bounded_broadcast(held), "row").select("row", F.posexplode(F.arrays_zip(
        F.regexp_extract_all("text", pattern, F.lit(0)).alias("word"),
        F.transform(F.split("text", pattern, -1), F.length).alias("gap"))).alias("i", "m"))
    total = ("sum(m.gap + length(m.word)) over (partition by row order by i "
             "rows between unbounded preceding and current row)")
    return (found.where("m.word is not null").withColumn("end", F.expr(total).cast("int"))
            .withColumn("term", F.lower("m.word")).join(terms, "term")
            .select("row", (F.col("end") - F.length("m.word")).alias("start"), "end", "share"))


def find_disclosures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     min_contexts: int = MIN_CONTEXTS) -> DataFrame:
    """``doc_id`` and ``spans`` for each row of ``docs``.

    ``spans`` lists what to mask by kind and start: ``kind`` (email, ip, card, phone, or term
    for a revealing word), ``start``, ``end`` (code points, end exclusive) and ``label``, the
    text to put there; an empty label removes the span. Null and empty texts have none.
    """
    texts, entities = find_entities(docs, id_col, text_col)
    entities = stored(entities, "placed")
    terms = find_terms(texts, revealing_terms(entities, texts, min_contexts))
    label = F.when(F.col("share") >= REMOVE, "").otherwise("[term]")
    spans = (entities.select("row", "kind", "start", "end",
                             F.concat(F.lit("["), "kind", F.lit("]")).alias("label"))
             .unionByName(terms.select("row", F.lit("term").alias("kind"), "start", "end",
                                       label.alias("label"))))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("order")
    spans = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct(order, "start", "end", "kind", "label"))).alias("spans"))
    empty = F.array().cast(spans.schema["spans"].dataType)
    return (texts.select("row", "doc_id").join(spans, "row", "left")
            .select("doc_id", F.coalesce("spans", empty).alias("spans")))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its label; where spans overlap, by the first."""
    by_place = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["label"].alias("label"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    def step(done: Column, s: Column) -> Column:
        piece = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                         s["label"])
        return F.when(s["start"] < done["at"], F.struct(
            F.greatest(done["at"], s["end"]).alias("at"), done["out"].alias("out"))).otherwise(
            F.struct(s["end"].alias("at"), piece.alias("out")))
    return F.aggregate(by_place, start, step, lambda done: F.concat(
        done["out"], F.substring(text, done["at"] + 1, F.length(text))))
