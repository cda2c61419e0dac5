"""A plain-Python, row-at-a-time model of the index rules, used only as a test oracle.

It follows the written rules step by step (sequential loops, no windows), so comparing
it with the Spark plans checks the window formulations, not just their SQL.
"""

from __future__ import annotations

from collections import Counter

import regex

TOKEN_RE = regex.compile(r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[ \t\r\n]+|[^\p{L}\p{N} \t\r\n]")
SUFFIXES = ("e", "er", "en", "es", "s", "ern", "nen")


def segments(body):
    if body is None:
        return []
    cleaned = body.replace("/", "")
    if cleaned == "":
        return [""]
    pieces = regex.split(r"[.?!:\n]", cleaned)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


def tokens(text):
    out, pos = [], 0
    for m in TOKEN_RE.finditer(text):
        piece = m.group(0)
        if not regex.fullmatch(r"[ \t\r\n]+", piece):
            out.append((piece, pos, pos + len(piece)))
        pos += len(piece)
    return out


def java_hash(s):
    h = 0
    data = (s or "").encode("utf-16-be")
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def capitalised(word):
    return bool(word) and regex.match(r"\p{Lu}", word) is not None


def gazetteer_entries(rows):
    """(phrase, label) rows -> {tuple(words): smallest label}."""
    best = {}
    for phrase, label in rows:
        if not phrase or not label:
            continue
        words = tuple(w for w, _, _ in tokens(phrase))
        if not words:
            continue
        if words not in best or label < best[words]:
            best[words] = label
    return best


def tag(words, entries, lengths):
    labels = []
    occ = []
    for s in range(len(words)):
        for n in lengths:
            key = tuple(words[s:s + n])
            if len(key) == n and key in entries:
                occ.append((-n, s, entries[key]))
    for t in range(len(words)):
        cands = [o for o in occ if o[1] <= t <= o[1] - o[0] - 1]
        labels.append(min(cands)[2] if cands else "O")
    return labels


def keep_and_chunk(toks, max_gap=1):
    """toks: list of (tok_no, word, begin, end, label). Returns kept rows with
    (tok_no, word, begin, end, label, chunk_no, chunk_label), sequentially."""
    def carried(i):
        """The nearest earlier token that is labelled or not capitalised is labelled."""
        deciding = [label != "O" for _, word, _, _, label in toks[:i]
                    if label != "O" or not capitalised(word)]
        return bool(deciding) and deciding[-1]

    kept = [tok for i, tok in enumerate(toks)
            if tok[4] != "O" or (capitalised(tok[1]) and carried(i))]
    out, chunk_no, c_label, c_end = [], -1, None, None
    for tok in kept:
        tok_no, word, begin, end, label = tok
        if max_gap == 1:
            adjacent = c_end is not None and c_end + 1 == begin
        else:
            adjacent = c_end is not None and begin <= c_end + max_gap
        if adjacent and (label == c_label or (c_label == "PERSON" and label == "O")):
            pass
        else:
            chunk_no += 1
            c_label = label
        c_end = end
        out.append((tok_no, word, begin, end, label, chunk_no, c_label))
    return out


def mentions(chunked, max_tokens=None):
    """-> list of (end_tok, kind, is_variant, term, label)."""
    out = []
    by_chunk = {}
    for tok_no, word, _, _, label, chunk_no, c_label in chunked:
        base = [(tok_no, "token", word, label)]
        words = by_chunk.setdefault(chunk_no, [])
        words.append(word)
        k = len(words)
        if k >= 2 and (max_tokens is None or k <= max_tokens):
            base.append((tok_no, "phrase", " ".join(words), c_label))
        for end_tok, kind, term, lab in base:
            out.append((end_tok, kind, False, term, lab))
            if capitalised(term) and term.endswith("s"):
                out.append((end_tok, kind, True, term[:-1], lab))
    return out


def canonical(country):
    return regex.sub(r"(?s)\(.*\)", "", country).replace("-", "").replace(" ", "")


def alias_pairs(rows):
    """rows of (ord, country, forms) -> [(alias, canonical, ord)]."""
    pairs = []
    for ord_, country, forms in rows:
        if country is None:
            continue
        name = canonical(country)
        fs = []
        if forms is not None:
            cleaned = forms.lower().replace(",", "").replace("-", " ").replace("/", " ")
            fs = [f for f in cleaned.split(" ") if f and f not in ("der", "die")]
        for f in fs + [name.lower()]:
            pairs.append((f, name, ord_))
    return pairs


def alias_map(rows):
    best = {}
    for alias, name, ord_ in alias_pairs(rows):
        if alias not in best or ord_ > best[alias][1]:
            best[alias] = (name, ord_)
    return {a: v[0] for a, v in best.items()}


def country_hits(term, aliases):
    w = term.lower()
    if w in aliases:
        return [aliases[w]]
    return [aliases[w[:-len(s)]] for s in SUFFIXES if w.endswith(s) and w[:-len(s)] in aliases]


def article_mentions(title, body, entries, lengths):
    """{(part, seg_no): [mentions]} for one article with gazetteer labels."""
    segs = [("title", 0, title or "")] + [("body", i, s) for i, s in enumerate(segments(body))]
    out = {}
    for part, seg_no, text in segs:
        toks = tokens(text)
        labels = tag([w for w, _, _ in toks], entries, lengths)
        rows = [(i, w, b, e, lab) for i, ((w, b, e), lab) in enumerate(zip(toks, labels))]
        out[(part, seg_no)] = mentions(keep_and_chunk(rows))
    return out


def postings(articles, gazetteer_rows, country_rows):
    """Bag of (article_id, seg_no, origin, term, label, title_key, stamp)."""
    entries = gazetteer_entries(gazetteer_rows)
    lengths = sorted({len(k) for k in entries})
    aliases = alias_map(country_rows)
    bag = Counter()
    for article_id, title, stamp, body in articles:
        key = java_hash(title)
        n_segs = len(segments(body))
        found = article_mentions(title, body, entries, lengths)
        for (part, seg_no), ms in found.items():
            for _, _, _, term, label in ms:
                if part == "title":
                    for s in range(n_segs):
                        bag[(article_id, s, "title", term, label, key, stamp)] += 1
                else:
                    bag[(article_id, seg_no, "body", term, label, key, stamp)] += 1
                    for country in country_hits(term, aliases):
                        bag[(article_id, seg_no, "country", country, "LOC", key, stamp)] += 1
    return bag


def tagger_segments(rows):
    """Tagged token rows -> {(article_id, part, seg_no): [(tok_no, word, begin, end, label)]}
    with one token for each tok_no: the first by word, offsets, labelled, label."""
    found = {}
    for article_id, part, seg_no, tok_no, word, begin, end, label in rows:
        label = label or "O"
        found.setdefault((article_id, part, seg_no, tok_no), set()).add(
            (word.encode(), begin, end, label == "O", label))
    segs = {}
    for (article_id, part, seg_no, tok_no), tokens_here in sorted(found.items()):
        word, begin, end, _, label = min(tokens_here)
        segs.setdefault((article_id, part, seg_no), []).append(
            (tok_no, word.decode(), begin, end, label))
    return segs


def strip_markup(html, drop=("script", "style")):
    text = html or ""
    names = "|".join(drop)
    text = regex.sub(rf"(?is)<({names})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)", "", text)
    text = regex.sub(r"(?s)<!--.*?-->", "", text)
    text = regex.sub(r"<[^>]*>", "", text)
    return " ".join(w for w, _, _ in tokens(text))
