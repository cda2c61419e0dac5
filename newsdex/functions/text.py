"""Text expressions: body segments, token scanning, capitalisation and title hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that end a segment: full stop, question mark, exclamation mark, colon, LF.
SEGMENT_DELIMITERS = "[.?!:\n]"

# One scan step over a segment: a word (letters and digits, hyphen-joined), a whitespace
# run, or any other single character. Every character belongs to exactly one piece.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[ \t\r\n]+|[^\p{L}\p{N} \t\r\n]"

# The same scan with whitespace runs skipped: only the tokens.
WORD_PATTERN = r"[\p{L}\p{N}]+(?:-[\p{L}\p{N}]+)*|[^\p{L}\p{N} \t\r\n]"

# Only the tokens with letters or digits. None of them reaches over the end of a segment.
LETTERS_PATTERN = r"[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+"

# A token together with the whitespace run in front of it, so that one regex pass
# yields both the tokens and the lengths needed for their character offsets. Nothing that
# is matched is ever given back, so the quantifiers are possessive.
SPACED_TOKEN_PATTERN = r"[ \t\r\n]*+(?:[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+|[^\p{L}\p{N} \t\r\n])"

WHITESPACE_CHARS = " \t\r\n"

def _empty_strings() -> Column:
    return F.array().cast("array<string>")


def body_segments(body: Column) -> Column:
    """The segments of a body as an array, with Java ``String.split`` semantics.

    Every ``/`` is deleted, then the body is split at each delimiter. Trailing empty
    pieces are dropped but leading and inner ones kept, so ``''`` gives ``['']``,
    ``'...'`` gives ``[]`` and ``'.a..b!?'`` gives ``['', 'a', '', 'b']``. A null body
    has no segments. Nothing is trimmed.

    The trailing delimiter run is cut with ``rtrim`` (no regex); splitting an empty
    string gives ``['']``, which is right exactly when the cleaned body was empty.
    """
    cleaned = F.replace(body, F.lit("/"), F.lit(""))
    stripped = F.rtrim(cleaned, F.lit(".?!:\n"))
    return (F.when(body.isNull() | ((stripped == "") & (cleaned != "")), _empty_strings())
            .otherwise(F.split(stripped, SEGMENT_DELIMITERS, -1)))


def segment_count(body: Column) -> Column:
    """Number of body segments, the factor by which title postings repeat."""
    return F.size(body_segments(body))


def phrase_words(text: Column) -> Column:
    """Tokens of a text by the token rule, whitespace dropped."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def is_capitalised(word: Column) -> Column:
    """True when the word starts with an upper-case letter (Unicode category Lu).

    Only words that start outside ASCII need the pattern."""
    ascii_letter = (word >= "A") & (word < "[")
    return F.coalesce(F.when(word >= "\u0080", word.rlike(r"^\p{Lu}")).otherwise(ascii_letter), F.lit(False))


def java_string_hash(text: Column) -> Column:
    """Java ``String.hashCode`` of a string: h = 31*h + u over UTF-16 code units.

    The fold runs modulo 2^32 in a long (no overflow in ANSI mode) and the result is
    mapped to a signed 32-bit integer. A null string hashes like ``''`` (0).
    """
    units = F.regexp_extract_all(F.hex(F.encode(F.coalesce(text, F.lit("")), "UTF-16BE")),
                                 F.lit(".{4}"), 0)
    modulus = F.lit(4294967296)
    folded = F.aggregate(
        units, F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), modulus))
    return (F.pmod(folded + F.lit(2147483648), modulus) - F.lit(2147483648)).cast("int")
