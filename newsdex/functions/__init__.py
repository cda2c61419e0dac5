"""Column expressions shared by the operators. All run inside the JVM (no Python UDFs)."""

from newsdex.functions.text import (
    SEGMENT_DELIMITERS, TOKEN_PATTERN, SPACED_TOKEN_PATTERN, WORD_PATTERN,
    body_segments, is_capitalised, java_string_hash, phrase_words, segment_count,
)
from newsdex.functions.stamps import stamp_time, stamp_day, is_valid_stamp

__all__ = [
    "SEGMENT_DELIMITERS", "TOKEN_PATTERN", "SPACED_TOKEN_PATTERN", "WORD_PATTERN",
    "body_segments", "is_capitalised", "java_string_hash", "phrase_words", "segment_count",
    "stamp_time", "stamp_day", "is_valid_stamp",
]
