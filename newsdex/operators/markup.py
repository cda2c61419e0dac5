"""Markup removal for raw web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsdex.functions.text import WORD_PATTERN

COMMENT_PATTERN = r"(?s)<!--.*?-->"
TAG_PATTERN = r"<[^>]*>"


def element_pattern(names: tuple[str, ...]) -> str:
    """An element with its content: the opening tag (case-insensitive name), then
    everything up to the next matching closing tag, or to the end if there is none."""
    alternatives = "|".join(names)
    return (rf"(?is)<({alternatives})(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\z)")


def strip_markup(df: DataFrame, column: str, drop: tuple[str, ...] = ("script", "style"),
                 out: str = "text") -> DataFrame:
    """Remove dropped elements with their content, then comments, then every remaining
    tag, and join the remaining tokens with single spaces. Character references are
    not decoded."""
    text = F.coalesce(F.col(column), F.lit(""))
    if drop:
        text = F.regexp_replace(text, element_pattern(drop), "")
    text = F.regexp_replace(text, COMMENT_PATTERN, "")
    text = F.regexp_replace(text, TAG_PATTERN, "")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    return df.withColumn(out, F.array_join(words, " "))
