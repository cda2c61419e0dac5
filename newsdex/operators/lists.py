"""Array helpers for segment word and mention lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_words(df: DataFrame, column: str, out: str = "text") -> DataFrame:
    """Join an array with a space before each element: ``['a', 'b']`` gives ``' a b'``,
    an empty array ``''``."""
    spaced = F.transform(F.col(column), lambda w: F.concat(F.lit(" "), w))
    return df.withColumn(out, F.coalesce(F.array_join(spaced, ""), F.lit("")))


def merge_lists(df: DataFrame, first: str, second: str, out: str = "merged") -> DataFrame:
    """Concatenate two arrays, keeping order and duplicates (not a set union)."""
    return df.withColumn(out, F.concat(F.col(first), F.col(second)))
