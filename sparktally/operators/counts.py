"""Counting, summing, ordering and ranking of key/value pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _names(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_by_key(df: DataFrame, key: str | Sequence[str], count: str = "cnt") -> DataFrame:
    """Number of rows per key. Spark combines partial counts before the shuffle."""
    return df.groupBy(*_names(key)).agg(F.count(F.lit(1)).alias(count))


def sum_by_key(df: DataFrame, key: str | Sequence[str], value: str, total: str = "total") -> DataFrame:
    """Sum of an integer column per key, as BIGINT, with a partial sum before the shuffle."""
    return df.groupBy(*_names(key)).agg(F.sum(F.col(value)).cast("bigint").alias(total))


def word_counts(tokens: DataFrame, word: str = "word", count: str = "cnt") -> DataFrame:
    """Occurrences of each distinct word of a token table."""
    return count_by_key(tokens, word, count)


def sort_by_key(df: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Orders rows by key, ascending; strings compare as UTF-8 bytes, so 'Zeta' < 'alpha'."""
    return df.orderBy(*[F.col(k).asc() for k in _names(key)])


def by_count_order(count: str, key: str | Sequence[str]) -> list[Column]:
    """Count descending, then key ascending: the order of every ranked report."""
    return [F.col(count).desc()] + [F.col(k).asc() for k in _names(key)]


def sort_by_count(df: DataFrame, count: str, key: str | Sequence[str]) -> DataFrame:
    """Orders by count descending; every tied key is kept, ties ascending by key."""
    return df.orderBy(*by_count_order(count, key))


def invert_pairs(df: DataFrame, key: str, value: str) -> DataFrame:
    """Swaps key and value into columns (key, value), keeping duplicate pairs."""
    return df.select(F.col(value).alias("key"), F.col(key).alias("value"))


def top_k(df: DataFrame, k: int, order: Sequence[Column], place: str = "place") -> DataFrame:
    """The first `k` rows in `order`, numbered 1..k in column `place`.

    Spark runs the limit as a per-partition top-k followed by one merge of at most
    k rows per partition, so no full sort or shuffle of the input happens.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(place), "*")
