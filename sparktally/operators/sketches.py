"""Estimates: distinct counts and heavy hitters."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the HLL sketch's register count: 2^14 registers, about 0.8% relative standard error.
# Below about 2,000 values the sketch keeps hashed coupons instead of registers, so small sets
# are counted almost exactly.
HLL_LG_K = 14


def distinct_estimate(column: str, lg_k: int = HLL_LG_K):
    """Aggregate: estimated number of distinct non-NULL values of `column`.

    Built on mergeable HLL sketches: each task folds its rows into one fixed-size sketch per
    group and only sketches are shuffled and merged, so no value is shuffled and memory does not
    grow with the data.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k)).cast("bigint")


def approx_distinct(df: DataFrame, column: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """One row: the estimated number of distinct values of `column`."""
    return df.agg(distinct_estimate(column, lg_k).alias(alias))


def distinct_per_group(df: DataFrame, groups: list[str], column: str, alias: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group, the estimated number of distinct values of `column`."""
    return df.groupBy(*groups).agg(distinct_estimate(column, lg_k).alias(alias))


# Values a frequency sketch tracks. An estimated count is off by at most 0.022% of all occurrences.
TRACKED = 10_000


def frequency_sketch(df: DataFrame, column: str, groups: Sequence[str | Column] = (), tracked: int = TRACKED) -> DataFrame:
    """Per group, `sketch`: a summary of how often values of `column` occur, and `total`, their occurrences.

    A sketch has a fixed size however many values there are. Each task folds its rows into one per
    group, so only sketches are shuffled. Stored sketches can be merged later.
    """
    return df.groupBy(*groups).agg(
        F.expr(f"approx_top_k_accumulate({column}, {tracked})").alias("sketch"), F.count(column).alias("total"))


def merge_frequencies(sketches: DataFrame, groups: Sequence[str | Column] = (), tracked: int = TRACKED) -> DataFrame:
    """Merges rows of `frequency_sketch`, as if their values had been counted together."""
    return sketches.groupBy(*groups).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("total").alias("total"))


def heavy_hitters(sketches: DataFrame, share: float, value: str, count: str = "cnt", tracked: int = TRACKED) -> DataFrame:
    """(value, count): what each sketch estimates to fill at least `share` of its occurrences.

    `share` has to exceed 1 / `tracked`.
    """
    items = F.expr(f"approx_top_k_estimate(sketch, {min(tracked, math.ceil(2 / share))})")
    found = sketches.where("total > 0").select("total", F.explode(items).alias("_item"))
    return found.where(F.col("_item.count") >= F.col("total") * share).select(
        F.col("_item.item").alias(value), F.col("_item.count").alias(count))


def distinct_in_ranges(sketches: DataFrame, ranges: DataFrame, key: str, distinct: str) -> DataFrame:
    """For each row of `ranges` (a `range` and an array of `parts`), the estimated distinct values in those parts.

    `sketches` holds one HLL `sketch` for each value of `key`. They are merged, so a value of several
    parts counts once and the data behind them is not read again.
    """
    wanted = ranges.select("range", F.explode("parts").alias(key))
    merged = wanted.join(sketches, key, "left").groupBy("range").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("range", F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias(distinct))
