"""Aggregations that stay parallel over hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daymart.functions.scalars import exact_mean


def totals_with_distinct(
    df: DataFrame,
    keys: Sequence[str],
    amount: str,
    distinct_of: str,
    prefix: str = "",
) -> DataFrame:
    """Per ``keys``: rows, sum and exact mean of ``amount``, and distinct non-null ``distinct_of``.

    Two stages: first per (keys, distinct value) - a hot key is spread over its distinct values
    and every stage combines map-side - then per keys over those partial rows, which carry sums
    and counts (never averages) so the final figures are exact.
    """
    partial = df.groupBy(*keys, distinct_of).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(amount).alias("_sum"),
        F.count(amount).alias("_cnt"),
    )
    return partial.groupBy(*keys).agg(
        F.sum("_rows").alias(f"{prefix}rows"),
        F.sum("_sum").cast("decimal(28,2)").alias(f"{prefix}sum"),
        exact_mean(F.sum("_sum"), F.sum("_cnt")).alias(f"{prefix}avg"),
        F.count(distinct_of).alias(f"{prefix}distinct"),
    )
