"""Approximate aggregates from mergeable sketches: one pass over the data and
bounded memory for each group."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, group: Sequence[str], col: str, log2_buckets: int = 14) -> DataFrame:
    """Per group: ``approx`` distinct values of ``col`` and the exact row count.

    With 14 bits the standard error is under 1%; a group of a few hundred
    values is counted exactly."""
    sketch = F.hll_sketch_agg(col, F.lit(log2_buckets))
    return df.groupBy(*group).agg(F.hll_sketch_estimate(sketch).alias("approx"), F.count(F.lit(1)).alias("rows"))


def heavy_hitters(df: DataFrame, col: str, k: int = 20, tracked: int = 10_000) -> DataFrame:
    """The ``k`` most frequent non-null values of ``col`` with approximate
    counts, as (value, estimate). Counts are exact up to several thousand
    different values; ``tracked`` bounds how many are held at once."""
    top = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(F.col("t.item").alias(col), F.col("t.count").alias("estimate"))
