"""Coverage of a time line by half-open spans."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_after(spans: DataFrame, group: Sequence[str], start: str = "since", end: str = "until") -> DataFrame:
    """(group, end, gap_until) for every distinct end of a span.

    If no span of the group holds the instant ``end``, ``gap_until`` is the
    next start after it, else null; it is also null after the last span.

    Starts and ends are put in one order. Going forward, the latest end of
    all spans begun so far tells whether one still runs; going backward, the
    last start seen is the next one. Both are running aggregates, so a task
    streams through its groups."""
    begun = spans.select(*group, F.col(start).alias("_at"), F.lit(0).alias("_ends"), F.col(start).alias("_start"),
                         F.col(end).alias("_end"))
    none = F.lit(None).cast(spans.schema[start].dataType)
    ended = spans.select(*group, F.col(end).alias("_at"), F.lit(1).alias("_ends"), none.alias("_start"),
                         none.alias("_end")).distinct()
    forward = Window.partitionBy(*group).orderBy("_at", "_ends")
    backward = Window.partitionBy(*group).orderBy(F.desc("_at"), F.desc("_ends"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    marked = begun.unionByName(ended).select(
        *group, "_at", "_ends", F.max("_end").over(forward.rowsBetween(*so_far)).alias("_reach"),
        F.last("_start", ignorenulls=True).over(backward.rowsBetween(*so_far)).alias("_next"))
    return marked.where(F.col("_ends") == 1).select(
        *group, F.col("_at").alias(end), F.when(F.col("_reach") <= F.col("_at"), F.col("_next")).alias("gap_until"))
