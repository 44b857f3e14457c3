"""Record versions: picking the current version of each incident, merging
deliveries into a keyed table, and auditing what changed between versions.

A version wins by the greatest ``updated_on``, then the greatest
``fetched_at``. All three operators aggregate by the incident key, so they
shuffle once on that key with map-side partial aggregation; an incident's
versions are few, so no key can grow a hot group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VERSION_ORDER = ("updated_on", "fetched_at")


#: Columns that decide first between different rows tied on the version order.
#: The monthly panel reads these, so its jobs need no wider scan to settle ties.
TIE_ORDER = ("occurred_at", "primary_type", "ward", "arrest", "domestic", "latitude", "longitude")


def ranked_columns(cols: Sequence[str], order: Sequence[str] = VERSION_ORDER) -> list[str]:
    """``cols`` led by the version order, then the tie columns, then the rest."""
    lead = [*order, *(c for c in TIE_ORDER if c in cols and c not in order)]
    return lead + [c for c in cols if c not in lead]


def ranked_row(cols: Sequence[str], order: Sequence[str] = VERSION_ORDER) -> Column:
    """The row as a struct, so that ``max`` picks the latest version and, among
    different rows tied on the order, always the same one."""
    return F.struct(*ranked_columns(cols, order))


def latest_version(df: DataFrame, key: str = "incident_id", order: tuple[str, ...] = VERSION_ORDER,
                   count_versions: str | None = None) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple.

    Exact copies tie and are interchangeable. With ``count_versions`` set, a
    column of that name holds the number of distinct rows of the key.
    """
    cols = df.columns
    aggs = [F.max(ranked_row(cols, order)).alias("_v")]
    if count_versions:
        aggs.append(F.count_distinct(F.struct(*[F.col(c) for c in cols])).alias(count_versions))
    out = df.groupBy(key).agg(*aggs)
    picked = [F.col(f"_v.{c}").alias(c) for c in cols]
    if count_versions:
        picked.append(F.col(count_versions))
    return out.select(*picked)


def latest_version_columns(df: DataFrame, cols: Sequence[str], key: str = "incident_id",
                           order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """``latest_version(df, key, order)`` cut to ``key`` and ``cols``, in one
    pass over few columns.

    The greatest leading part of a key's ranked rows is the leading part of
    its greatest row, so only the columns up to the last one of ``cols`` in
    ranked order are read.
    """
    cols = [c for c in cols if c != key]
    ranked = [c for c in ranked_columns(df.columns, order) if c != key]
    lead = ranked[: max((ranked.index(c) for c in cols), default=0) + 1]
    return df.groupBy(key).agg(F.max(F.struct(*lead)).alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def version_changes(df: DataFrame, key: str = "incident_id", fields: tuple[str, ...] = ("primary_type", "ward", "arrest"),
                    order: tuple[str, ...] = VERSION_ORDER) -> DataFrame:
    """Per key with at least two distinct versions: the number of versions and
    whether each field differs between the first and the latest version.

    Null against a value counts as a change; null against null does not.
    """
    cols = df.columns
    row = ranked_row(cols, order)
    agg = df.groupBy(key).agg(
        F.count_distinct(row).alias("versions"),
        F.min(row).alias("_first"),
        F.max(row).alias("_last"),
    )
    out = agg.where(F.col("versions") >= 2).select(
        F.col(key),
        F.col("versions"),
        *[(~F.col(f"_first.{f}").eqNullSafe(F.col(f"_last.{f}"))).alias(f"changed_{f}") for f in fields],
        F.col(f"_first.{order[0]}").alias(f"first_{order[0]}"),
        F.col(f"_last.{order[0]}").alias(f"latest_{order[0]}"),
    )
    return out
