"""Monthly panels from incidents: top categories, cell aggregates, the dense
grid, hot-deck imputation, lags, leads and time splits.

Only the top-k count and the cell aggregate read incident-sized data, and
both aggregate map-side before they shuffle. Everything after them is
panel-sized: periods x wards x categories.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.hashing import stable_hash
from panelcast.functions.timefns import month_start


def value_counts(df: DataFrame, col: str, count_name: str = "incidents") -> DataFrame:
    """Frequency of each non-null value of ``col`` (exact text)."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))


def top_k_values(df: DataFrame, col: str, k: int, count_name: str = "incidents") -> DataFrame:
    """The ``k`` most frequent non-null values, ties by ascending value, with
    ``rank`` 1..k. The ranked table has at most ``k`` rows."""
    counts = value_counts(df, col, count_name)
    top = counts.orderBy(F.desc(count_name), F.asc(col)).limit(k)
    w = Window.orderBy(F.desc(count_name), F.asc(col))
    # The window runs over at most k rows after the limit.
    return top.select(F.row_number().over(w).cast("int").alias("rank"), col, count_name)


def top_k_cells(cells: DataFrame, col: str, k: int, count_name: str = "count_0") -> DataFrame:
    """Cells of the ``k`` values of ``col`` with the largest summed
    ``count_name``, ties by ascending value: the same values ``top_k_values``
    finds on the rows behind the cells when every row, null keys included,
    is in some cell. At most ``k`` values, broadcast to a semi-join."""
    totals = cells.where(F.col(col).isNotNull()).groupBy(col).agg(F.sum(count_name).alias("_n"))
    top = totals.orderBy(F.desc("_n"), F.asc(col)).limit(k).select(col)
    return cells.join(F.broadcast(top), col, "left_semi").select(*cells.columns)


def keep_top_k(df: DataFrame, col: str, k: int) -> DataFrame:
    """Rows whose ``col`` is among the ``k`` most frequent values. The kept
    values are at most ``k`` rows, so they are broadcast to a semi-join."""
    top = top_k_values(df, col, k).select(col)
    return df.join(F.broadcast(top), col, "left_semi")


def aggregate_cells(df: DataFrame, ts: str = "occurred_at", keys: Sequence[str] = ("ward", "primary_type"),
                    rates: Sequence[tuple[str, str]] = (("arrest", "arrest_rate"), ("domestic", "domestic_rate")),
                    means: Sequence[str] = ("latitude", "longitude"), count_name: str = "count_0",
                    keep_null_keys: bool = False) -> DataFrame:
    """Per (period, keys): flag rates over non-null flags, means over non-null
    values and the number of rows. Rows with any null key are dropped,
    unless ``keep_null_keys`` makes null a group of its own."""
    base = df
    if not keep_null_keys:
        base = base.where(F.col(ts).isNotNull())
        for k in keys:
            base = base.where(F.col(k).isNotNull())
    aggs = [F.avg(F.col(flag).cast("double")).alias(name) for flag, name in rates]
    aggs += [F.avg(F.col(m)).alias(m) for m in means]
    aggs.append(F.count(F.lit(1)).alias(count_name))
    return base.groupBy(month_start(ts).alias("period"), *keys).agg(*aggs)


def domain_array(df: DataFrame, col: str) -> Column:
    """Distinct values of ``col`` as one sorted array, null last when present:
    a scalar subquery, for domains known to be small (months, wards, the top
    categories), so a grid can be built by exploding it onto rows."""
    values = F.sort_array(F.collect_set(col))
    with_null = F.concat(values, F.array(F.lit(None).cast(df.schema[col].dataType)))
    return df.select(F.when(F.max(F.col(col).isNull()), with_null).otherwise(values)).scalar()


def densify(cells: DataFrame, dims: Sequence[str] = ("period", "ward", "primary_type"),
            fill: dict | None = None) -> DataFrame:
    """Pad ``cells`` to the product of each dimension's observed values.

    Grid points without a cell get ``fill`` values (``count_0`` = 0 by
    default) and nulls elsewhere. The first dimension's distinct values stay
    a distributed table; every later dimension's distinct values are one
    sorted array (a scalar subquery over the panel-sized cells: months of
    history, wards, the top categories), exploded onto each row. The grid is
    then joined to the cells on all dimensions.
    """
    fill = {"count_0": 0} if fill is None else fill
    grid = cells.select(dims[0]).distinct()
    for d in dims[1:]:
        grid = grid.withColumn(d, F.explode(domain_array(cells, d)))
    out = grid.join(cells, list(dims), "left")
    for col, value in fill.items():
        out = out.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    return out


def number_rows(df: DataFrame, order: Sequence[str], name: str, buckets: int = 64, seed: int = 0,
                shuffled: bool = False) -> DataFrame:
    """Number rows 0..n-1 without a single-partition window.

    Rows go to ``buckets`` hash buckets of ``order``; each bucket numbers its
    rows by ``order``, and a small table of bucket sizes gives each bucket's
    offset. The global order is (bucket, order), fixed by the data alone.
    With ``shuffled``, a bucket's rows go by their seeded hash instead, so
    that rows with similar keys do not stay together.
    """
    mixed = stable_hash(F.lit(seed), *[F.col(c) for c in order])
    b = F.pmod(mixed, F.lit(buckets)).cast("int")
    tagged = df.withColumn("_b", b)
    sizes = tagged.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most `buckets` rows: one window over them is cheap.
    offsets = sizes.select("_b", (F.sum("_n").over(Window.orderBy("_b")) - F.col("_n")).alias("_off"))
    within = Window.partitionBy("_b").orderBy(*([mixed] if shuffled else []), *order)
    return (tagged.withColumn("_r", F.row_number().over(within) - 1)
            .join(F.broadcast(offsets), "_b")
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("bigint"))
            .drop("_b", "_r", "_off"))


def hot_deck_impute(df: DataFrame, cols: Sequence[str], key: Sequence[str], seed: int,
                    buckets: int = 64) -> DataFrame:
    """Fill each null of ``cols`` with a uniform draw, with replacement, from
    the same column's present values.

    Donors of a column are numbered 0..n-1 (see ``number_rows``); a row
    missing the column draws donor ``stable_hash(seed, column, key) mod n``
    through an equi-join on that number. Draws per column are independent,
    depend only on the data and the seed, and never leave Spark. A column
    without donors stays null.
    """
    out = df
    for c in cols:
        # Imputing one column leaves the others as they were, so every
        # column takes its donors from the input.
        donors = number_rows(df.where(F.col(c).isNotNull()).select(*key, c), list(key), "_i", buckets, seed)
        donors = donors.select(F.col("_i"), F.col(c).alias("_donor"))
        n = donors.agg(F.count(F.lit(1))).scalar()
        # Without donors the draw is null, the join finds nothing and the value stays null.
        draw = F.when(n > 0, F.pmod(stable_hash(F.lit(seed), F.lit(c), *[F.col(k) for k in key]), n))
        missing = (out.where(F.col(c).isNull())
                   .withColumn("_i", draw).join(donors, "_i", "left")
                   .withColumn(c, F.col("_donor")).drop("_i", "_donor"))
        kept = out.where(F.col(c).isNotNull())
        out = kept.unionByName(missing)
    return out


def add_lags_leads(panel: DataFrame, keys: Sequence[str], order: str = "period", value: str = "count_0",
                   horizons: int = 4, previous: str | None = "count_previous",
                   delta: str | None = "delta_count") -> DataFrame:
    """Positional lag and leads of ``value`` within each series.

    ``previous`` is the prior row's value, ``delta`` the change from it and
    ``count_h`` the value ``h`` rows later (null past the end). One window
    spec serves all shifts: one shuffle on the series key and one sort.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    out = panel
    if previous or delta:
        prev = F.lag(value, 1).over(w)
        if previous:
            out = out.withColumn(previous, prev)
        if delta:
            out = out.withColumn(delta, F.col(value) - (F.col(previous) if previous else prev))
    for h in range(1, horizons + 1):
        out = out.withColumn(f"count_{h}", F.lead(value, h).over(w))
    return out


def split_labels(periods: DataFrame, cutoff: dt.date, period: str = "period") -> DataFrame:
    """Split label of each distinct period: the latest is ``incomplete``, the
    one before it ``forecast``; others are ``train`` before ``cutoff`` and
    ``validate`` from it. The latest two are ranked over the distinct
    periods only (one row per month), so no window spans the table."""
    dom = periods.select(period).distinct()
    rank = F.when(F.col(period).isNotNull(), F.row_number().over(Window.orderBy(F.desc_nulls_last(period))))
    label = (F.when(F.col("_rank") == 1, "incomplete")
             .when(F.col("_rank") == 2, "forecast")
             .when(F.col(period) < F.lit(cutoff), "train")
             .otherwise("validate"))
    return dom.withColumn("_rank", rank).select(period, label.alias("split"))


def assign_split(panel: DataFrame, cutoff: dt.date, period: str = "period") -> DataFrame:
    """Attach the split label of each row's period (see ``split_labels``)."""
    labels = split_labels(panel, cutoff, period)
    return panel.join(F.broadcast(labels), period, "left")
