"""Published monthly series: latest revisions, contiguous calendars, lags,
leads, codes and gap audits.

A series is (city_id, ward, primary_type). ``partition_by_series`` hashes
the raw table on that key once; every later step here (the latest-revision
aggregate, the join to the calendar and the per-series windows) groups by
the series key or a superset of it, so the chain runs on that single
shuffle. A series holds one row per month, so no series is a hot group.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.panel import domain_array

SERIES = ("city_id", "ward", "primary_type")


def partition_by_series(df: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    return df.repartition(*keys)


def latest_revisions(mc: DataFrame, keys: Sequence[str] = SERIES, period: str = "period",
                     order: str = "revised_at", count_name: str | None = "revisions") -> DataFrame:
    """One row per (series, period): the row with the greatest ``order``;
    with ``count_name``, the number of rows of that key."""
    group = [*keys, period]
    rest = [c for c in mc.columns if c not in group and c != order]
    aggs = [F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_v")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = mc.groupBy(*group).agg(*aggs)
    cols = [F.col(c) for c in group] + [F.col(f"_v.{c}").alias(c) for c in rest] + [F.col(f"_v.{order}").alias(order)]
    if count_name:
        cols.append(F.col(count_name))
    return out.select(*cols)


def period_bounds(df: DataFrame, period: str = "period") -> DataFrame:
    """One row: the least and greatest period."""
    return df.agg(F.min(period).alias("_lo"), F.max(period).alias("_hi"))


def series_calendar(df: DataFrame, keys: Sequence[str] = SERIES, period: str = "period",
                    bounds: DataFrame | None = None) -> DataFrame:
    """Every series of ``df`` x every month from the global first to last
    period. Each series expands its own months with ``sequence``; the
    bounds come from a one-row aggregate, as scalar subqueries."""
    b = bounds if bounds is not None else period_bounds(df, period)
    lo, hi = b.select("_lo").scalar(), b.select("_hi").scalar()
    series = df.select(*keys).distinct()
    return series.select(*keys, F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))).alias(period))


def contiguous_counts(latest: DataFrame, value: str = "incident_count", keys: Sequence[str] = SERIES,
                      period: str = "period", absent=0, out: str = "count_0") -> DataFrame:
    """Series x every month of the table's range; ``out`` is the published
    ``value``, ``absent`` where the month has no row (a published null
    stays null), and ``observed`` tells whether a row exists."""
    cal = series_calendar(latest, keys, period)
    present = latest.select(*keys, period, F.col(value).alias("_val"), F.lit(True).alias("observed"))
    joined = cal.join(present, [*keys, period], "left")
    filled = F.when(F.col("observed"), F.col("_val"))
    if absent is not None:
        filled = filled.otherwise(F.lit(absent))
    return joined.select(*keys, period, filled.cast("bigint").alias(out),
                         F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))


def series_window(keys: Sequence[str] = SERIES, period: str = "period"):
    return Window.partitionBy(*keys).orderBy(period)


def months_back(value: str, months: int, keys: Sequence[str] = SERIES, period: str = "period") -> Column:
    """``value`` of the same series so many calendar months earlier; null
    where that month has no row, unlike a lag by rows."""
    month = F.year(period) * 12 + F.month(period)
    return F.max(value).over(Window.partitionBy(*keys).orderBy(month).rangeBetween(-months, -months))


def number_sorted(df: DataFrame, order: Sequence[str], name: str, parts: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in ascending ``order`` without a single-partition
    window: a range exchange puts ordered key ranges in ordered partitions,
    each partition numbers its own rows, and a table with one row per
    partition supplies the offsets."""
    n = parts or max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = df.repartitionByRange(n, *order).withColumn("_p", F.spark_partition_id())
    ranged = ranged.withColumn("_r", F.row_number().over(Window.partitionBy("_p").orderBy(*order)) - 1)
    sizes = ranged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition.
    offsets = sizes.select("_p", (F.sum("_n").over(Window.orderBy("_p")) - F.col("_n")).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_p")
            .withColumn(name, (F.col("_off") + F.col("_r")).cast("int"))
            .drop("_p", "_r", "_off"))


def series_codes(df: DataFrame, keys: Sequence[str] = SERIES, name: str = "series_code") -> DataFrame:
    """Code 0..n-1 of each distinct series in ascending key order."""
    return number_sorted(df.select(*keys).distinct(), list(keys), name)


def category_codes(df: DataFrame, col: str = "primary_type", name: str = "category_code") -> DataFrame:
    """Code 0..n-1 of each distinct category in ascending (binary) order."""
    return number_sorted(df.select(col).where(F.col(col).isNotNull()).distinct(), [col], name)


def gap_report(latest: DataFrame, keys: Sequence[str] = SERIES, period: str = "period",
               value: str = "incident_count") -> DataFrame:
    """Per series: first and last month, months present, months missing in
    between, present months with a null value, and the total of values."""
    return latest.groupBy(*keys).agg(
        F.min(period).alias("first_period"), F.max(period).alias("last_period"),
        F.count_distinct(period).alias("months_present"),
        F.count_if(F.col(value).isNull()).alias("null_counts"),
        F.sum(value).alias("total"),
    ).select(
        *keys, "first_period", "last_period", "months_present",
        (F.months_between("last_period", "first_period").cast("bigint") + 1 - F.col("months_present")).alias("gaps"),
        "null_counts", F.coalesce(F.col("total"), F.lit(0)).cast("bigint").alias("total"),
    ).select(*keys, "first_period", "last_period", "months_present", "gaps", "null_counts", "total")


def dense_by_group(latest: DataFrame, group: str = "city_id", dims: Sequence[str] = ("ward", "primary_type"),
                   period: str = "period", value: str = "incident_count") -> DataFrame:
    """Per ``group``: its observed values of each of ``dims`` crossed, times
    every distinct period of the whole table. Absent cells are 0, published
    nulls stay null, ``observed`` marks existing rows.

    The per-group products join on ``group`` only after each dimension is
    reduced to distinct values, so a group's join input is its domain
    sizes, not its row count. Periods are a small sorted array, exploded
    onto each grid row instead of a cross join.
    """
    grid = None
    for d in dims:
        dom = latest.select(group, d).distinct()
        grid = dom if grid is None else grid.join(dom, group)
    # Distinct months of the table, one array element per month of history.
    grid = grid.withColumn(period, F.explode(domain_array(latest, period)))
    present = latest.select(group, *dims, period, F.col(value).alias("_val"), F.lit(True).alias("observed"))
    out = grid.join(present, [group, *dims, period], "left")
    return out.select(group, *dims, period,
                      F.when(F.col("observed"), F.col("_val")).otherwise(F.lit(0)).cast("bigint").alias(value),
                      F.coalesce(F.col("observed"), F.lit(False)).alias("observed"))
