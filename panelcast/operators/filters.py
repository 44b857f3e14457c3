"""Row filters: time windows, deny-lists, named months and seeded samples.

All are plain predicates, so Catalyst pushes the time and category bounds
into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.hashing import stable_hash
from panelcast.functions.timefns import lookback_start, month_start, ntz_literal


def lookback_filter(df: DataFrame, ts: str, as_of: dt.datetime, days: int | None = None,
                    since: dt.datetime | None = None, include_future: bool = False) -> DataFrame:
    """Rows with ``ts`` at or after the window start and, unless
    ``include_future``, before ``as_of``. The start is ``since`` when given,
    else midnight ``days`` before ``as_of``. Null times are dropped."""
    start = since if since is not None else lookback_start(as_of, days)
    cond = F.col(ts) >= ntz_literal(start)
    if not include_future:
        cond = cond & (F.col(ts) < ntz_literal(as_of))
    return df.where(cond)


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose ``col`` equals one of ``values`` exactly; rows with a
    null ``col`` stay (a bare NOT IN would drop them)."""
    vals = list(values)
    if not vals:
        return df
    return df.where(~F.coalesce(F.col(col).isin(vals), F.lit(False)))


def slice_rows(df: DataFrame, **equals) -> DataFrame:
    """Conjunction of equalities, e.g. ``slice_rows(df, primary_type="THEFT")``."""
    cond: Column = F.lit(True)
    for name, value in equals.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.where(cond)


def drop_missing(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    return df.dropna(subset=list(cols))


def calendar_month(df: DataFrame, ts: str, year: int, month: int) -> DataFrame:
    """Rows whose ``ts`` lies in the named month: a half-open range on the raw
    column, so the bounds reach the scan."""
    lo = dt.datetime(year, month, 1)
    hi = dt.datetime(year + (month == 12), month % 12 + 1, 1)
    return df.where((F.col(ts) >= ntz_literal(lo)) & (F.col(ts) < ntz_literal(hi)))


def last_complete_month(df: DataFrame, ts: str, inclusive_end: bool = True,
                        located: tuple[str, str] | None = ("latitude", "longitude")) -> DataFrame:
    """Rows of the month before the one holding the latest event.

    The latest time is taken over rows with both ``located`` columns present.
    With ``inclusive_end`` the exact midnight opening the latest month is
    kept too. The bounds are scalar subqueries over a one-row aggregate, so
    nothing is collected and the range is a plain filter.
    """
    base = df
    if located:
        base = df.where(F.col(located[0]).isNotNull() & F.col(located[1]).isNotNull())
    latest_month = base.agg(month_start(F.max(ts)).alias("_m"))
    hi = latest_month.select(F.col("_m").cast("timestamp_ntz")).scalar()
    lo = latest_month.select(F.add_months(F.col("_m"), -1).cast("timestamp_ntz")).scalar()
    upper = (F.col(ts) <= hi) if inclusive_end else (F.col(ts) < hi)
    return base.where((F.col(ts) >= lo) & upper)


def sample_n(df: DataFrame, n: int, key: str, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, chosen by a seeded
    hash of ``key``: the same rows for the same data whatever the
    partitioning. Spark plans order-by-limit as a per-partition top-n
    followed by a merge of at most ``n`` rows per partition."""
    h = stable_hash(F.lit(seed), F.col(key))
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")
