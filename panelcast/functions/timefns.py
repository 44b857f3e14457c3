"""Calendar expressions over TIMESTAMP_NTZ and DATE columns."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: ISO date and time, optional fraction of seconds.
ISO_TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def month_start(ts: Column | str) -> Column:
    """First day of the month holding ``ts``, as a DATE."""
    return F.trunc(F.to_date(_c(ts)), "MM")


def week_end_sunday(ts: Column | str) -> Column:
    """The Sunday on or after the date of ``ts`` (weeks run Monday to Sunday)."""
    return F.next_day(F.date_sub(F.to_date(_c(ts)), 1), "Sun")


def parse_iso_timestamp(text: Column | str) -> Column:
    """ISO ``YYYY-MM-DDTHH:MM:SS[.fff]`` text to TIMESTAMP_NTZ; anything else,
    including impossible dates, becomes null instead of failing the job."""
    t = _c(text)
    return F.when(t.rlike(ISO_TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def lookback_start(as_of: dt.datetime, days: int) -> dt.datetime:
    """Midnight ``days`` days before ``as_of``."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    return day - dt.timedelta(days=days)


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal. Python datetimes become zoned timestamps in
    Spark, which shift against NTZ columns, so bounds go through text."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def add_months_date(d: Column | str, months: Column | int) -> Column:
    m = months if isinstance(months, Column) else F.lit(months)
    return F.add_months(_c(d), m)
