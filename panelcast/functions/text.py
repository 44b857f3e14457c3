"""Text expressions: single-line cleanup, series identifiers, display formatting."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def single_line(col: Column | str) -> Column:
    """Each CRLF pair, then each remaining CR and each LF, becomes one space.

    Runs are not collapsed and nothing is trimmed; nulls stay null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.regexp_replace(c, "\r\n", " "), "\r\n", "  ")


def series_id(ward: Column | str, category: Column | str) -> Column:
    """``w`` + ward zero-padded to at least two digits + ``_`` + category with
    spaces as underscores. Wider wards are never cut (123 stays 123)."""
    w = F.col(ward) if isinstance(ward, str) else ward
    c = F.col(category) if isinstance(category, str) else category
    return F.when(
        w.isNotNull() & c.isNotNull(),
        F.concat(F.lit("w"), F.format_string("%02d", w), F.lit("_"), F.translate(c, " ", "_")),
    )


def canonical_category(col: Column | str) -> Column:
    """Upper-cased, trimmed category text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))


def fixed_decimals_3(col: Column | str) -> Column:
    """Text with exactly three decimals, rounded from the double's exact
    binary value (halves to even); null becomes empty text."""
    def fmt(values: pd.Series) -> pd.Series:
        return values.map(lambda v: "" if v is None or pd.isna(v) else format(float(v), ".3f"))
    return F.pandas_udf(fmt, T.StringType())(col)


def shortest_text_cut5(col: Column | str) -> Column:
    """The double's shortest round-tripping text (exponent form below 1e-4),
    cut, not rounded, to its first five characters."""
    def cut(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v))[:5])
    return F.pandas_udf(cut, T.StringType())(col)


# Python's float formatting rounds from the exact binary value and prints
# the shortest round-tripping text; the JVM's formatter rounds the shortest
# decimal text instead, so these two run as vectorized UDFs. They format
# report tables of a handful of rows. The worker functions are closures,
# so they travel with the task instead of requiring this package there.
