"""Word shingles as column expressions, without Python in the tasks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once for each row.

    The optimizer may copy a column's expression to each place that uses it,
    even into the function of a ``transform``, where it would run once for
    each element. A variable of an enclosing ``transform`` is never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def word_list(text: Column) -> Column:
    """The lower-case words of a text: runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingle_hashes(text: str, size: int = SIZE) -> Column:
    """The hashes of all runs of ``size`` words, in order.

    A text of fewer words has one hash of them all; one without words has none.
    """

    def runs(words: Column) -> Column:
        last = F.greatest(F.size(words) - size, F.lit(0))
        hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(size))))
        return F.when(F.size(words) > 0, hashes).otherwise(F.array().cast("array<bigint>"))

    return let(word_list(F.col(text)), runs)
