"""Threshold-scaled document fingerprints.

A sketch keeps every shingle hash below a fixed share of the hash range, so
its size follows the text's. The sketch of two texts together is the union of
theirs below the threshold, and the share of one sketch found in another
estimates containment however unequal the texts are. The smallest hash is
kept in any case, so that a short text has a fingerprint too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.llm.shingles import let, shingle_hashes

#: One in so many hashes is kept.
SCALE = 8
_HIGHEST = -(1 << 63) + (1 << 64) // SCALE


def sketch(text: str) -> Column:
    """The sorted sketch of a text column, an array of hashes.

    Null and empty texts, and texts without words, have an empty sketch.
    """

    def kept(hashes: Column) -> Column:
        low = F.filter(hashes, lambda h: h < _HIGHEST)
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.slice(F.array_sort(hashes), 1, 1))

    return let(shingle_hashes(text), kept)


def likeness(a: str, b: str) -> Column:
    """Estimated Jaccard likeness, 0 to 1; two empty sketches are alike."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def containment(part: str, whole: str) -> Column:
    """Estimated share of ``part`` that lies in ``whole``; an empty part lies
    in anything."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def printed(sketch: str) -> Column:
    """The sketch as text: its hashes in hexadecimal, in order."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), "")
