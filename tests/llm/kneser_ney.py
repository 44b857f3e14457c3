"""Interpolated modified Kneser-Ney in one process, to compare with."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from panelcast.llm.quality import ORDER, _read
from panelcast.llm.words import PRIME


@dataclass
class Level:
    """N-grams of one length, sorted by hash, and the contexts they follow."""

    grams: np.ndarray
    discounted: np.ndarray
    contexts: np.ndarray
    left_over: np.ndarray


def _join(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    """Values of the wanted hashes in a table sorted by hash."""
    if not len(keys):
        return np.full(len(wanted), missing, np.float32)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], np.float32(missing))


def _chain(h: np.ndarray, at: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Hash of the words from at + lo up to at + hi, exclusive."""
    out = np.zeros(len(at), np.uint64)
    for k in range(lo, hi):
        out = out * np.uint64(PRIME) + h[at + k]
    return out


def fit_model(texts: pa.Array, order: int = ORDER) -> list[Level]:
    """Interpolated modified Kneser-Ney levels from unigrams to ``order``.

    The highest level counts occurrences, the lower ones count how many
    different words an n-gram follows. Three discounts for counts of 1, 2 and
    3 or more come from the counts of counts.
    """
    h, owner, _ = _read(texts)
    levels: list[Level] = []
    follows = None
    for n in range(order, 0, -1):
        size = max(0, len(h) - n + 1)
        at = np.flatnonzero(owner[:size] == owner[n - 1 :][:size])
        full = _chain(h, at, 0, n)
        sort = np.argsort(full, kind="stable")
        full, at = full[sort], at[sort]
        first = np.flatnonzero(np.diff(full, prepend=~full[:1]) != 0)
        grams, at = full[first], at[first]
        counts = np.diff(np.append(first, len(full)))
        if follows is not None:
            before = np.bincount(np.searchsorted(grams, follows), minlength=len(grams))
            counts = np.maximum(before, 1)  # an n-gram that only starts texts follows nothing
        follows = _chain(h, at, 1, n)
        of = [np.count_nonzero(counts == c) + 1 for c in (1, 2, 3, 4)]
        base = of[0] / (of[0] + 2 * of[1])
        cut = np.array([c - (c + 1) * base * of[c] / of[c - 1] for c in (1, 2, 3)])
        taken = np.clip(cut, 0.05, [0.95, 1.95, 2.95])[np.minimum(counts, 3) - 1]
        contexts, inverse = _groups(_chain(h, at, 0, n - 1))
        total = np.bincount(inverse, counts, len(contexts))
        left = np.bincount(inverse, taken, len(contexts)) / total
        levels.insert(0, Level(grams, ((counts - taken) / total[inverse]).astype(np.float32), contexts, left.astype(np.float32)))
    return levels


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    new = np.diff(keys[order], prepend=~keys[order][:1]) != 0
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return keys[order][new], inverse


def surprise(levels: list[Level], texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's summed negative log probability, and its number of words."""
    h, owner, repeats = _read(texts)
    unseen = levels[0].left_over[0] / (len(levels[0].grams) + 1) if len(levels[0].grams) else 1.0
    p = _join(levels[0].grams, levels[0].discounted, h, 0) + np.float32(unseen)
    for n, level in enumerate(levels[1:], start=2):
        size = max(0, len(h) - n + 1)
        at = np.flatnonzero(owner[:size] == owner[n - 1 :][:size])
        context = _chain(h, at, 0, n - 1)
        left = _join(level.contexts, level.left_over, context, -1)
        known = left >= 0  # an unseen context leaves the shorter one's estimate as it is
        at, context = at[known], context[known]
        full = context * np.uint64(PRIME) + h[at + n - 1]
        p[at + n - 1] = _join(level.grams, level.discounted, full, 0) + left[known] * p[at + n - 1]
    nll = np.bincount(owner, -np.log(p), minlength=len(texts)) - repeats * np.log(unseen)
    return nll, np.bincount(owner, minlength=len(texts)) + repeats
