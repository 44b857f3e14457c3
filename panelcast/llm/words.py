"""Vectorised word hashing: whole Arrow batches of texts to word, n-gram and
shingle hashes, without a Python string per word.

A word is a maximal run of letters, digits and non-ASCII characters of the
lower-cased text; everything else separates. Null texts count as empty.
Hashes are 64-bit and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PRIME = 0x9E3779B97F4A7C15
_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
_IS_WORD[128:] = True
_IS_TOKEN = np.ones(256, dtype=bool)
_IS_TOKEN[list(b" \t\n\r\x0b\x0c")] = False


def mix(x: np.ndarray) -> np.ndarray:
    """The splitmix64 finaliser: spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_BLOCK = 1 << 16
_POWERS = _powers(PRIME, _BLOCK)
_INVERSES = _powers(pow(PRIME, -1, 1 << 64), _BLOCK)


@dataclass
class Words:
    """The words of a batch of texts, in order.

    ``hashes`` has one entry for each word, ``bounds[i]:bounds[i + 1]`` are
    those of text i, and ``starts``/``ends`` are byte positions in ``data``.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def text(self, i: int) -> str:
        return self.data[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and the byte offsets that part them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Smaller batches, so that the arrays made from each stay small."""
    for batch in batches:
        yield from (batch.slice(lo, rows) for lo in range(0, len(batch), rows))


def split_words(texts: pa.Array, lower: bool = True, keep_marks: bool = False) -> Words:
    """Find and hash the words of every text.

    ``keep_marks`` parts at white space only, so punctuation stays in words.
    """
    if lower:
        texts = pc.utf8_lower(texts)
    data, offsets = flat_bytes(texts)
    inside = (_IS_TOKEN if keep_marks else _IS_WORD)[data]
    marks = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    cut = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data)) & (np.diff(offsets[:-1]) > 0)]
    joined = np.repeat(cut[inside[cut] & inside[cut - 1]], 2)  # a word ends with its text
    marks = np.insert(marks, np.searchsorted(marks, joined), joined)
    starts, ends = marks[0::2], marks[1::2]
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, offsets), starts, ends, data)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each byte run from running sums, mixed."""
    out = np.zeros(len(starts), dtype=np.uint64)
    lo = 0
    while lo < len(starts):
        at = int(starts[lo])
        hi = max(lo + 1, int(np.searchsorted(ends, at + _BLOCK, side="right")))
        size = int(ends[hi - 1]) - at
        powers = _POWERS if size <= _BLOCK else _powers(PRIME, size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[at : at + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
        s, e = starts[lo:hi] - at, ends[lo:hi] - at
        out[lo:hi] = (sums[e] - sums[s]) * _INVERSES[s]
        lo = hi
    return mix(out)


def ngrams(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of n words inside one text, and its text's index."""
    total = len(words.hashes) - n + 1
    if total <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = words.hashes[:total].copy()
    for k in range(1, n):
        out = out * np.uint64(PRIME) + words.hashes[k : k + total]
    owner = words.owner
    whole = owner[:total] == owner[n - 1 :]
    return mix(out[whole] + np.uint64(n)), owner[:total][whole]


def shingles(words: Words, n: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """N-word shingle hashes and their texts; a text of fewer than n words
    has one shingle of all its words, a text without words has none."""
    hashes, owner = ngrams(words, n)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if not len(short):
        return hashes, owner
    first, own = words.bounds[short], np.zeros(len(short), np.uint64)
    for k in range(n - 1):
        has = sizes[short] > k
        own[has] = own[has] * np.uint64(PRIME) + words.hashes[first[has] + k]
    hashes = np.concatenate([hashes, mix(own + np.uint64(n))])
    owner = np.concatenate([owner, short])
    order = np.argsort(owner, kind="stable")
    return hashes[order], owner[order]
