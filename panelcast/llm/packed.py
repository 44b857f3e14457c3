"""Arrays of numbers as small byte strings."""

from __future__ import annotations

import numpy as np
import zstandard


def planes(values: np.ndarray) -> bytes:
    """All lowest bytes, then the next ones and so on, compressed: the high
    bytes of small numbers are equal and take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), 1)


def from_planes(packed: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind)[:, 0]
