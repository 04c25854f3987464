"""Hashes of the parts of a text, for many parts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

BASE = 0x9E3779B97F4A7C15
BLOCK = 1_000_000  # characters hashed together; 10 to 20 numbers of 8 bytes are held for each


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


class Hashes:
    """Hashes of any substring of a text, each in constant time."""

    byte_codes = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(Hashes.powers) < n:
            steps = np.full(n + n // 4, BASE, np.uint64)
            steps[0] = 1
            Hashes.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(BASE, -1, 1 << 64)
            Hashes.inverses = np.multiply.accumulate(steps)
        codes = Hashes.byte_codes[np.frombuffer(data, np.uint8)]
        codes *= Hashes.powers[:n - 1]
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(codes, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Hashes.inverses[start])

    def all_of(self, width: int) -> np.ndarray:
        n = len(self.sums) - width
        return mix((self.sums[width:] - self.sums[:n]) * Hashes.inverses[:n])


def blocks(batches: Iterator[pd.DataFrame], most: int | None = None) -> Iterator[pd.DataFrame]:
    """The same rows in order, in frames of one text and fewer than ``most`` characters (``BLOCK``) of further ones."""
    most = most or BLOCK
    for batch in batches:
        size = np.cumsum([len(x) for x in batch["text"]])
        edges = [0, *(np.flatnonzero(np.diff(size // most)) + 1), len(batch)]
        for start, end in zip(edges, edges[1:]):
            if end > start:
                yield batch.iloc[start:end]
