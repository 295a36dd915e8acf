"""Hashes of many pieces of text at once, over the bytes of a batch."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64, kept for the next batch."""
    if len(_POWERS[0]) < n:
        for i, factor in enumerate((BASE, BASE_INVERSE)):
            steps = np.full(max(n, 1 << 20), factor, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class Pieces:
    """Polynomial hashes of any piece ``[start, end)`` of the data, from prefix sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        values = data.astype(np.uint64)
        values += np.uint64(1)
        values *= _powers(len(data) + 1)[0][: len(data)]
        np.cumsum(values, out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * _POWERS[1][starts]

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` bytes from each position on."""
        found = self.sums[size:] - self.sums[:-size]
        found *= _POWERS[1][: len(found)]
        return found


BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words between ASCII white space, and the first word of each row."""
    if len(data) == 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    solid = ~BLANK[data]
    first = np.empty(len(data), bool)
    first[0], first[1:] = solid[0], solid[1:] & ~solid[:-1]
    inner = offsets[offsets < len(data)]
    first[inner] = solid[inner]
    starts = np.flatnonzero(first)
    last = np.empty(len(data), bool)
    last[-1], last[:-1] = solid[-1], solid[:-1] & ~solid[1:]
    inner = inner[inner > 0] - 1
    last[inner] = solid[inner]
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)
