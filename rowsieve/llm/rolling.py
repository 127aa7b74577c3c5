"""Hashes of every window of a byte or word sequence, in numpy.

A prefix sum of ``value[i] * base**i`` modulo 2**64 gives the hash of any window
as a difference of two entries, so a window costs the same at every length.
"""

from __future__ import annotations

import numpy as np

BYTE_VALUES = np.random.default_rng(20231).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}

#: The bytes that separate words: space, and tab to carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    have = _POWERS.get(base)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        have = tuple(np.full(size, b, dtype=np.uint64) for b in (base, pow(base, -1, 1 << 64)))
        for factors in have:
            factors[0] = 1
            np.multiply.accumulate(factors, out=factors)
        _POWERS[base] = have
    return have


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class Windows:
    """Window hashes over ``values`` (64-bit numbers)."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        power, self.inverse = _powers(base, len(values) + 1)
        self.prefix = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * power[: len(values)], out=self.prefix[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.prefix[end] - self.prefix[start]) * self.inverse[start])

    def every(self, length: int) -> np.ndarray:
        """The hash of each window of ``length`` values, by its start."""
        n = max(0, len(self.prefix) - length)
        return mix((self.prefix[length:] - self.prefix[:n]) * self.inverse[:n])


class Words:
    """The words of concatenated documents: runs of bytes other than white space.

    start, end: byte offsets of each word; doc: index of its document;
    first: index of the first word of each document, and at last the number of words.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        word = np.zeros(len(data) + 1, dtype=bool)
        word[:-1] = ~SPACE[data]
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        cuts = offsets[:-1]
        begins[cuts] |= word[cuts]  # a word never runs on into the next document
        ends = ~word[1:] & word[:-1]
        cuts = offsets[1:][offsets[1:] > 0]
        ends[cuts - 1] |= word[cuts - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, offsets)
        self.doc = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def hashes(self, data: np.ndarray) -> np.ndarray:
        return Windows(BYTE_VALUES[data])(self.start, self.end)
