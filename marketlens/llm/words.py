"""Hashes of words and word n-grams, computed for whole blocks of text at once.

A word's hash is a polynomial in its bytes modulo 2**64, so that one running
sum over a block gives the hash of every word in it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"
#: Everything in ASCII but digits and letters.
NOT_ALPHANUMERIC = bytes(b for b in range(128) if not chr(b).isalnum())

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words(NamedTuple):
    """Words of a block: hashes, byte bounds, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # one more than rows: row r has the words first[r]..first[r + 1]


class WordHasher:
    """Finds the words of a block of text and hashes them.

    ``separators``: the bytes that end a word. ``fold_case``: A-Z equal a-z.
    """

    def __init__(self, separators: bytes, fold_case: bool) -> None:
        self.is_word = np.ones(256, dtype=bool)
        self.is_word[list(separators)] = False
        folded = np.arange(256, dtype=np.uint64)
        if fold_case:
            folded[65:91] += np.uint64(32)
        self.value = mix(folded + np.uint64(1))
        self.powers = self.inverses = np.empty(0, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n + 1:
            n = max(n + 1, 1 << 20)
            for name, factor in (("powers", _BASE), ("inverses", _INVERSE)):
                series = np.full(n, factor, dtype=np.uint64)
                series[0] = 1
                setattr(self, name, np.multiply.accumulate(series))

    def words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """``data``: the bytes of all rows; ``bounds``: where each row starts and ends."""
        inside = self.is_word[data]
        before, after = inside.copy(), inside.copy()
        before[1:] &= ~inside[:-1]
        after[:-1] &= ~inside[1:]
        edges = bounds[:-1][bounds[1:] > bounds[:-1]]
        before[edges] = inside[edges]
        lasts = bounds[1:][bounds[1:] > bounds[:-1]] - 1
        after[lasts] = inside[lasts]
        starts, ends = np.flatnonzero(before), np.flatnonzero(after) + 1
        return Words(self.spans(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))

    def spans(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes of each span."""
        self._grow(len(data))
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.value[data] * self.powers[:len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts])


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each run of ``n`` words; run i starts at word i, whatever the row."""
    count = max(0, len(hashes) - n + 1)
    total = np.zeros(count, dtype=np.uint64)
    factor = 1
    for k in range(n):
        total += hashes[k:k + count] * np.uint64(factor)
        factor = factor * _BASE % (1 << 64)
    return mix(total)


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of each span as one binary array."""
    offsets = np.zeros(len(starts) + 1, dtype=np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    at = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[at]))])
