"""Sorted integers in little more than two bits each beyond what their spread needs, searched without unpacking them.

A value's low bits are packed side by side. Its high bits are written in unary: value i sets the bit at its high part
plus i. All methods take whole arrays of positions or values.
"""

from __future__ import annotations

import numpy as np

WORD = 64


def _pack(values: np.ndarray, width: int) -> np.ndarray:
    """``values`` of ``width`` bits each in 64-bit words, with one spare word at the end."""
    packed = np.zeros(len(values) * width // WORD + 2, np.uint64)
    if width:
        at = np.arange(len(values), dtype=np.int64) * width
        word, shift = at // WORD, (at % WORD).astype(np.uint64)
        np.bitwise_or.at(packed, word, values << shift)
        # Two shifts, as one by all 64 bits is undefined.
        np.bitwise_or.at(packed, word + 1, values >> (np.uint64(WORD - 1) - shift) >> np.uint64(1))
    return packed


def _select(words: np.ndarray, k: np.ndarray) -> np.ndarray:
    """The place of the k-th one (from 0) in each word, by halving."""
    # All numbers but the words are below 64, and single bytes are quicker to handle.
    words, k, at = words.copy(), k.astype(np.uint8), np.zeros(len(words), np.uint8)
    for half in (32, 16, 8, 4, 2, 1):
        low = np.bitwise_count(words & np.uint64(2**half - 1))
        up = k >= low
        k -= low * up
        step = np.uint8(half) * up
        at += step
        words >>= step
    return at.astype(np.int64)


class EliasFano:
    """A read-only view of the arrays that ``build`` returns, which may be mapped from a file."""

    def __init__(self, arrays: dict[str, np.ndarray], name: str):
        self.n, self.width = (int(x) for x in arrays[f"{name}_size"])
        self.low, self.high, self.ones = (arrays[f"{name}_{part}"] for part in ("low", "high", "ones"))
        self.zeros = np.arange(len(self.ones)) * WORD - self.ones

    @staticmethod
    def build(values: np.ndarray, name: str) -> dict[str, np.ndarray]:
        """The parts of ascending ``values``, under names that start with ``name``."""
        n, most = len(values), int(values[-1]) if len(values) else 0
        width = max(0, (most // max(n, 1)).bit_length() - 1)
        values = values.astype(np.uint64)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(n)
        bits = np.zeros(((most >> width) + n) // WORD * WORD + 2 * WORD, np.uint8)
        bits[ones] = 1
        high = np.packbits(bits, bitorder="little").view(np.uint64)
        before = np.r_[0, np.cumsum(np.bitwise_count(high).astype(np.int64))[:-1]]
        low = _pack(values & np.uint64(2**width - 1), width)
        return {f"{name}_size": np.array([n, width]), f"{name}_low": low, f"{name}_high": high, f"{name}_ones": before}

    def _low(self, i: np.ndarray) -> np.ndarray:
        word, shift = i * self.width // WORD, (i * self.width % WORD).astype(np.uint64)
        both = self.low[word] >> shift | self.low[word + 1] << (np.uint64(WORD - 1) - shift) << np.uint64(1)
        return (both & np.uint64(2**self.width - 1)).astype(np.int64)

    def get(self, i: np.ndarray) -> np.ndarray:
        """The values at positions ``i``."""
        word = np.searchsorted(self.ones, i, "right") - 1
        one = word * WORD + _select(self.high[word], i - self.ones[word])
        return (one - i << self.width) + self._low(i)

    def _below(self, high: np.ndarray) -> np.ndarray:
        """How many values have a smaller high part than ``high``."""
        k = np.maximum(high - 1, 0)
        word = np.minimum(np.searchsorted(self.zeros, k, "right") - 1, len(self.high) - 1)
        zero = word * WORD + _select(~self.high[word], np.minimum(k - self.zeros[word], WORD - 1))
        return np.where(high > 0, np.minimum(zero - k, self.n), 0)

    def _alike(self, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of values that have the high part ``high``: the ones in a row from its first value's place on."""
        first = self._below(high)
        place = first + high
        zeros = ~self.high[np.minimum(place // WORD, len(self.high) - 1)] >> (place % WORD).astype(np.uint64)
        last = first + np.bitwise_count((zeros & -zeros) - np.uint64(1))
        on = np.flatnonzero(zeros == 0)  # the row goes on in the next word
        last[on] = self._below(high[on] + 1)
        return first, np.minimum(last, self.n)

    def find(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """For each value, its position within ``start`` to ``end``, where the next value not below it is sought; -1 if that is another one."""
        high = np.minimum(values >> self.width, (len(self.high) - 1) * WORD)
        low = values & (2**self.width - 1)
        first, last = self._alike(high)
        first, last = np.maximum(start, first), np.minimum(end, last)
        stop, left = last.copy(), np.flatnonzero(first < last)
        while len(left):
            middle = (first[left] + last[left]) // 2
            less = self._low(middle) < low[left]
            first[left] = np.where(less, middle + 1, first[left])
            last[left] = np.where(less, last[left], middle)
            left = left[first[left] < last[left]]
        inside = np.flatnonzero(first < stop)
        found = np.full(len(values), -1)
        hit = inside[self._low(first[inside]) == low[inside]]
        found[hit] = first[hit]
        return found
