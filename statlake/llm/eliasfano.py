"""Monotone integers in few bits, with successor search for many values at once."""

from __future__ import annotations

import numpy as np

_AT_ONCE = 1 << 16


class EliasFano:
    """Sorted integers split into low bits, kept as they are, and high bits.

    The high bits are written in unary: for each high value in turn a one per
    member and then a zero.  A count of the zeros before every 64 bits finds
    the members of a high value; among these the low bits are searched.  All
    parts are plain arrays, fit to be mapped from a file or a message.
    """

    def __init__(self, values: np.ndarray):
        values = values.astype(np.uint64)
        count, top = len(values), int(values[-1]) if len(values) else 0
        width = next(w for w in (8, 16, 32, 64) if w == 64 or top >> w <= 2 * max(count, 1))
        self.width = np.uint64(min(width, 63))
        self.low = (values & np.uint64((1 << int(self.width)) - 1)).astype(f"u{width // 8}")
        high = (values >> self.width).astype(np.int64)
        self.most = int(high[-1]) if count else 0
        bits = np.zeros((count + self.most + 1 + 63) // 64 * 64, np.uint8)
        bits[high + np.arange(count)] = 1
        self.unary = np.packbits(bits).reshape(-1, 8)
        self.zeros = np.concatenate([[0], np.cumsum(64 - bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))])

    def _members_before(self, high: np.ndarray) -> np.ndarray:
        """How many members have a smaller high value: the ones before zero number ``high``."""
        block = np.searchsorted(self.zeros, high, side="left") - 1
        block = np.maximum(block, 0)
        empty = np.unpackbits(self.unary[block], axis=1) == 0
        nth = np.cumsum(empty, axis=1, dtype=np.int8)
        at = (nth == (high - self.zeros[block])[:, None]).argmax(axis=1)
        return np.where(high > 0, block * 64 + at + 1 - high, 0)

    def find(self, values: np.ndarray) -> np.ndarray:
        """Position of the first member not below each value."""
        return self._search(values)[0]

    def index(self, values: np.ndarray) -> np.ndarray:
        """Position of the first member equal to each value, or -1."""
        found, equal = self._search(values)
        return np.where(equal, found, -1)

    def _search(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found, equal = np.empty(len(values), np.int64), np.zeros(len(values), bool)
        for first in range(0, len(values), _AT_ONCE):
            part = values[first:first + _AT_ONCE].astype(np.uint64)
            high = (part >> self.width).astype(np.int64)
            inside = np.minimum(high, self.most)
            start, stop = self._members_before(inside), self._members_before(inside + 1)
            low = (part & np.uint64((1 << int(self.width)) - 1)).astype(self.low.dtype)
            start = np.where(high > self.most, stop, start)
            end = stop
            while (open_ := start < stop).any():
                middle = (start + stop) // 2
                below = open_ & (self.low[np.minimum(middle, len(self.low) - 1)] < low)
                start, stop = np.where(below, middle + 1, start), np.where(open_ & ~below, middle, stop)
            found[first:first + _AT_ONCE] = start
            if len(self.low):
                equal[first:first + _AT_ONCE] = (start < end) & (self.low[np.minimum(start, len(self.low) - 1)] == low)
        return found, equal
