"""A trie in two arrays, built and walked for many keys at once."""

from __future__ import annotations

import numpy as np

_TRIED = 4096


class DoubleArray:
    """Child ``label`` of state ``s`` is state ``t = base[s] + label`` if ``check[t] == s``.

    State 0 is the root.  A free slot has the check -1.
    """

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._low, self._end = 1, 1  # every slot before, and none from, is taken

    def _reach(self, slot: int) -> None:
        while slot >= len(self.check):
            self.base = np.concatenate([self.base, np.zeros_like(self.base)])
            self.check = np.concatenate([self.check, np.full_like(self.check, -1)])

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free slots."""
        size = 2 * count + 64
        while True:
            self._reach(self._low + size)
            found = np.flatnonzero(self.check[self._low:self._low + size] < 0)
            if len(found) >= count:
                return self._low + found[:count]
            size *= 2

    def add(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Give childless ``parents`` all their children and return the new states.

        The pairs are distinct and sorted.  Children of one parent keep the
        distances of their labels; an only child goes to any free slot.
        """
        firsts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(firsts, append=len(parents))
        slots = np.empty(len(parents), np.int64)
        for first, size in zip(firsts[sizes > 1], sizes[sizes > 1]):
            apart = labels[first:first + size] - labels[first]
            tried = self._free(max(1, _TRIED // size))
            self._reach(max(tried[-1], self._end) + apart[-1])
            fits = (self.check[tried[:, None] + apart] < 0).all(axis=1)
            slots[first:first + size] = (tried[fits.argmax()] if fits.any() else self._end) + apart
            self._take(slots[first:first + size], parents[first])
        only = firsts[sizes == 1]
        slots[only] = self._free(len(only))
        self._take(slots[only], parents[only])
        self.base[parents[firsts]] = slots[firsts] - labels[firsts]
        return slots

    def _take(self, slots: np.ndarray, parents: np.ndarray) -> None:
        if len(slots):
            self.check[slots] = parents
            self._end = max(self._end, int(slots[-1]) + 1)
            self._low = int(self._free(1)[0])

    def step(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """The states that lie one label further; -1 where there is none."""
        reached = self.base[states] + labels
        inside = (reached > 0) & (reached < len(self.check))
        return np.where(inside & (self.check[np.where(inside, reached, 0)] == states), reached, -1)
