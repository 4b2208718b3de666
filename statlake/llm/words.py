"""Word and word-sequence hashes of whole Arrow text columns, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  All functions work on the column's byte buffer, so
no Python object is made per word, and in steps of about one megabyte, so the
working memory does not grow with a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_STEP = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 3
_SEQUENCE_BASE = 0xD1342543DE82EF95
_SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    if lower:
        values[65:91] = values[97:123]
    values[list(_SPACES)] = 0
    return values


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    both = []
    for factor in (_BASE, pow(_BASE, -1, 1 << 64)):
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        both.append(np.multiply.accumulate(row))
    return both[0], both[1]


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``limit`` bytes of text, or one row."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0))
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and each text's offset in them; a null text is empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    wide = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offsets, wide)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hash of every word in order, offsets of each text's words in that array).

    ``lower`` folds A-Z to a-z first.
    """
    data, offsets = column_bytes(texts)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    is_space = np.zeros(256, bool)
    is_space[list(_SPACES)] = True
    inside = ~is_space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    hashes = np.empty(len(starts), np.uint64)
    values, at = _byte_values(lower), 0
    while at < len(starts):
        stop = int(np.searchsorted(starts, starts[at] + _STEP))
        end = starts[stop] if stop < len(starts) else len(data)
        here = starts[at:stop] - starts[at]
        size = int(end - starts[at])
        up, down = _powers(2 * _STEP) if size <= 2 * _STEP else _powers.__wrapped__(size)
        terms = values[data[starts[at]:end]] * up[:size]
        hashes[at:stop] = np.add.reduceat(terms, here) * down[here]
        at = stop
    return mix(hashes), np.searchsorted(starts, offsets)


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words that start at each position (shorter at the end: left out)."""
    if len(hashes) < length:
        return np.zeros(0, np.uint64)
    count = len(hashes) - length + 1
    total, done = np.zeros(count, np.uint64), 0
    span, block = 1, hashes
    while True:  # join blocks of 1, 2, 4, ... words, as the bits of length say
        if length & span:
            total += block[done:done + count] * np.uint64(pow(_SEQUENCE_BASE, done, 1 << 64))
            done += span
        if done == length:
            return mix(total)
        block = block[:-span] + block[span:] * np.uint64(pow(_SEQUENCE_BASE, span, 1 << 64))
        span *= 2


def starts_within(offsets: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` words from each position lie in one text."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(len(ends)) + length <= ends
