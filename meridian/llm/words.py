"""Words, lines and n-grams of whole columns of texts as NumPy arrays, for use inside Arrow tasks.

A word is a run of bytes other than space and the controls 9-13. Hashes are 64 bits wide and depend on
the hashed bytes alone, so equal words, lines and n-grams get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_HASH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and the bounds of each text; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of text, so that arrays stay small.

    Workers outlive their tasks, so memory that Arrow keeps for later is given back after each batch.
    """
    for batch in batches:
        _, bounds = text_bytes(batch.column(column))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
            yield batch.slice(row, end - row)
            row = end
        pa.default_memory_pool().release_unused()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        _powers = tuple(
            np.cumprod(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)], dtype=np.uint64)
            for base in (_BASE, pow(_BASE, -1, 1 << 64))
        )
    return _powers


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span of bytes; spans are in order and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _HASH_BYTES, "right")))
        first = starts[i]
        part = data[first : ends[j - 1]].astype(np.uint64)
        powers, inverse = _powers_to(max(_HASH_BYTES, len(part)) + 1)
        part += np.uint64(1)
        part *= powers[: len(part)]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part, out=sums[1:])
        a, b = starts[i:j] - first, ends[i:j] - first
        out[i:j] = mix((sums[b] - sums[a]) * inverse[a] + (b - a).astype(np.uint64))
        i = j
    return out


@dataclass
class Words:
    """The words of some texts: where they lie in ``data``, and the bounds of each text's words."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def _cut(filled: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of True, none of which crosses a text's bounds."""
    if not len(filled):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = filled[edges]
    ends = filled.copy()
    ends[:-1] &= ~filled[1:]
    edges = edges[1:] - 1
    ends[edges] = filled[edges]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words_of(column: pa.Array, lower: bool = False, punctuation: bool = True) -> Words:
    """Find all words; with ``lower``, letters A-Z are lower-cased first; without ``punctuation``, it parts words."""
    data, bounds = text_bytes(column)
    if lower:
        data = _LOWER[data]
    starts, ends = _cut(~(_BLANK if punctuation else _NO_LETTER)[data], bounds)
    return Words(data, bounds, starts, ends, np.searchsorted(starts, bounds))


def lines_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of each line; every text has one line more than it has line feeds."""
    feeds = np.flatnonzero(data == 10)
    counts = np.diff(np.searchsorted(feeds, bounds)) + 1
    owners = np.repeat(np.arange(len(bounds) - 1), counts)
    last = np.cumsum(counts) - 1
    ends = np.empty(len(owners), np.int64)
    inner = np.ones(len(owners), bool)
    inner[last] = False
    ends[inner], ends[last] = feeds, bounds[1:]
    starts = np.empty(len(owners), np.int64)
    starts[1:] = ends[:-1] + 1
    starts[last - counts + 1] = bounds[:-1]
    return starts, ends, owners


def ngrams(hashes: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash the ``n`` words from each place on; the second result marks places with that many left in their text."""
    out = np.zeros(len(hashes), np.uint64)
    for k in range(n):
        out[: max(0, len(hashes) - k)] += hashes[k:] * np.uint64(pow(_BASE, k + 1, 1 << 64))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes))
    return mix(out), left >= n


def shingles(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``n``-word shingles in rising order, and their bounds.

    A text with fewer words has its whole sequence as its one shingle; a text without words has none.
    """
    hashes = words.hashes()
    values, full = ngrams(hashes, words.bounds, n)
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    for text in short:
        a, b = words.bounds[text], words.bounds[text + 1]
        own, _ = ngrams(hashes[a:b], np.array([0, b - a]), int(b - a))
        values[a], full[a] = mix(own[:1] + np.uint64(b - a))[0], True
    counts = np.add.reduceat(np.r_[full, False], words.bounds[:-1]) * (words.counts > 0) if len(words.counts) else words.counts
    values, bounds = values[full], np.r_[0, np.cumsum(counts)].astype(np.int64)
    for a, b in zip(bounds[:-1], bounds[1:]):
        values[a:b].sort()
    fresh = np.ones(len(values), bool)
    fresh[1:] = values[1:] != values[:-1]
    fresh[bounds[:-1][counts > 0]] = True
    return values[fresh], np.r_[0, np.cumsum(fresh)][bounds]


def ragged(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from flat values and bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))
