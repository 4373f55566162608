"""Word and shingle hashes of many texts at once, from their Arrow buffers.

All arithmetic is vectorised over the UTF-8 bytes of a slice of documents, so a
Python worker needs neither a string object nor a loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21
SLICE_DOCS = 1 << 12
#: Bits of a shingle's hash; the others hold the document's place in its slice.
SHINGLE_BITS = 52

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def inverse_powers(n: int) -> np.ndarray:
    """What a difference of running hashes is multiplied with, by its first byte's position."""
    return _power_tables(n)[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit hash."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xA0761D6478BD642F)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """The words of a slice of documents: byte ranges, and each document's range of words."""

    data: np.ndarray      # all bytes of the slice
    offsets: np.ndarray   # byte range of each document
    starts: np.ndarray    # first byte of each word
    ends: np.ndarray      # byte after each word
    bounds: np.ndarray    # word range of each document
    prefix: np.ndarray    # running polynomial hash over the ASCII-lower-cased bytes

    def hashes(self, length: int | None = None) -> np.ndarray:
        """Hash of each word, or of its first ``length`` bytes (of all of it, if shorter)."""
        ends = self.ends if length is None else np.minimum(self.ends, self.starts + length)
        _, inverse = _power_tables(len(self.prefix))
        return mix((self.prefix[ends] - self.prefix[self.starts]) * inverse[self.starts])

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(texts: pa.Array, breaks: np.ndarray = _SPACE) -> Iterator[tuple[int, int, Words]]:
    """(first row, row after the last, words) of slices of a column; null counts as empty.

    ``breaks`` marks the bytes that part words: white space, if nothing else is asked for.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), at + SLICE_DOCS, len(texts))
        yield at, to, _words(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at], breaks)
        at = to


def _words(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray) -> Words:
    n = len(data)
    inside = np.zeros(n + 1, bool)
    np.logical_not(breaks[data], out=inside[:n])
    first = inside[:n].copy()
    first[1:] &= ~inside[:n - 1]
    last = inside[:n] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    first[edges] |= inside[edges]          # a document's end also ends its last word
    last[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    power, _ = _power_tables(n + 1)
    prefix = np.zeros(n + 1, np.uint64)
    np.cumsum(_LOWER[data] * power[:n], out=prefix[1:])
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets), prefix)


def shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles of ``width`` words: (sorted keys, bounds).

    A key's upper bits are the document's place in the slice. A document of
    fewer words has all of them as its one shingle; without words it has none.
    """
    h, counts, bounds = words.hashes(), words.counts, words.bounds
    n = len(h)
    run = h.copy()
    for k in range(1, min(width, n)):
        run[:n - k] = mix(run[:n - k] * np.uint64(3) + h[k:])
    doc = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    whole = np.arange(n) + width <= np.repeat(bounds[1:], counts)
    for d in np.flatnonzero((counts > 0) & (counts < width)):
        joined = h[bounds[d]:bounds[d] + 1]
        for k in range(bounds[d] + 1, bounds[d + 1]):
            joined = mix(joined * np.uint64(3) + h[k:k + 1])
        run[bounds[d]], whole[bounds[d]] = joined[0], True
    keys = np.sort((doc[whole] << np.uint64(SHINGLE_BITS)) | (run[whole] >> np.uint64(64 - SHINGLE_BITS)))
    if len(keys):
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))]
    edges = np.arange(len(counts), dtype=np.uint64) << np.uint64(SHINGLE_BITS)
    return keys, np.append(np.searchsorted(keys, edges), len(keys))


def to_binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    data = np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1)
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(data.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def from_binary(values: pa.Array, dtype: type, columns: int) -> np.ndarray:
    """The matrix whose rows ``to_binary`` has made."""
    if not len(values):
        return np.zeros((0, columns), dtype)
    _, offsets, data = values.buffers()
    first = int(np.frombuffer(offsets, np.int32)[values.offset])
    size = np.dtype(dtype).itemsize * columns
    return np.frombuffer(data, np.uint8)[first:first + len(values) * size].view(dtype).reshape(-1, columns)
