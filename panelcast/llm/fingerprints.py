"""Fingerprints of texts as sums of hashed paragraphs.

A paragraph is a line. Each one is hashed to a wide vector, and a text's fingerprint is
the sum of its paragraphs' vectors modulo powers of two. So their order doesn't matter,
and a paragraph can be added to or taken from a fingerprint without the text.

The vector's last number is a 64-bit hash of the line. The others add up a sign for each
bit of its sentences' hashes, so that fingerprints also measure likeness: the product of
two estimates how many sentences the texts share, within about 6 per cent of their size.

Defined results: a null text counts as empty; an empty text is one blank line; equal
texts have equal fingerprints; texts may have any length; beyond 32,767 copies of one
sentence its signs wrap, which leaves equality intact but not likeness.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNS = 256
#: Bytes of a fingerprint: the sums of signs modulo 2**16, and the sum modulo 2**64.
SIZE = 2 * SIGNS + 8
SENTENCE_END = r"[.!?] +|\n"
HASHED_AT_ONCE = 1 << 14


def _pack(signs: np.ndarray, sums: np.ndarray) -> pa.Array:
    """Fingerprints from their two parts."""
    data = np.empty((len(signs), SIZE), np.uint8)
    data[:, :2 * SIGNS] = signs.astype("<i2").view(np.uint8)
    data[:, 2 * SIGNS:] = sums.astype("<u8").reshape(-1, 1).view(np.uint8)
    return pa.array(list(map(bytes, data)), pa.binary())


def _unpack(fingerprints: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The two parts of fingerprints; of a missing one, zeros."""
    data = np.frombuffer(b"".join(f or bytes(SIZE) for f in fingerprints.to_pylist()), np.uint8).reshape(-1, SIZE)
    return (np.ascontiguousarray(data[:, :2 * SIGNS]).view("<i2"),
            np.ascontiguousarray(data[:, 2 * SIGNS:]).view("<u8")[:, 0])


def _digests(parts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some lists' strings at a time: (row, first string of each row, digests)."""
    owner, values = pc.list_parent_indices(parts).to_numpy(), parts.flatten().cast(pa.large_binary())
    for at in range(0, len(values), HASHED_AT_ONCE):
        part = values.slice(at, HASHED_AT_ONCE).to_pylist()
        rows = owner[at:at + len(part)]
        first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
        digests = b"".join([hashlib.sha256(x).digest() for x in part])
        yield rows[first], first, np.frombuffer(digests, np.uint8).reshape(-1, SIGNS // 8)


def _hashed(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    signs, sums = np.zeros((len(texts), SIGNS), np.int16), np.zeros(len(texts), np.uint64)
    for rows, first, digests in _digests(pc.split_pattern(texts, "\n")):
        sums[rows] += np.add.reduceat(digests[:, :8].copy().view("<u8")[:, 0], first)
    blank = np.unpackbits(np.frombuffer(hashlib.sha256(b"").digest(), np.uint8)).astype(np.int16) * 2 - 1
    for rows, first, digests in _digests(pc.split_pattern_regex(texts, SENTENCE_END)):
        bits = np.unpackbits(digests, axis=1).astype(np.int8) * 2 - 1
        bits[(bits == blank).all(1)] = 0
        signs[rows] += np.add.reduceat(bits, first, axis=0, dtype=np.int16)
    return _pack(signs, sums)


def _summed(left: pa.Array, right: pa.Array, sign: int) -> pa.Array:
    (a, x), (b, y) = _unpack(left), _unpack(right)
    return _pack(a + b if sign > 0 else a - b, x + y if sign > 0 else x - y)


def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    (a, x), (b, y) = _unpack(left), _unpack(right)
    a, b = a.astype(float), b.astype(float)
    size = np.sqrt((a * a).sum(1) * (b * b).sum(1))
    cosine = np.clip((a * b).sum(1) / np.maximum(size, 1), 0, 1)
    return pa.array(np.where((a == b).all(1) & (x == y), 1.0, cosine))


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text, as binary."""
    @F.arrow_udf("binary")
    def run(texts: pa.Array) -> pa.Array:
        return _hashed(texts)
    return run(text)


def with_paragraphs(fingerprints: Column, added: Column) -> Column:
    """The fingerprint of texts to which those behind the fingerprints ``added`` have been added."""
    @F.arrow_udf("binary")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return _summed(a, b, 1)
    return run(fingerprints, added)


def without_paragraphs(fingerprints: Column, removed: Column) -> Column:
    """The fingerprint of texts from which those behind the fingerprints ``removed`` have been taken."""
    @F.arrow_udf("binary")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return _summed(a, b, -1)
    return run(fingerprints, removed)


def likeness(left: Column, right: Column) -> Column:
    """From 0 to 1, how far two fingerprints' texts share their sentences; 1 if they are equal."""
    @F.arrow_udf("double")
    def run(a: pa.Array, b: pa.Array) -> pa.Array:
        return _alike(a, b)
    return run(left, right)
