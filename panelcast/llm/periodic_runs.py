"""Stretches of words that repeat with a period, by block convolution.

The words of many texts stand in one sequence, parted by words that occur once. At
each dyadic scale it is cut into blocks. A number-theoretic transform gives, for each
block and each place in the window behind it, the exact sum of squared differences of
word codes; where that is zero, the block comes back at that distance. Such a distance
is extended word by word to the longest stretch that keeps it as a period. Every run of
two periods or more holds a whole block at one of the scales, so none is missed.

Defined results: null and empty texts have no runs; words are runs of anything but
ASCII white space, compared exactly; a text may have any length, and needs memory in
proportion to it; repeated rows give the same runs; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package

MIN_LENGTH = 12
#: 119 * 2**23 + 1, with a root of unity for each power of two up to 2**23.
PRIME = 998_244_353
ROOT = 3
SLICE_BYTES = 1 << 20
#: Words in a block at most; periods over four times as long take several windows.
MOST_BLOCK = 1 << 20
TRANSFORM_CELLS = 1 << 20

_P = np.uint64(PRIME)
_twiddles: dict[tuple[int, bool], list[np.ndarray]] = {}


def _steps(n: int, inverse: bool) -> list[np.ndarray]:
    """The roots of unity that each halving of a transform of length n uses."""
    if (n, inverse) not in _twiddles:
        steps, size = [], n
        while size > 1:
            base = pow(ROOT, (PRIME - 1) // size, PRIME)
            base = pow(base, -1, PRIME) if inverse else base
            powers = np.ones(1, np.uint64)
            while len(powers) < size // 2:
                powers = np.concatenate((powers, powers * np.uint64(pow(base, len(powers), PRIME)) % _P))
            steps.append(powers)
            size //= 2
        _twiddles[n, inverse] = steps
    return _twiddles[n, inverse]


def transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    a = rows
    for powers in _steps(rows.shape[1], False):
        halves = a.reshape(len(rows), -1, 2, len(powers))
        left, right = halves[:, :, 0], halves[:, :, 1]
        out = np.empty_like(halves)
        np.add(left, right, out=out[:, :, 0])
        np.subtract(out[:, :, 0], _P, out=out[:, :, 0], where=out[:, :, 0] >= _P)
        out[:, :, 1] = (left + (_P - right)) * powers % _P
        a = out
    return a.reshape(rows.shape)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows that :func:`transform` has been given."""
    a, n = rows, rows.shape[1]
    for powers in reversed(_steps(n, True)):
        halves = a.reshape(len(rows), -1, 2, len(powers))
        left, right = halves[:, :, 0], halves[:, :, 1] * powers % _P
        out = np.empty_like(halves)
        out[:, :, 0] = left + right
        out[:, :, 1] = left + (_P - right)
        np.subtract(out, _P, out=out, where=out >= _P)
        a = out
    return a.reshape(rows.shape) * np.uint64(pow(n, -1, PRIME)) % _P


def _distances(codes: np.ndarray, squares: np.ndarray, starts: np.ndarray, size: int,
               first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of every block that comes back ``first`` to ``last`` words on.

    ``squares`` are running sums of squared codes. Sums are exact modulo the prime, so no
    equal stretch is missed; a chance zero doesn't survive the comparison that follows.
    """
    found = [(np.zeros(0, np.int64),) * 2]
    width, many = 4 * size, max(1, TRANSFORM_CELLS // (4 * size))
    for at in range(0, len(starts), many):
        s = starts[at:at + many, None]
        blocks = np.zeros((len(s), width), np.uint64)
        blocks[:, :size] = codes[s + np.arange(size)[::-1]]
        blocks, own = transform(blocks), squares[s + size] - squares[s]
        for low in range(first, last + 1, 3 * size):
            steps = np.arange(low, min(low + 3 * size, last + 1))
            windows = np.zeros((len(s), width), np.uint64)
            reach = np.minimum(s + low + np.arange(len(steps) + size - 1), len(codes) - 1)
            windows[:, :reach.shape[1]] = codes[reach]
            product = inverse_transform(blocks * transform(windows) % _P)[:, size - 1:size - 1 + len(steps)]
            theirs = np.minimum(s + steps, len(codes) - size)
            total = own + squares[theirs + size] - squares[theirs]
            block, step = np.nonzero(total % _P == product * np.uint64(2) % _P)
            found.append((s[block, 0], steps[step]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _reach(words: np.ndarray, at: int, period: int, step: int) -> int:
    """How many words from ``at`` on, or before it, equal those a period behind them."""
    end = (len(words) - period - at) if step > 0 else at
    got, size = 0, 64
    while got < end:
        n = min(size, end - got)
        lo = at + got if step > 0 else at - got - n
        equal = words[lo:lo + n] == words[lo + period:lo + period + n]
        if not equal.all():
            return got + int(np.argmin(equal if step > 0 else equal[::-1]))
        got, size = got + n, 2 * size
    return got


def find_runs(words: np.ndarray, limits: np.ndarray | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every maximal periodic stretch of a sequence of word numbers.

    A stretch has its smallest period, and at least two periods and 12 words. ``limits``
    holds the end of each word's text, where the sequence consists of several.
    """
    n = len(words)
    if n < MIN_LENGTH:
        return []
    limits = np.full(n, n) if limits is None else limits
    pairs = words[:-1] * (int(words.max()) + 1) + words[1:]
    order = np.argsort(pairs, kind="stable")
    behind = np.full(n, n)                      # distance to the same two words' next place in the text
    same = (pairs[order[1:]] == pairs[order[:-1]]) & (order[1:] < limits[order[:-1]] - 1)
    behind[order[:-1][same]] = (order[1:] - order[:-1])[same]
    codes = np.random.default_rng(5).integers(1, PRIME, int(words.max()) + 1).astype(np.uint64)[words]
    squares = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes * codes % _P)))
    longest = int(np.max(limits - np.arange(n)))
    runs: dict[tuple[int, int], int] = {}
    covered = np.zeros(n, np.int64)             # how far runs of periods up to the block size reach
    scale = 2
    while (first := 2 * scale - 1 if scale > 2 else 1) <= longest // 2:
        last, size = 4 * scale - 2, min(scale, MOST_BLOCK)
        # A block with two words that its window lacks can't come back there. One deep in a run
        # of short period would only meet that run again.
        starts = np.arange(0, n - size + 1, size)
        farthest = behind[:starts[-1] + size].copy()
        farthest[starts + size - 1] = 0
        starts = starts[(np.maximum.reduceat(farthest, starts) <= last)
                        & (covered[starts] < np.minimum(starts + last + size, limits[starts]))]
        starts, periods = _distances(codes, squares, starts, size, first, last)
        end = starts + periods + size
        new = (end <= limits[starts]) & (end > covered[starts])
        seen: dict[int, int] = {}               # by period, the end of the stretch extended last
        for s, p in sorted(zip(starts[new].tolist(), periods[new].tolist())):
            if s < seen.get(p, 0) or not np.array_equal(words[s:s + size], words[s + p:s + p + size]):
                continue
            left, right = s - _reach(words, s, p, -1), s + _reach(words, s, p, 1)
            seen[p] = right
            if right - left >= max(p, MIN_LENGTH - p):
                runs[left, right + p] = min(p, runs.get((left, right + p), p))
        scale *= 2
        for (start, end), p in runs.items():
            if p <= scale and (p > scale // 2 or scale == 4):
                np.maximum(covered[start:end], end, out=covered[start:end])
    return sorted((start, end - start, p) for (start, end), p in runs.items())


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The column in slices of a bounded number of bytes, or of one text."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, "right"))
        yield texts.slice(at, max(1, to - at))
        at += max(1, to - at)


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Word counts, runs and the words kept of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    words, edges = split.flatten(), split.offsets.to_numpy() - split.offsets[0].as_py()
    real = pc.binary_length(words).to_numpy() > 0
    edges = np.concatenate(([0], np.cumsum(real)))[edges]
    words = words.filter(pa.array(real))
    counts = np.diff(edges)
    # Texts stand one place apart, behind a number of their own.
    text = np.repeat(np.arange(len(counts)), counts)
    numbers = np.arange(len(words) + len(counts)) + len(words)
    places = np.arange(len(words)) + text
    numbers[places] = words.dictionary_encode().indices.to_numpy()
    starts = edges[:-1] + np.arange(len(counts))
    runs = find_runs(numbers, np.repeat(starts + counts, counts + 1))
    found = np.array(runs, np.int64).reshape(-1, 3)
    owner = np.searchsorted(starts, found[:, 0], "right") - 1
    dropped = np.zeros(len(numbers) + 1, np.int64)
    np.add.at(dropped, found[:, 0] + found[:, 2], 1)
    np.add.at(dropped, found[:, 0] + found[:, 1], -1)
    kept = np.cumsum(dropped)[places] == 0
    found[:, 0] -= starts[owner]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner, np.arange(len(counts) + 1)), pa.int32()),
        pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["start", "length", "period"]))
    left = pa.ListArray.from_arrays(
        pa.array(np.concatenate(([0], np.cumsum(kept)))[edges], pa.int32()), words.filter(pa.array(kept)))
    return pa.array(counts), listed, pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, runs, collapsed): each text's runs, and the text without their repeats.

    ``runs`` lists (start, length, period), counted in words, by start and period. Of a run,
    ``collapsed`` keeps the first period; words are joined by single blanks.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in _slices(batch.column(1)):
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), *_collapse(texts)],
                                      names=["doc_id", "n_words", "runs", "collapsed"])
                at += len(texts)

    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string")).mapInArrow(
        run, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, n_words long, "
             "runs array<struct<start: long, length: long, period: long>>, collapsed string")
