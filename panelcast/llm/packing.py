"""Packing tokenised documents into sequences of a fixed length with little padding.

Documents are tokenised, ended with id 0, and cut only if longer than a
sequence. Which lengths go together is decided on the histogram of lengths
alone: patterns of one to three documents that fill a sequence are enumerated,
non-negative least squares fits how often to use each, and what is left after
rounding is packed by best fit. Each piece then looks up its place from its
rank among the pieces of its length, so no task sees more than its own rows.

Defined results: a null or empty text is the single id 0; repeated rows are
packed separately; an empty table gives an empty result; other columns are
ignored. The end-of-text token's string in a text is that token. Texts may have any
length, and may be white space throughout.
"""

from __future__ import annotations

import re
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import ship_package
from panelcast.workspace import checkpointed

#: Pieces over so many tokens are planned as if their length were the next multiple of STEP.
EXACT = 256
STEP = 4
RANKED_ROWS = 50_000
CACHED_WORDS = 400_000


class _Unsplittable(Exception):
    """White space that the tokenizer may join across a word break."""


class WordIds(dict):
    """Ids of a space and a word, as bytes; remembers words, which repeat a lot."""

    def __init__(self, encode: Callable[[str], list[int]], piece: Callable[[str], list[int]], end_of_text: int):
        super().__init__()
        self.ids, self.piece, self.end_of_text = encode, piece, array("I", [end_of_text]).tobytes()

    def encode(self, text: str) -> bytes:
        return array("I", self.ids(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _Unsplittable
        if len(self) >= CACHED_WORDS:
            self.clear()
        if word[-1] in ".,!?;:" and word[-2:-1].isalnum():
            ids = self[word[:-1]] + self.encode(word[-1])
        else:
            ids = self.encode(" " + word)
        self[word] = ids
        return ids

    def document(self, text: str) -> bytes:
        """The ids of a whole text."""
        if END_OF_TEXT in text:
            return self.end_of_text.join(map(self.document, text.split(END_OF_TEXT)))
        run = LONG_SPACE.search(text) if len(text) > LONG else None
        if run:
            # One piece for the tokenizer, but for a last character before a word.
            end = run.end() - (run.end() < len(text))
            return (self.document(text[:run.start()]) + array("I", self.piece(text[run.start():end])).tobytes()
                    + self.document(text[end:]))
        return self.sentence(text)

    def sentence(self, text: str) -> bytes:
        """The ids of a text. A new token begins at each space that follows a word."""
        first, *rest = text.split(" ")
        try:
            if not rest or not first or first[-1].isspace():
                return self.encode(text)
            return self.encode(first) + b"".join(map(self.__getitem__, rest))
        except _Unsplittable:
            return self.encode(text)


#: How the byte-level BPE vocabularies of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A token of its own in the vocabularies, with the number after the last rank.
END_OF_TEXT = "<|endoftext|>"
#: Unicode's white space, in runs too long for the pattern above.
LONG = 10_000
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}" % LONG)

_encoders: dict[int, WordIds] = {}


def _encoder(ranks: bytes) -> WordIds:
    """One encoder for each Python worker, kept between tasks."""
    key = hash(ranks)
    if key not in _encoders:
        import tiktoken
        vocabulary = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _encoders.clear()
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens={})
        _encoders[key] = WordIds(encoding.encode_ordinary, encoding._encode_single_piece, len(vocabulary))
    return _encoders[key]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                 doc_id: str = "doc_id", text: str = "text", with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of each document, and the ids if asked for.

    ``tokenizer_file`` lists a byte-level BPE's tokens and ranks, as tiktoken
    reads them. ``ids`` holds little-endian unsigned 32-bit ids. Of a document longer than
    ``capacity`` all pieces but the first are full.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
              ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * with_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part, rows = batch.slice(at, 1024), []
                for key, body in zip(part.column(0).to_pylist(), part.column(1)):
                    ids = encoder.document(body.as_py() or "") + b"\0\0\0\0"
                    start, end = 0, len(ids) // 4 % capacity or min(capacity, len(ids) // 4)
                    while start < len(ids) // 4:
                        own = ids[4 * start:4 * end]
                        rows.append((key, len(rows), start, end - start, crc32(own))
                                    + ((own,) if with_ids else ()))
                        start, end = end, end + capacity
                columns = list(zip(*rows)) or [()] * len(fields)
                starts = np.array(columns[2], np.int64)
                heads = np.maximum.accumulate(np.where(starts == 0, np.arange(len(rows)), 0))
                columns[1] = np.arange(len(rows)) - heads
                yield pa.record_batch([pa.array(c, t) for c, (_, t) in zip(columns, fields)],
                                      schema=pa.schema(fields))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, schema + ", ids binary" * with_ids)


def _patterns(present: np.ndarray, size: int) -> np.ndarray:
    """All ways to fill ``size`` with one to three present lengths, ascending, 0 for none."""
    found = [(0, 0, size)] if present[size] else []
    for a in range(0, size // 3 + 1):
        if a and not present[a]:
            continue
        b = np.arange(max(a, 1), (size - a) // 2 + 1)
        c = size - a - b
        fits = present[b] & present[c]
        found.append(np.stack((np.full(fits.sum(), a), b[fits], c[fits]), 1))
    return np.concatenate([np.atleast_2d(x) for x in found]).astype(int) if found else np.zeros((0, 3), int)


def _fit(patterns: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to the histogram (active set)."""
    n, size = len(patterns), len(wanted)
    x, active, present = np.zeros(n), np.zeros(n, bool), wanted[1:] > 0
    for _ in range(3 * size):
        left = wanted - np.bincount(patterns[active].ravel(), np.repeat(x[active], 3), size)
        left[0] = 0
        pull = left[patterns].sum(1)
        pull[active] = 0
        best = np.argsort(-pull)[:32]
        best = best[pull[best] > max(1.0, 1e-3 * wanted.max())]     # counts are rounded in the end
        if not len(best):
            break
        # Patterns without a common length enter together.
        taken: set[int] = set()
        for k in best:
            lengths = set(patterns[k].tolist()) - {0}
            if not lengths & taken:
                active[k] = True
                taken |= lengths
        while active.any():
            columns = np.zeros((size, int(active.sum())))
            np.add.at(columns, (patterns[active], np.arange(columns.shape[1])[:, None]), 1.0)
            columns = columns[1:][present]
            gram = columns.T @ columns
            gram[np.diag_indices_from(gram)] += 1e-6
            solved = np.linalg.solve(gram, columns.T @ wanted[1:][present])
            if (solved > 0).all():
                x[:] = 0
                x[active] = solved
                break
            old, at = x[active], np.flatnonzero(active)
            low = solved <= 0
            step = np.min(old[low] / np.maximum(old[low] - solved[low], 1e-12))
            x[at] = old + step * (solved - old)
            drop = low & (x[at] <= 1e-9)
            x[at[drop]], active[at[drop]] = 0, False
    return x


def plan_sequences(histogram: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill sequences: (how many sequences, [(length, times in each), ...]).

    ``histogram[k]`` counts the pieces of length k; the last index is a sequence's size.
    """
    left, size, plan = histogram.astype(int).copy(), len(histogram) - 1, []
    patterns = _patterns(left > 0, size)
    repeats = _fit(patterns, left.astype(float)) if len(patterns) else np.zeros(0)
    for k in np.argsort(-repeats):
        lengths, times = np.unique(patterns[k][patterns[k] > 0], return_counts=True)
        n = int(min(round(repeats[k]), (left[lengths] // times).min()))
        if n > 0:
            left[lengths] -= n * times
            plan.append((n, list(zip(lengths.tolist(), times.tolist()))))
    # Best fit, longest first; sequences with equal contents are handled as one entry.
    spaces: dict[int, list] = defaultdict(list)
    for length in range(size, 0, -1):
        n = int(left[length])
        while n:
            room = min((s for s, entries in spaces.items() if s >= length and entries), default=None)
            if room is None:
                each = min(size // length, n)
                spaces[size - each * length].append((n // each, [(length, each)]))
                n %= each
                continue
            many, held = spaces[room].pop()
            each = min(room // length, n)
            used = min(many, n // each)
            if many > used:
                spaces[room].append((many - used, held))
            spaces[room - each * length].append((used, held + [(length, each)]))
            n -= used * each
    return plan + [entry for entries in spaces.values() for entry in entries]


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """The pieces with their ``sequence_id`` and ``offset``; pass a checkpointed table.

    Rows are numbered within (length, salt) groups of bounded size, so pieces of
    one very common length are numbered by many tasks.
    """
    rounded = F.least(F.ceil(F.col("length") / STEP) * STEP, F.lit(capacity))
    sized = pieces.withColumn("planned", F.when(F.col("length") <= EXACT, F.col("length")).otherwise(rounded).cast("int"))
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sized.groupBy("planned").count().collect():
        histogram[row["planned"]] = row["count"]
    ranges, sequence, used = [], 0, defaultdict(int)
    for n, contents in plan_sequences(histogram):
        for length, times in contents:
            ranges.append((length, used[length], times, sequence))
            used[length] += n * times
        sequence += n
    table = np.array(sorted(ranges), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    salts = max(64, int(histogram.max()) // RANKED_ROWS)
    salted = sized.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)))
    before = Window.partitionBy("planned").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = salted.groupBy("planned", "salt").count().select(
        "planned", "salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    ranked = salted.withColumn("nth", F.row_number().over(
        Window.partitionBy("planned", "salt").orderBy("doc_id", "piece", "ids_crc32"))
    ).join(firsts, ["planned", "salt"]).withColumn("rank", F.col("first") + F.col("nth") - 1)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planned, rank = (batch.column(k).to_numpy().astype(np.int64) for k in (0, 1))
            _, first, times, base = table[np.searchsorted(keys, (planned << 44) + rank, "right") - 1].T
            yield pa.record_batch([*batch.columns[2:], pa.array(base + (rank - first) // times)],
                                  names=[*batch.schema.names[2:], "sequence_id"])

    fields = "doc_id long, piece int, start long, length long, ids_crc32 long"
    placed = ranked.select("planned", "rank", "doc_id", "piece", "start", "length", "ids_crc32") \
        .mapInArrow(look_up, fields + ", sequence_id long")
    inside = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "doc_id", "piece", "start").rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(inside), F.lit(0)))


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each piece of each document goes: its sequence and the offset in it."""
    return pack(checkpointed(token_pieces(docs, tokenizer_file, capacity, doc_id, text)), capacity)


def token_sequences(docs: DataFrame, placed: DataFrame, tokenizer_file: str, capacity: int = 2048,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(sequence_id, ids): the packed sequences themselves, for documents with unique ids."""
    pieces = token_pieces(docs, tokenizer_file, capacity, doc_id, text, with_ids=True)
    parts = placed.select("doc_id", "piece", "sequence_id", "offset").join(
        pieces.select("doc_id", "piece", "ids"), ["doc_id", "piece"])
    return parts.groupBy("sequence_id").agg(
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda a, p: F.concat(a, p["ids"])).alias("ids"))
