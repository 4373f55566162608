"""Language identification by unigram pieces, summed over all segmentations.

The pieces come from a fixed public vocabulary; each language has its own
probabilities for them, counted on a bounded sample of its labelled documents, so
rare languages are learned as well. A
word's probability in a language is the sum over every way to cut it into
pieces, which the forward algorithm adds up for many words at once. Words are
remembered between documents.

Defined results: a null text, or one without a letter, is ``und`` with score 0;
rows without a language don't train; without any labelled row every text is
``und``; words longer than 32 bytes are scored in stretches of 32.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import bounded_sample_of_each
from panelcast.llm.textbytes import Words, inverse_powers, mix, slices
from panelcast.session import ship_package

#: Documents of each language.
TRAINING_DOCS = 1_000
STRETCH = 32
SMOOTHING = 0.5
#: Probability of a byte that no piece covers.
BYTE = 1e-7
REMEMBERED = 1 << 19

_START = np.uint64(0x5851F42D4C957F2D)
_LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def fit(labelled: DataFrame, vocabulary_file: str, docs: int = TRAINING_DOCS) -> dict | None:
    """Piece probabilities by language from rows (doc_id, text, lang)."""
    ship_package(labelled.sparkSession)
    with open(vocabulary_file, "rb") as file:
        model = labelled.sparkSession.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from sentencepiece import SentencePieceProcessor
        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), object)
            texts = [x.lower() for x in batch.column(0).to_pylist()]
            for lang in set(langs):
                own = [x for x, y in zip(texts, langs) if y == lang]
                ids = np.concatenate([np.array(x, np.int64) for x in processor.encode(own, num_threads=1)]
                                     or [np.zeros(0, np.int64)])
                piece, n = np.unique(ids, return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(piece), pa.string()), pa.array(piece),
                                       pa.array(n)], names=["lang", "piece", "n"])

    known = labelled.filter("lang is not null and text is not null")
    counts = bounded_sample_of_each(known, docs, "lang", "doc_id").select("text", "lang").mapInArrow(
        count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect()
    if not counts:
        return None
    from sentencepiece import SentencePieceProcessor
    processor = SentencePieceProcessor(model_proto=model.value)
    langs = sorted({r["lang"] for r in counts})
    table = np.full((processor.get_piece_size(), len(langs)), SMOOTHING)
    for r in counts:
        table[r["piece"], langs.index(r["lang"])] += r["n"]
    merged: dict[tuple[bool, bytes], np.ndarray] = {}
    for k, p in enumerate(table / table.sum(0)):
        piece = processor.id_to_piece(k)
        body = piece.removeprefix("▁").lower().encode()
        if len(body.split()) == 1 and not processor.is_control(k) and not processor.is_byte(k):
            key = piece.startswith("▁"), body
            merged[key] = merged.get(key, 0) + p
    texts = pa.array([body.decode() for _, body in merged])
    hashes = np.concatenate([w.hashes() for _, _, w in slices(texts)])
    hashes[np.array([first for first, _ in merged], bool)] ^= _START
    order = np.argsort(hashes)
    return {"langs": langs, "longest": max(len(body) for _, body in merged), "hashes": hashes[order], "p": np.stack(list(merged.values()))[order]}


class Scorer:
    """Log-probabilities of words in each language, remembering words seen before."""

    def __init__(self, model: dict):
        self.hashes, self.p = model["hashes"], np.vstack((model["p"], np.zeros(len(model["langs"]))))
        self.longest = model["longest"]
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes >> np.uint64(44)] = True
        self.seen = np.zeros(REMEMBERED, np.uint64)
        self.logs = np.zeros((REMEMBERED, len(model["langs"])), np.float32)

    def _pieces(self, h: np.ndarray) -> np.ndarray:
        """The row of each hash in the probability table; the last, all zero, if unknown."""
        found = np.full(len(h), len(self.hashes))
        at = np.flatnonzero(self.maybe[h >> np.uint64(44)])
        rows = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        hit = self.hashes[rows] == h[at]
        found[at[hit]] = rows[hit]
        return found

    def _forward(self, words: Words, inverse: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The forward algorithm over many words: alpha[i] sums all ways to cut the first i bytes."""
        order = np.argsort(starts - ends, kind="stable")
        starts, size = starts[order], (ends - starts)[order]
        longest = int(size[0]) if len(size) else 0
        alpha = np.zeros((longest + 1, len(starts), self.p.shape[1]))
        alpha[0] = 1
        for i in range(longest):
            for k in range(1, min(self.longest, longest - i) + 1):
                n = int(np.searchsorted(-size, -(i + k), "right"))   # words that reach this far
                at = starts[:n] + i
                h = mix((words.prefix[at + k] - words.prefix[at]) * inverse[at])
                rows = self._pieces(h if i else h ^ _START)
                if i == 0:
                    inner = self._pieces(h)
                    p = self.p[rows] + 0.1 * self.p[inner]
                else:
                    p = self.p[rows]
                alpha[i + k, :n] += alpha[i, :n] * (p + BYTE if k == 1 else p)
        result = np.empty((len(starts), self.p.shape[1]))
        result[order] = np.log(alpha[size, np.arange(len(starts))])
        return result

    def documents(self, words: Words, inverse: np.ndarray) -> np.ndarray:
        """The log-probability of each document in each language."""
        pieces = -(-(words.ends - words.starts) // STRETCH)
        nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(words.starts, pieces) + STRETCH * nth
        ends = np.minimum(np.repeat(words.ends, pieces), starts + STRETCH)
        h = mix((words.prefix[ends] - words.prefix[starts]) * inverse[starts]) | np.uint64(1)
        slot = (h >> np.uint64(40)) % np.uint64(REMEMBERED)
        logs = self.logs[slot].astype(float)
        new = np.flatnonzero(self.seen[slot] != h)
        values, first, back = np.unique(h[new], return_index=True, return_inverse=True)
        fresh = self._forward(words, inverse, starts[new[first]], ends[new[first]])
        logs[new] = fresh[back]
        at = (values >> np.uint64(40)) % np.uint64(REMEMBERED)
        _, last = np.unique(at, return_index=True)   # one word for each slot
        self.seen[at[last]], self.logs[at[last]] = values[last], fresh[last]
        running = np.vstack((np.zeros(logs.shape[1]), np.cumsum(logs, 0)))
        return np.diff(running[np.concatenate(([0], np.cumsum(pieces)))[words.bounds]], axis=0)


def identify(docs: DataFrame, model: dict | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, lang_pred, score): the likeliest language and its probability."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = pa.schema([("doc_id", pa.int64()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        scorer = Scorer(model) if model else None
        for batch in batches:
            langs, scores = np.full(batch.num_rows, "und", object), np.zeros(batch.num_rows)
            for at, to, words in slices(batch.column(1)) if scorer else ():
                logs = scorer.documents(words, inverse_powers(len(words.prefix)))
                best = logs.argmax(1)
                letters = np.diff(np.concatenate(([0], np.cumsum(_LETTER[words.data])))[words.offsets]) > 0
                for k in np.flatnonzero(~letters):
                    letters[k] = any(c.isalpha() for c in batch.column(1)[at + int(k)].as_py() or "")
                p = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
                langs[at:to] = np.where(letters, np.array(model["langs"], object)[best], "und")
                scores[at:to] = np.where(letters, p, 0.0)
            yield pa.record_batch([batch.column(0), pa.array(langs, pa.string()), pa.array(scores)],
                                  schema=schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, lang_pred string, score double")
