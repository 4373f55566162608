"""Toxicity of documents from their nearest labelled examples.

Every text is a TF-IDF vector of all its words, short and rare ones included; longer
words also count with their beginnings, so that inflected forms meet. A term weighs more
the more often its examples are toxic, or never are. The examples are a bounded sample
of the labelled documents. Their exact nearest ones by cosine come from an inverted
index, whose postings lie in blocks of examples with each term's highest weight: blocks
that can't hold a nearer example are not read. Common terms, whose postings name a large
part of all examples, have them in full-length rows instead, which are summed for many
texts at once. Neighbours vote by their cosine.

Defined results: null and empty texts, and texts that share no term with any example,
get the examples' share of toxic ones; rows without a label don't train; without
labelled examples the score is 0; repeated rows score alike; an empty table gives an
empty one; a text may have any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import bounded_sample_of_each
from panelcast.llm.textbytes import Words, slices
from panelcast.session import ship_package

#: Examples of each label.
EXAMPLES = 2_000
BEGINNINGS = (4, 6)
#: How many examples' worth of doubt a term's share of toxic ones is held against.
DOUBT = 3.0
#: A toxic term weighs more by this power of how much oftener it is toxic than others.
LIFT = 2.0
NEIGHBOURS = 15
BLOCK = 64
DOCS_AT_ONCE = 256
#: Terms in more than one of so many examples are common.
COMMON = 24

#: Words are made of ASCII letters and digits and of all other characters beyond ASCII.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, term, times) of each distinct term: words, and beginnings of longer ones."""
    docs, size = np.repeat(np.arange(len(words.counts)), words.counts), words.ends - words.starts
    found = [(docs, words.hashes())]
    for length in BEGINNINGS:
        long = size > length
        found.append((docs[long], words.hashes(length)[long] + np.uint64(length)))
    doc, term = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((term, doc))
    doc, term = doc[order], term[order].view(np.int64)
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (term[1:] != term[:-1]))[:len(doc)])
    return doc[first], term[first], np.diff(np.append(first, len(doc)))


def _spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the given ranges, and which range each is from."""
    sizes = ends - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return np.arange(len(owner)) + np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes), owner


@dataclass
class Index:
    """Labelled examples as postings, by term and by block of examples."""

    terms: np.ndarray      # sorted hashes
    weight: np.ndarray     # of each term; of one that no example has, the last
    entries: np.ndarray    # range of (term, block) entries of each term
    block: np.ndarray      # of each entry
    highest: np.ndarray    # weight in the entry's postings
    postings: np.ndarray   # range of postings of each entry
    example: np.ndarray    # of each posting
    share: np.ndarray      # the term's part of the example's vector of length one
    common: np.ndarray     # row of each common term, -1 for others
    rows: np.ndarray       # common terms x examples: their parts of the vectors
    ids: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray  # labelled documents behind each example
    prior: float

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, stands_for: np.ndarray, doc: np.ndarray,
              term: np.ndarray, times: np.ndarray) -> "Index":
        """From (doc, term, times) triples; ``doc`` numbers the examples."""
        terms, term = np.unique(term, return_inverse=True)
        behind = np.bincount(term, stands_for[doc], len(terms))
        total, prior = stands_for.sum(), float((stands_for * labels).sum() / stands_for.sum())
        toxic = np.bincount(term, (stands_for * labels)[doc], len(terms))
        scale = stands_for.mean() * DOUBT
        # A term's toxic examples count less their standard error, so that chance weighs little.
        sure = toxic - np.sqrt(toxic * stands_for.mean())
        lift = (sure + scale * prior) / (behind + scale) / max(prior, 1e-9)
        weight = np.append(np.log1p(total / behind) * np.maximum(lift, 1) ** LIFT, np.log1p(total / stands_for.min()))
        value = (1 + np.log(times)) * weight[term]
        value /= np.sqrt(np.bincount(doc, value * value, len(ids)))[doc]
        # Examples led by the same term share blocks, which keeps the highest weights low elsewhere.
        lead = np.zeros(len(ids), np.int64)
        order = np.argsort(value, kind="stable")
        lead[doc[order]] = term[order]
        place = np.argsort(np.lexsort((ids, lead)))
        by_place, doc = np.argsort(place), place[doc]
        often = np.bincount(term, minlength=len(terms)) * COMMON > len(ids)
        common = np.where(often, np.cumsum(often) - 1, -1)
        rows = np.zeros((int(often.sum()), -(-len(ids) // BLOCK) * BLOCK), np.float32)
        rows[common[term[often[term]]], doc[often[term]]] = value[often[term]]
        order = np.lexsort((doc, term))
        order = order[~often[term[order]]]
        doc, term, value = doc[order], term[order], value[order].astype(np.float32)
        key = term * (len(ids) // BLOCK + 1) + doc // BLOCK
        first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
        return cls(terms, weight, np.searchsorted(term[first], np.arange(len(terms) + 1)), doc[first] // BLOCK,
                   np.maximum.reduceat(value, first) if len(first) else value, np.append(first, len(key)), doc, value,
                   common, rows, ids[by_place], labels[by_place], stands_for[by_place], prior)

    def vectors(self, doc: np.ndarray, term: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
        """(document, known term, its part of the document's vector of length one)."""
        at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        known = self.terms[at] == term
        value = (1 + np.log(times)) * self.weight[np.where(known, at, len(self.terms))]
        value /= np.sqrt(np.bincount(doc, value * value))[doc]
        return doc[known], at[known], value[known].astype(np.float32)

    def search(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(document, exact nearest examples, their cosines) of the vectors of ascending documents."""
        if not len(doc):
            return
        edges = np.flatnonzero(np.append(np.append(True, doc[1:] != doc[:-1]), True))
        for some in range(0, len(edges) - 1, DOCS_AT_ONCE):
            part = edges[some:some + DOCS_AT_ONCE + 1]
            mine = slice(part[0], part[-1])
            row, common = np.searchsorted(part, np.arange(part[0], part[-1]), "right") - 1, self.common[term[mine]]
            known = np.zeros((len(part) - 1, len(self.rows)), np.float32)
            known[row[common >= 0], common[common >= 0]] = value[mine][common >= 0]
            cosines = known @ self.rows
            rest = common < 0
            starts = np.searchsorted(row[rest], np.arange(len(part)))
            terms, values = term[mine][rest], value[mine][rest]
            for k in range(len(part) - 1):
                own = slice(starts[k], starts[k + 1])
                yield int(doc[part[k]]), *self._nearest(cosines[k], terms[own], values[own])

    def _nearest(self, cosines: np.ndarray, term: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Complete the cosines where that can matter, and take the highest."""
        entry, of = _spans(self.entries[term], self.entries[term + 1])
        block, part = self.block[entry], value[of]
        more = np.bincount(block, part * self.highest[entry], len(cosines) // BLOCK)
        bounds = cosines.reshape(-1, BLOCK).max(1) + more
        least = np.partition(cosines, -NEIGHBOURS)[-NEIGHBOURS] if len(cosines) > NEIGHBOURS else 0.0
        mine = np.flatnonzero((bounds >= least)[block])
        posting, of = _spans(self.postings[entry[mine]], self.postings[entry[mine] + 1])
        cosines = cosines + np.bincount(self.example[posting], part[mine][of] * self.share[posting], len(cosines))
        best = np.argpartition(-cosines, NEIGHBOURS)[:NEIGHBOURS] if len(cosines) > NEIGHBOURS else np.arange(len(cosines))
        best = best[cosines[best] > 0]
        best = best[np.lexsort((best, -cosines[best]))]
        return best, cosines[best]

    def vote(self, near: np.ndarray, cosines: np.ndarray) -> float:
        """The neighbours' share of toxic examples, the nearer the weightier."""
        votes = cosines ** 2 * self.stands_for[near]
        return float((votes * self.labels[near]).sum() / votes.sum()) if len(near) else self.prior


def _triples(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for at, _, words in slices(texts, _BREAKS):
        yield at, *_terms(words)


def fit(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> Index | None:
    """The index of up to about ``examples`` documents of each label.

    ``docs`` has doc_id and text, ``labels`` has doc_id and label. Labels are sampled before
    texts are looked up, so no text is shuffled; the sample's terms are all that reaches the driver.
    """
    ship_package(docs.sparkSession)
    known = labels.filter("label in (0, 1)").select("doc_id", F.col("label").cast("int"))
    counts = dict(known.groupBy("label").count().collect())
    if not counts:
        return None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "label"))
            for at, doc, term, times in _triples(batch.column("text")):
                rows, first = np.unique(doc, return_index=True)
                edges = np.append(first, len(doc))
                yield pa.record_batch([
                    pa.array(ids[at + rows]), pa.array(labels[at + rows], pa.int32()),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(term)),
                    pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(times))],
                    names=["doc_id", "label", "terms", "times"])

    picked = F.broadcast(bounded_sample_of_each(known, examples, "label", "doc_id"))
    sample = docs.select("doc_id", "text").join(picked, "doc_id").select("doc_id", "label", "text").mapInArrow(
        read, "doc_id long, label int, terms array<long>, times array<long>").toArrow().combine_chunks().sort_by("doc_id")
    ids, labels = sample["doc_id"].to_numpy(), sample["label"].to_numpy()
    if not len(ids):
        return None
    terms = sample["terms"].combine_chunks()
    each = np.bincount(labels, minlength=2)
    behind = np.array([counts.get(label, 0) / max(1, each[label]) for label in (0, 1)])
    return Index.build(ids, labels, behind[labels], np.repeat(np.arange(len(ids)), terms.value_lengths().to_numpy()),
                       terms.flatten().to_numpy(), sample["times"].combine_chunks().flatten().to_numpy())


def score(docs: DataFrame, index: Index | None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, score, evidence): score from 0 to 1, and the nearest examples' ids."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(index)
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64()), ("evidence", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            scores = np.full(batch.num_rows, index.prior if index else 0.0)
            evidence: list[list[int]] = [[]] * batch.num_rows
            for at, *triples in _triples(batch.column(1)) if index else ():
                for row, near, cosines in index.search(*index.vectors(*triples)):
                    scores[at + row], evidence[at + row] = index.vote(near, cosines), index.ids[near].tolist()
            yield pa.record_batch([batch.column(0), pa.array(scores),
                                   pa.array(evidence, pa.list_(pa.int64()))], schema=schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, score double, evidence array<long>")
