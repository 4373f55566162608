"""Document quality by regularised quadratic discriminant analysis.

Each text is reduced to a few transformed statistics. Every class has its own
mean and its own covariance, shrunk towards the pooled one; a text's score is
the probability of the good class from the difference of Mahalanobis
log-densities, computed with Cholesky factors that are made once.

Defined results: null and empty texts have zero statistics and get a score like
any other; rows without a label don't train; repeated rows score alike; if the
labels lack a class, every score is the share of the good class (0.5 without
labels).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.textbytes import shingle_sets, slices
from panelcast.session import ship_package

STATISTICS = ("words", "word_length", "capitals", "digits", "marks", "symbols", "lines",
              "distinct_words", "distinct_pairs", "doubled_words")
SHRINKAGE = 0.1

_KINDS = {name: np.isin(np.arange(256), list(chars)) for name, chars in {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789",
    "marks": b".,;:!?'\"()-", "symbols": b"#*$%&|<>@^~_={}[]\\/+", "lines": b"\n"}.items()}


def _statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text."""
    parts = []
    for _, _, words in slices(texts):
        n = words.counts.astype(float)
        many = np.maximum(n, 1)
        size = np.diff(np.concatenate(([0], np.cumsum(words.ends - words.starts)))[words.bounds])
        columns = [np.log1p(n), np.log1p(size / many)]
        for kind in _KINDS.values():
            running = np.concatenate(([0], np.cumsum(kind[words.data], dtype=np.int64)))
            columns.append(np.log(np.diff(running[words.offsets]) / np.maximum(size, 1) + 1e-3))
        for width in (1, 2):
            _, bounds = shingle_sets(words, width)
            columns.append(np.log(np.maximum(np.diff(bounds), 1) / many))
        h = words.hashes()
        doubled = np.concatenate(([0], np.cumsum(np.append(h[1:] == h[:-1], False))[:len(h)]))
        columns.append(np.log(np.diff(doubled[words.bounds]) / many + 1e-2))
        parts.append(np.stack(columns, 1))
    return np.concatenate(parts) if parts else np.zeros((0, len(STATISTICS)))


def text_statistics(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, x): the transformed statistics of each whole text."""
    ship_package(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("x", pa.list_(pa.float64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch.column(0), pa.array(list(_statistics(batch.column(1))),
                                                             pa.list_(pa.float64()))], schema=schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, x array<double>")


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> dict:
    """The model from rows (x, label): sums over all rows, made by Spark."""
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = labelled.filter("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), F.array(*(F.sum(F.col("x")[i]) for i in range(d))).alias("s"),
        F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in pairs)).alias("ss")).collect()
    total = sum(r["n"] for r in sums)
    good = sum(r["n"] for r in sums if r["label"] == 1)
    if len(sums) < 2:
        return {"share": good / total if total else 0.5, "classes": None}
    moments, pooled = {}, np.zeros((d, d))
    for r in sums:
        mean, scatter = np.array(r["s"]) / r["n"], np.zeros((d, d))
        for (i, j), v in zip(pairs, r["ss"]):
            scatter[i, j] = scatter[j, i] = v / r["n"] - mean[i] * mean[j]
        moments[int(r["label"])] = r["n"], mean, scatter
        pooled += scatter * r["n"] / total
    classes = {}
    for label, (n, mean, scatter) in moments.items():
        covariance = (1 - shrinkage) * scatter + shrinkage * pooled + 1e-4 * np.eye(d)
        factor = np.linalg.cholesky(covariance)
        constant = np.log(n / total) - np.log(np.diag(factor)).sum()
        classes[label] = mean, np.linalg.inv(factor), constant
    return {"share": good / total, "classes": classes}


def score(statistics: DataFrame, model: dict) -> DataFrame:
    """(doc_id, score): probability of the good class for rows (doc_id, x)."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(STATISTICS))
            if model["classes"] is None:
                p = np.full(len(x), model["share"])
            else:
                density = {label: c - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1)
                           for label, (mean, inverse, c) in model["classes"].items()}
                p = 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))
            yield pa.record_batch([batch.column(0), pa.array(p)], schema=schema)

    return statistics.mapInArrow(run, "doc_id long, score double")
