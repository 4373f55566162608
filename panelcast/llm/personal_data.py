"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers exactly. What
they leave among digits and ``@`` signs is cut into segments by a semi-Markov
conditional random field: features of a whole span score it as each kind, and
dynamic programming over spans of bounded length picks boundaries and kinds
together. The field is trained on what the patterns find in a bounded sample
of the texts, without showing it the marks that the patterns insist on, so it
also recognises numbers written without them.

Defined results: null and empty texts have no spans; repeated rows have the
same spans; an empty table gives an empty result; a corpus without examples
leaves the patterns' spans alone. Spans count code points; ends are exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.tables import bounded_sample
from panelcast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
TRAINING_DOCS = 4_000
TRAINING_REGIONS = 1_500
LONGEST = 4
#: Log-odds by which a span must beat leaving its words alone.
MARGIN = 2.0

# Possessive repeats keep these linear; they match what the plain patterns match.
_EMAIL = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINTED = re.compile(r"[^ \t-\r]*[0-9@][^ \t-\r]*")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    total = 0
    for k, d in enumerate(map(int, reversed(digits))):
        total += d if k % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every match of the fixed patterns."""
    spans, end = [], 0
    for m in _EMAIL.finditer(text) if "@" in text else ():
        start = m.start()
        while start > end and (text[start - 1] in "._%+-" or text[start - 1].isascii()
                               and text[start - 1].isalnum()):
            start -= 1
        if start < m.start():
            spans.append((start, m.end(), "email"))
            end = m.end()
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in m.group().split("."))):
            spans.append((m.start(), m.end(), "ip"))
    for m in _CARD.finditer(text):
        digits = _digits(m.group())
        if 14 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), m.end(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= len(_digits(m.group())) <= 15:
            spans.append((m.start(), m.end(), "phone"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _features(span: str) -> np.ndarray:
    """What a whole span looks like, as 0/1 features."""
    digits = _digits(span)
    n, letters = len(digits), sum(c.isalpha() for c in span)
    parts = span.strip("()[]<>,;:").split(".")
    return np.array([
        1, letters == 0, letters > n, "@" in span or "(at)" in span, "." in span.split("@")[-1][:-1],
        len(parts) == 4 and all(p.isdigit() and len(p) < 4 for p in parts),
        n < 7, 7 <= n < 10, 10 <= n <= 13, 14 <= n <= 19, n > 19, 14 <= n <= 19 and luhn(digits),
        "(" in span and ")" in span, "-" in span, " " in span, "=" in span or '"' in span], float)


_WIDTH = len(_features("0"))


def _regions(text: str) -> Iterator[list[tuple[int, int]]]:
    """Runs of words with a digit or ``@``, as word ranges; a run has words one space apart."""
    run: list[tuple[int, int]] = []
    for m in _HINTED.finditer(text):
        if run and m.start() != run[-1][1] + 1:
            yield run
            run = []
        run.append(m.span())
    if run:
        yield run


def _segments(text: str, run: list[tuple[int, int]]) -> dict[tuple[int, int], np.ndarray]:
    """Features of every candidate span of a region, by first word and word after the last."""
    return {(i, j): _features(text[run[i][0]:run[j - 1][1]])
            for i in range(len(run)) for j in range(i + 1, min(i + LONGEST, len(run)) + 1)}


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + float(np.log(np.exp(np.array(values) - top).sum()))


def train(regions: list[tuple[list[tuple[int, int]], dict, dict]], passes: int = 8) -> np.ndarray:
    """Weights (kind x feature) that make the known segmentations likely.

    A region is (words, features by span, kind by span of the known spans).
    Words outside a span score 0, so only the kinds have weights.
    """
    weights, squares = np.zeros((len(KINDS), _WIDTH)), np.full((len(KINDS), _WIDTH), 1e-2)
    for _ in range(passes):
        for run, features, known in regions:
            n = len(run)
            scores = {span: weights @ f for span, f in features.items()}
            ahead, back = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = _log_sum([ahead[j - 1]] + [ahead[i] + s for i in range(max(0, j - LONGEST), j)
                                                      for s in scores[i, j]])
            for i in range(n - 1, -1, -1):
                back[i] = _log_sum([back[i + 1]] + [back[j] + s for j in range(i + 1, min(n, i + LONGEST) + 1)
                                                    for s in scores[i, j]])
            slope = -1e-3 * weights
            for (i, j), f in features.items():
                expected = np.exp(ahead[i] + scores[i, j] + back[j] - ahead[n])
                if (i, j) in known:
                    expected[KINDS.index(known[i, j])] -= 1
                slope -= np.outer(expected, f)
            squares += slope ** 2
            weights += 0.3 * slope / np.sqrt(squares)
    return weights


def decode(text: str, weights: np.ndarray, taken: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """The likeliest spans among words that no pattern has taken."""
    found = []
    for run in _regions(text):
        free = [all(e <= a or s >= b for s, e, _ in taken) for a, b in run]
        if not any(free):
            continue
        best: list[tuple[float, int, int]] = [(0.0, 0, -1)]
        for j in range(1, len(run) + 1):
            choice = (best[j - 1][0], j - 1, -1)
            for i in range(j - 1, max(0, j - LONGEST) - 1, -1):
                if not free[i]:
                    break
                scores = weights @ _features(text[run[i][0]:run[j - 1][1]]) - MARGIN
                kind = int(scores.argmax())
                choice = max(choice, (best[i][0] + float(scores[kind]), i, kind))
            best.append(choice)
        j = len(run)
        while j:
            _, i, kind = best[j]
            if kind >= 0:
                found.append((run[i][0], run[j - 1][1], KINDS[kind]))
            j = i
    return found


def _hinted(texts: pa.Array) -> list[int]:
    """Rows whose text has a digit or an ``@``; no other text can hold a span."""
    return np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
                          .to_numpy(zero_copy_only=False)).tolist()


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> np.ndarray | None:
    """Weights learned from the patterns' spans in a bounded sample of the documents."""
    ship_package(docs.sparkSession)

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in _hinted(batch.column(0)):
                body = batch.column(0)[k].as_py()
                spans = pattern_spans(body)
                for run in _regions(body):
                    known = [(s, e, kind) for s, e, kind in spans if run[0][0] <= s and e <= run[-1][1]]
                    if len(run) <= 12:
                        rows.append((body[run[0][0]:run[-1][1]],
                                     [f"{kind}:{s - run[0][0]}:{e - run[0][0]}" for s, e, kind in known]))
            yield pa.record_batch([pa.array([r[0] for r in rows], pa.string()),
                                   pa.array([r[1] for r in rows], pa.list_(pa.string()))],
                                  names=["region", "spans"])

    some = bounded_sample(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                          TRAINING_DOCS, "doc_id").select("text")
    rows = some.mapInArrow(examples, "region string, spans array<string>").orderBy(
        F.xxhash64("region"), "region").limit(TRAINING_REGIONS).collect()
    regions = []
    for row in rows:
        run = next(_regions(row["region"]))
        starts = {a: k for k, (a, _) in enumerate(run)}
        known = {}
        for span in row["spans"]:
            kind, s, e = span.split(":")
            first = starts.get(int(s))
            last = next((k for k, (_, b) in enumerate(run) if b >= int(e)), None)
            if first is not None and last is not None and last - first < LONGEST:
                known.setdefault((first, last + 1), kind)
        regions.append((run, _segments(row["region"], run), known))
    return train(regions) if any(known for *_, known in regions) else None


def find_spans(docs: DataFrame, weights: np.ndarray | None, doc_id: str = "doc_id",
               text: str = "text") -> DataFrame:
    """(doc_id, spans) with spans (kind, start, end, exact) by start; ``exact``: by a pattern."""
    ship_package(docs.sparkSession)
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("exact", pa.bool_())])
    schema = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for k in _hinted(batch.column(1)):
                rows[k] = all_spans(batch.column(1)[k].as_py(), weights)
            yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(span))], schema=schema)

    return docs.select(F.col(doc_id).cast("long"), F.col(text)).mapInArrow(
        run, "doc_id long, spans array<struct<kind:string,start:long,end:long,exact:boolean>>")


def all_spans(text: str, weights: np.ndarray | None) -> list[dict]:
    exact = pattern_spans(text)
    more = decode(text, weights, exact) if weights is not None else []
    both = [(*s, True) for s in exact] + [(*s, False) for s in more]
    both.sort(key=lambda s: (s[0], KINDS.index(s[2])))
    return [{"kind": kind, "start": s, "end": e, "exact": sure} for s, e, kind, sure in both]


def mask(text: Column, weights: np.ndarray | None) -> Column:
    """The text with each span replaced by its kind in angle brackets; null stays null."""
    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(body: str | None) -> str | None:
            out, at = [], 0
            for s in all_spans(body, weights) if body else ():
                if s["end"] > at:
                    out += [body[at:s["start"]], f"<{s['kind'].upper()}>"] if s["start"] >= at else []
                    at = s["end"]
            return body if not at else "".join(out) + body[at:]
        return texts.map(one, na_action="ignore")

    return masked(text)
