"""Conversation prefixes, periodic runs and fingerprints against brute force, on made-up rows."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm import fingerprints, periodic_runs, prefix_trie

# Made-up chat turns.
TURNS = ["hello there", "what is this", "a test", "one more turn of words", ""]


def _nodes(conversations):
    """Every distinct beginning, from conversations given as lists of (role, text)."""
    members, ends, children = defaultdict(set), defaultdict(list), defaultdict(list)
    for c, said in conversations.items():
        ends[tuple(said)].append(c)
        for d in range(len(said) + 1):
            members[tuple(said[:d])].add(c)
    leaves, saved, out = {}, {}, []
    for p in sorted(members, key=len, reverse=True):
        if p:
            children[p[:-1]].append(p)
        leaves[p] = sum(leaves[q] for q in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * len(p[-1][1].split() if p else []) + sum(saved[q] for q in children[p])
        ids = ",".join(map(str, sorted(ends[p])))
        out.append((min(members[p]), len(p), min(members[p[:-1]]) if p else None, len(members[p]), len(children[p]),
                    leaves[p], saved[p], hashlib.sha256(ids.encode()).hexdigest()))
    return sorted(out, key=str)


def _conversations(rng):
    made = {}
    for c in range(60):
        said = [(rng.choice(["user", "assistant"]), rng.choice(TURNS)) for _ in range(rng.randint(0, 11))]
        made[c * 700] = made[rng.choice(list(made))][:rng.randint(0, 11)] + said if made and rng.random() < 0.7 else said
    return made


def test_prefixes_equal_a_walk_over_all_beginnings(spark, monkeypatch):
    made = _conversations(random.Random(4))
    rows = [(c, i, r, t or None, "x") for c, said in made.items() for i, (r, t) in enumerate(said)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "x")],
                                  "conv_id long, turn long, role string, text string, words string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    want = _nodes(made)
    assert sorted(map(tuple, prefix_trie.prefix_nodes(turns, ids).collect()), key=str) == want
    monkeypatch.setattr(prefix_trie, "SPAN", 2)  # long conversations are summed in spans
    assert sorted(map(tuple, prefix_trie.prefix_nodes(turns, ids).collect()), key=str) == want
    assert prefix_trie.prefix_nodes(turns.limit(0)).isEmpty()


def test_turns_follow_their_numbers_null_first(spark):
    turns = spark.createDataFrame([(1, 5, "user", "b"), (1, None, "user", "a"), (2, 0, "user", "a")],
                                  "conv_id long, turn long, role string, text string")
    found = {(r.conv_id, r.depth): r.n_convs for r in prefix_trie.prefix_nodes(turns).collect()}
    assert found == {(1, 0): 2, (1, 1): 2, (1, 2): 1}


def _runs(words):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - p:
            end = at
            while end < len(words) - p and words[end] == words[end + p]:
                end += 1
            if end - at + p >= max(12, 2 * p):
                found.setdefault((at, end + p), p)
            at = max(end, at + 1)
    return sorted((s, e - s, p) for (s, e), p in found.items())


def _repetitive(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randint(0, 130))]
    if words and rng.random() < 0.6:
        at = rng.randrange(len(words))
        p = rng.randint(1, max(1, (len(words) - at) // 2))
        words[at:] = [words[at + i % p] for i in range(len(words) - at)]
    return words


def test_runs_equal_a_comparison_at_every_period(monkeypatch):
    rng = random.Random(5)
    for block in (2, 1 << 20):
        monkeypatch.setattr(periodic_runs, "MOST_BLOCK", block)
        for _ in range(400):
            words = _repetitive(rng)
            assert periodic_runs.find_runs(np.array(words, int)) == _runs(words)


def test_transforms_are_exact():
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 1000, (2, 3, 16)).astype(np.uint64)
    b[:, 8:] = a[:, 8:] = 0
    product = periodic_runs.inverse_transform(
        periodic_runs.transform(a) * periodic_runs.transform(b) % np.uint64(periodic_runs.PRIME))
    assert [list(x[:15]) for x in product] == [list(np.convolve(x, y)[:15]) for x, y in zip(a, b)]


def test_collapsed_texts_keep_one_period(spark):
    rng = random.Random(7)
    texts = [None, "", " \n ", "word", "a b\tc " * 9, "so " * 30_000]
    texts += ["  ".join(f"w{w}" for w in _repetitive(rng)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + texts)], "id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, doc_id="id").collect()}
    assert len(rows) == 2 * len(texts)
    for i, text in enumerate(texts + texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words) if len(words) < 30_000 else [(0, 30_000, 1)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        assert (rows[i].n_words, [tuple(r) for r in rows[i].runs]) == (len(words), runs)
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.collapse_runs(docs.limit(0), doc_id="id").isEmpty()


LINES = ["The river ran past the mill. It was cold.", "  A second line", "", "Nobody came! Why?", "end."]


def test_fingerprints_ignore_order_and_take_insertions(spark):
    whole, mixed = "\n".join(LINES), "\n".join(LINES[::-1])
    docs = spark.createDataFrame([(whole, mixed, "\n".join(LINES[:3]), "\n".join(LINES[3:]), None, "")],
                                 "whole string, mixed string, head string, tail string, none string, empty string")
    f = {c: fingerprints.fingerprint(F.col(c)).alias(c) for c in docs.columns}
    r = docs.select(*f.values()).select(
        "*", fingerprints.with_paragraphs(F.col("head"), F.col("tail")).alias("joined"),
        fingerprints.without_paragraphs(F.col("whole"), F.col("tail")).alias("cut")).first()
    assert r.whole == r.mixed == r.joined and r.cut == r.head != r.whole and r.none == r.empty != r.head


def test_likeness_follows_the_shared_part(spark):
    rng = random.Random(8)
    made = [". ".join(f"s{rng.random()}" for _ in range(80)) for _ in range(3)]
    half = made[0][:len(made[0]) // 2] + made[1][:len(made[1]) // 2]
    docs = spark.createDataFrame([(made[0], t) for t in (made[0], half, made[2], None)] + [(None, "")], "a string, b string")
    same, part, other, none, empty = (r[0] for r in docs.select(fingerprints.likeness(
        fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))).collect())
    assert same == empty == 1 and 0.35 < part < 0.65 and other < 0.25 and none == 0
