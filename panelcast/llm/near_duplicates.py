"""Near-duplicate documents by a chosen-path set similarity join.

Each document is the set of its word shingles, summarised by minwise tokens.
In each of several independent trees, documents branch by one token after
another until a node is small; small nodes are compared exhaustively. A pair of
similarity s survives a level with probability s, and repeating trees brings
the chance of missing it in all of them near zero. Links found this way are
confirmed on the full sets.

A tree is a global sort: every document gets its tokens in the tree's order as
one binary key, and a node is a run of keys with a common prefix. A large group
of near copies therefore spreads over many tasks by its deeper tokens. Equal
sets are collapsed before the join. Within a node, links between documents that
surer links already connect are left out, since they can't change a component.
The first trees settle most groups by a spanning forest of likely links; the
last ones look for every other link between the components found so far.

Defined results: a null text, or one without words, has an empty set and is
linked with nothing; a text of fewer words than a shingle is one shingle;
repeated rows are copies of each other; an empty table gives an empty result;
other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.components import components
from panelcast.llm.tables import small
from panelcast.llm.textbytes import (
    SHINGLE_BITS,
    from_binary,
    mix,
    shingle_sets,
    slices,
    to_binary,
)
from panelcast.session import ship_package
from panelcast.workspace import checkpointed

TOKENS = 128
#: Trees of each pass.
TREES = (4, 12)
#: Leading tokens of a tree kept at 16 bits; all others have four.
PATH = 3
NODE = 128
BLOCK = 1 << 14
#: Estimated similarities deviate by about 0.037 from the true ones.
ESTIMATE_MARGIN = 0.16

_SEEDS = mix(np.arange(1, TOKENS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _order(tree: int) -> np.ndarray:
    """The order in which a tree branches by the tokens."""
    rest = np.random.default_rng(tree).permutation(TOKENS)
    lead = (tree * PATH + np.arange(PATH)) % TOKENS
    return np.concatenate((lead, rest[~np.isin(rest, lead)]))


def _summaries(width: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("digest_a", pa.int64()),
                        ("digest_b", pa.int64()), ("tokens", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, words in slices(batch.column(1)):
                keys, bounds = shingle_sets(words, width)
                h = mix(keys & np.uint64((1 << SHINGLE_BITS) - 1))
                n = np.diff(bounds)
                full, starts = n > 0, bounds[:-1][n > 0]
                digests = np.zeros((2, to - at), np.uint64)
                tokens = np.zeros((to - at, TOKENS), np.uint16)
                if len(starts):
                    digests[0, full] = np.add.reduceat(h, starts)
                    digests[1, full] = np.add.reduceat(mix(h), starts)
                    for k, seed in enumerate(_SEEDS):
                        least = np.minimum.reduceat((h * seed) >> np.uint64(20), starts)
                        tokens[full, k] = mix(least) >> np.uint64(48)
                yield pa.record_batch([
                    batch.column(0).slice(at, to - at), pa.array(n),
                    *(pa.array(d.view(np.int64)) for d in digests),
                    to_binary(tokens)], schema=schema)
    return run


def _tree_keys(trees: range):
    """One row for each document and tree: its tokens in the tree's order as a sort key."""
    schema = pa.schema([("id", pa.int64()), ("component", pa.int64()), ("key", pa.binary())])
    orders = {tree: _order(tree) for tree in trees}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = from_binary(batch.column(2), np.uint16, TOKENS)
            for tree, order in orders.items():
                path = np.ascontiguousarray(tokens[:, order[:PATH]]).view(np.uint8)
                nibbles = (tokens[:, order] & 15).astype(np.uint8)
                sketch = nibbles[:, ::2] << 4 | nibbles[:, 1::2]
                key = np.hstack((np.full((len(tokens), 1), tree, np.uint8), path, sketch))
                yield pa.record_batch([*batch.columns[:2], to_binary(key)], schema=schema)
    return run


def _candidates(threshold: float, likely_only: bool):
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.zeros((0, 2), np.int64)   # id and component so far
        keys = np.zeros((0, 1 + 2 * PATH + TOKENS // 2), np.uint8)
        for batch in batches:
            if not batch.num_rows:
                continue
            new = from_binary(batch.column(2), np.uint8, keys.shape[1])
            ids = np.concatenate((ids, np.stack([c.to_numpy() for c in batch.columns[:2]], 1)))
            keys = np.concatenate((keys, new))
            while len(ids) >= 2 * BLOCK:
                # Cut where neighbours have least in common, so that few nodes are parted.
                cut = BLOCK + int(_shared(keys[BLOCK - 1:2 * BLOCK]).argmin())
                yield _links(ids[:cut], keys[:cut])
                ids, keys = ids[cut:], keys[cut:]
        yield _links(ids, keys)

    def _links(ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        u, v = _compare(keys, ids[:, 1], threshold, likely_only)
        ids = ids[:, 0]
        return pa.record_batch([pa.array(np.minimum(ids[u], ids[v])),
                                pa.array(np.maximum(ids[u], ids[v]))], schema=schema)
    return run


def _shared(keys: np.ndarray) -> np.ndarray:
    """How many leading levels each key shares with the one before it."""
    differs = keys[1:] != keys[:-1]
    levels = np.empty((len(differs), keys.shape[1] - PATH), bool)
    levels[:, 0] = differs[:, 0]
    for k in range(PATH):
        levels[:, k + 1] = differs[:, 1 + 2 * k] | differs[:, 2 + 2 * k]
    levels[:, PATH + 1:] = differs[:, 1 + 2 * PATH:]
    return np.where(levels.any(1), levels.argmax(1), levels.shape[1])


def _node_ends(keys: np.ndarray) -> np.ndarray:
    """For each row, the end of its node: the shallowest common-prefix run that is small."""
    n, rows = len(keys), np.arange(len(keys))
    shared = np.concatenate(([0], _shared(keys))) if n else np.zeros(0, int)
    ends = np.zeros(n, np.int64)
    for level in range(2, keys.shape[1] - PATH + 1):
        starts = np.flatnonzero(shared < level)
        stops = np.append(starts[1:], n)
        run = np.repeat(np.arange(len(starts)), stops - starts)
        fits = (ends == 0) & ((stops - starts) <= NODE)[run]
        ends[fits] = stops[run[fits]]
        if ends.all():
            return ends
    # Equal sketches throughout: a chain connects them.
    return np.where(ends == 0, np.minimum(rows + 2, n), ends)


def _compare(keys: np.ndarray, component: np.ndarray, threshold: float,
             likely_only: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs in a common node that are similar by their sketches, without needless ones.

    Surely similar pairs are reduced to a spanning forest, and others are kept
    where the forest doesn't connect them. With ``likely_only``, the forest is
    made of all pairs that are more likely similar than not, and others wait.
    """
    ends, rows = _node_ends(keys), np.arange(len(keys))
    sketch = np.ascontiguousarray(keys[:, 1 + 2 * PATH:]).view(np.uint64)
    least = threshold if likely_only else threshold - ESTIMATE_MARGIN
    found = []
    for shift in range(1, NODE):
        u = rows[rows + shift < ends]
        if not len(u):
            break
        x = sketch[u] ^ sketch[u + shift]
        x |= x >> np.uint64(1)
        x |= x >> np.uint64(2)
        equal = 1 - np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(1) / TOKENS
        estimate = (equal - 1 / 16) / (15 / 16)
        near = (estimate >= least) & (component[u] != component[u + shift])
        found.append((u[near], u[near] + shift, estimate[near]))
    if not found:
        return rows[:0], rows[:0]
    u, v, estimate = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(-estimate, kind="stable")
    u, v, estimate = u[order], v[order], estimate[order]
    sure = int((estimate >= (least if likely_only else threshold + ESTIMATE_MARGIN - 0.01)).sum())
    kept, tops = _forest(u[:sure], v[:sure], component)
    rest = sure + np.flatnonzero(tops[u[sure:]] != tops[v[sure:]])
    kept = np.concatenate((kept, rest))
    return u[kept], v[kept]


def _forest(u: np.ndarray, v: np.ndarray, component: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places of the first pairs that connect all the others do, each row's tree)."""
    _, first, own = np.unique(component, return_index=True, return_inverse=True)
    root = first[own].tolist()

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    kept: list[int] = []
    tops, left = np.array(root, np.int64), np.arange(len(u))
    while len(left):
        now, left = left[:len(root)], left[len(root):]
        for k, a, b in zip(now.tolist(), u[now].tolist(), v[now].tolist()):
            a, b = top(a), top(b)
            if a != b:
                kept.append(k)
                root[a] = b
        tops = np.array([top(x) for x in range(len(root))], np.int64)
        left = left[tops[u[left]] != tops[v[left]]]
    return np.array(kept, np.int64), tops


def _confirm(width: int, percent: int):
    schema = pa.schema([("u", pa.int64()), ("v", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = np.uint64((1 << SHINGLE_BITS) - 1)
        for batch in batches:
            n = batch.num_rows
            texts = pa.concat_arrays([batch.column(2).cast(pa.large_string()),
                                      batch.column(3).cast(pa.large_string())])
            # Text u and text v of a link lie side by side.
            texts = texts.take(pa.array(np.arange(2 * n).reshape(2, n).T.ravel()))
            sets: list[np.ndarray] = []
            for _, _, words in slices(texts):
                keys, bounds = shingle_sets(words, width)
                sets += np.split(keys & place, bounds[1:-1])
            linked = np.zeros(n, bool)
            for k in range(n):
                a, b = sets[2 * k], sets[2 * k + 1]
                both = np.sort(np.concatenate((a, b)))
                common = int((both[1:] == both[:-1]).sum())
                linked[k] = 100 * common >= percent * (len(a) + len(b) - common) and common > 0
            yield pa.record_batch([batch.column(0), batch.column(1)], schema=schema).filter(
                pa.array(linked))
    return run


def _links(slim: DataFrame, placed: DataFrame, trees: range, width: int, percent: int,
           likely_only: bool) -> DataFrame:
    """Confirmed links (u, v) between components, from the given trees."""
    keys = placed.mapInArrow(_tree_keys(trees), "id long, component long, key binary")
    nodes = keys.repartitionByRange("key").sortWithinPartitions("key")
    pairs = checkpointed(nodes.mapInArrow(_candidates(percent / 100, likely_only), "u long, v long").distinct())
    ends = pairs.select(F.col("u").alias("doc_id")).union(pairs.select("v")).distinct()
    texts = checkpointed(slim.join(small(ends), "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    both = (pairs.join(texts.select(F.col("doc_id").alias("u"), F.col("text").alias("a")), "u")
            .join(texts.select(F.col("doc_id").alias("v"), F.col("text").alias("b")), "v"))
    return checkpointed(both.select("u", "v", "a", "b").mapInArrow(
        _confirm(width, percent), "u long, v long"))


def find_groups(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each document.

    Documents are linked if they share ``percent`` of the shingles that either
    has. A component's id is its smallest document id, which is the one kept.
    """
    ship_package(docs.sparkSession)
    slim = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    summary = checkpointed(slim.mapInArrow(
        _summaries(width), "doc_id long, n long, digest_a long, digest_b long, tokens binary"))
    same = ["n", "digest_a", "digest_b"]
    classes = checkpointed(summary.filter("n > 0 and doc_id is not null").groupBy(*same).agg(
        F.min("doc_id").alias("id"), F.min_by("tokens", "doc_id").alias("tokens")))
    links, groups, at = None, None, 0
    for count in TREES:
        placed = classes.withColumn("component", F.col("id")) if groups is None else classes.join(
            groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
        trees, at = range(at, at + count), at + count
        found = _links(slim, placed.select("id", "component", "tokens"), trees, width, percent,
                       likely_only=at < sum(TREES))
        links = found if links is None else links.union(found)
        groups = components(links)

    labels = classes.select(*same, "id").join(groups, "id", "left").select(
        *same, F.coalesce("component", "id").alias("component"))
    return summary.select("doc_id", *same).join(labels, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def keep_one(docs: DataFrame, width: int = 5, percent: int = 80, doc_id: str = "doc_id",
             text: str = "text") -> DataFrame:
    """One document of each group, all columns unchanged; repeated rows stay once.

    Of an id with several texts, all stay if any of them is its group's first.
    """
    groups = find_groups(docs, width, percent, doc_id, text).filter("doc_id is not null")
    ids = checkpointed(groups.groupBy(F.col("doc_id").alias(doc_id)).agg(
        F.count("*").alias("_rows"), F.max("kept").alias("_kept")).filter("_rows > 1 or not _kept"))
    kept = docs.join(small(ids.filter("not _kept").select(doc_id)), doc_id, "left_anti").select(*docs.columns)
    repeated = ids.filter("_kept").select(doc_id)
    if repeated.isEmpty():
        return kept
    once = kept.join(small(repeated), doc_id, "left_semi").dropDuplicates([doc_id, text])
    return kept.join(small(repeated), doc_id, "left_anti").unionByName(once)
