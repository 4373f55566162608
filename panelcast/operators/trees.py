"""Additive regression-tree ensembles stored as node tables: scoring and attribution.

A model is a set of trees; a row's prediction is the sum over trees of
``tree_weight`` times the value of the leaf it reaches, starting at node 0 and
going left when ``input <= threshold``. Scoring, per-round holdout error and
exact path-dependent Shapley values (Lundberg, Erion and Lee, 2018) all run as
Arrow-batched ``mapInPandas`` stages over the rows, so rows are never shuffled.

The model itself is small and fixed in size; it is read once, checked against
``max_nodes_per_chunk`` and broadcast. A model larger than that is split into
tree chunks that are broadcast and applied one after another: predictions and
Shapley values are both sums over trees, so chunk results add up exactly.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.deep_shapley import EdgeSums
from panelcast.schema import MODEL_INPUTS, NODE_COLUMNS
from panelcast.session import ship_package

log = logging.getLogger(__name__)

MAX_NODES_PER_CHUNK = 2_000_000
ROW_BLOCK = 2048
SHAP_CELLS = 1_000_000
TABLE_CELLS = 20_000_000


class ModelError(ValueError):
    """The node table does not describe a valid tree ensemble."""


@dataclass
class CompiledTrees:
    """Flat arrays for a set of trees, indexed by a dense global node number."""

    name: str
    tree_ids: np.ndarray     # (T,) tree_id of each tree, ascending
    weights: np.ndarray      # (T,)
    roots: np.ndarray        # (T,) global index of each root
    feature: np.ndarray      # (N,) input column of a split, -1 at leaves
    threshold: np.ndarray    # (N,)
    left: np.ndarray         # (N,)
    right: np.ndarray        # (N,)
    value: np.ndarray        # (N,) leaf value, 0 at inner nodes
    depth: int               # longest root-to-leaf path
    # Leaf paths for attribution, features merged along each path.
    leaf_value: np.ndarray   # (L,) tree_weight * leaf value
    path_feat: np.ndarray    # (L, D) input column, -1 as padding
    path_lo: np.ndarray      # (L, D) row satisfies lo < x <= hi
    path_hi: np.ndarray      # (L, D)
    path_z: np.ndarray       # (L, D) product of cover fractions, 1 as padding
    undefined_parts: int = 0  # nodes or links the table leaves undefined
    node_keys: np.ndarray | None = None  # (N, 2) tree_id and node_id of each node
    cover: np.ndarray | None = None      # (N,) training rows that reach each node
    tree_of: np.ndarray | None = None    # (N,) position of each node's tree

    @property
    def n_trees(self) -> int:
        return int(self.tree_ids.shape[0])

    @property
    def base_value(self) -> float:
        """Prediction with no input known: cover-weighted mean over each tree."""
        return float(np.sum(self.leaf_value * np.prod(self.path_z, axis=1)))

    # ------------------------------------------------------------ scoring
    def tree_outputs(self, X: np.ndarray) -> np.ndarray:
        """(n, T) weighted leaf value each row reaches in each tree."""
        n = X.shape[0]
        out = np.empty((n, self.n_trees), dtype=np.float64)
        for s in range(0, n, ROW_BLOCK):
            xb = X[s:s + ROW_BLOCK]
            m = xb.shape[0]
            idx = np.broadcast_to(self.roots, (m, self.n_trees)).copy()
            rows = np.arange(m)[:, None]
            for _ in range(self.depth):
                f = self.feature[idx]
                inner = f >= 0
                if not inner.any():
                    break
                xv = xb[rows, np.where(inner, f, 0)]
                nxt = np.where(xv <= self.threshold[idx], self.left[idx], self.right[idx])
                idx = np.where(inner, nxt, idx)
            out[s:s + m] = self.value[idx] * self.weights
        return out

    def visits(self, X: np.ndarray) -> np.ndarray:
        """(N,) how many rows reach each node."""
        counts = np.zeros(len(self.feature), dtype=np.int64)
        for s in range(0, X.shape[0], ROW_BLOCK):
            xb = X[s:s + ROW_BLOCK]
            row, node = np.divmod(np.arange(len(xb) * self.n_trees), max(1, self.n_trees))
            node = self.roots[node]
            while len(node):
                counts += np.bincount(node, minlength=len(counts))
                inner = self.feature[node] >= 0
                row, node = row[inner], node[inner]
                node = np.where(xb[row, self.feature[node]] <= self.threshold[node],
                                self.left[node], self.right[node])
        return counts

    def predict(self, X: np.ndarray) -> np.ndarray:
        return self.tree_outputs(X).sum(axis=1)

    # ------------------------------------------------------------ attribution
    def shapley(self, X: np.ndarray, n_inputs: int) -> tuple[np.ndarray, np.ndarray]:
        """Exact path-dependent Shapley values (n, n_inputs) and predictions (n,).

        For each leaf the game over its path features is a product of one
        factor per feature: the row's indicator ``o_j`` when the feature is
        known, the cover fraction ``z_j`` otherwise. Its Shapley value for
        feature i is ``v (o_i - z_i) * integral_0^1 prod_{j != i} (z_j (1-t) + o_j t) dt``,
        integrated exactly by Gauss-Legendre quadrature with ceil(D/2) points.
        The indicators are 0 or 1, so each leaf's terms depend only on which
        path conditions a row meets: when 2^D patterns are few they are tabulated
        once and each row gathers its pattern's terms, which are summed beforehand for up
        to four neighbouring leaves. Deeper trees are summed along
        their edges, see :mod:`panelcast.operators.deep_shapley`.
        """
        n = X.shape[0]
        L, D = self.path_feat.shape
        phi = np.zeros((n, n_inputs), dtype=np.float64)
        pred = np.zeros(n, dtype=np.float64)
        if self.undefined_parts:
            return np.full((n, n_inputs), np.nan), self.predict(X)
        if L == 0:
            return phi, pred
        if D == 0:
            pred[:] = self.leaf_value.sum()
            return phi, pred
        if L * (2 ** D) * D > TABLE_CELLS:
            return self._edge_sums().contributions(X, n_inputs), self.predict(X)
        known = ~np.isnan(X).any(axis=1)
        grouped = self._group_plan(n_inputs)
        if grouped is None:
            known[:] = False
        for rows, together in ((np.flatnonzero(known), True), (np.flatnonzero(~known), False)):
            if len(rows):       # a missing input meets neither side's condition, so its leaves are read one by one
                phi[rows], pred[rows] = self._read_patterns(
                    X[rows], n_inputs, *(grouped if together else self._leaf_plan(n_inputs)))
        return phi, pred

    @staticmethod
    def _read_patterns(X: np.ndarray, n_inputs: int, feature: np.ndarray, low: np.ndarray, high: np.ndarray,
                       slots: np.ndarray, per_input: dict) -> tuple[np.ndarray, np.ndarray]:
        """Each row's terms, summed for each input; those under ``n_inputs`` make up the prediction."""
        sums, (count, width) = np.zeros((len(X), n_inputs + 1)), slots.shape
        block = max(1, SHAP_CELLS // count)
        for s in range(0, len(X), block):
            x = X[s:s + block].T[feature]                      # (conditions, b)
            met = ((x > low) & (x <= high) | (feature < 0)[:, None]).astype(np.min_scalar_type((1 << width) - 1))
            code = met[slots[:, 0]]                            # (leaves or groups of them, b)
            for d in range(1, width):
                code |= met[slots[:, d]] << d
            for i, (places, starts, table) in per_input.items():
                sums[s:s + block, i] = table.take(starts + code[places]).sum(0)
        return sums[:, :n_inputs], sums[:, n_inputs]

    def _edge_sums(self) -> EdgeSums:
        if getattr(self, "_edges", None) is None:
            self._edges = EdgeSums(self.roots, self.feature, self.threshold, self.left, self.right,
                                   self.value * self.weights[self.tree_of], self.cover)
        return self._edges

    def _quadrature(self):
        D = self.path_feat.shape[1]
        m = max(1, math.ceil(D / 2))
        nodes, wq = np.polynomial.legendre.leggauss(m)
        return (nodes + 1.0) / 2.0, wq / 2.0

    def _quadrature_terms(self, o: np.ndarray) -> np.ndarray:
        """Shapley terms v (o_k - z_k) * integral for indicator arrays o (..., L, D)."""
        t, wq = self._quadrature()
        z = self.path_z
        D = z.shape[1]
        fac = z[..., None] * (1.0 - t) + o[..., None] * t          # (..., L, D, m)
        before = np.ones_like(fac)
        after = np.ones_like(fac)
        if D > 1:
            before[..., 1:, :] = np.cumprod(fac[..., :-1, :], axis=-2)
            after[..., :-1, :] = np.cumprod(fac[..., :0:-1, :], axis=-2)[..., ::-1, :]
        integral = (before * after) @ wq                            # (..., L, D)
        return self.leaf_value[:, None] * (o - z) * integral

    def _pattern_plan(self, n_inputs: int) -> tuple:
        """What doesn't depend on a row: conditions, each path's conditions, each input's terms.

        Leaves share most of their conditions, so each distinct one is tried once for a row. An
        input's terms lie together, so a block of rows reads one leaf's patterns at a time.
        """
        cached = getattr(self, "_plan", None)
        if cached is None:
            L, D = self.path_feat.shape
            conditions, slots = np.unique(np.stack([self.path_feat, self.path_lo, self.path_hi], -1).reshape(-1, 3),
                                          axis=0, return_inverse=True)
            table, per_input = self._pattern_table(), {}
            for i in range(n_inputs):
                leaves, places = np.nonzero(self.path_feat == i)
                if len(leaves):
                    starts = np.arange(len(leaves))[:, None] << D
                    per_input[i] = leaves, starts, table[leaves, :, places].ravel()
            cached = self._plan = (conditions[:, 0].astype(np.int64), conditions[:, 1:2], conditions[:, 2:],
                                   slots.reshape(L, D), per_input)
        return cached

    def _leaf_plan(self, n_inputs: int) -> tuple:
        """:func:`_pattern_plan` with the terms of the prediction."""
        *conditions, per_input = self._pattern_plan(n_inputs)
        L, D = self.path_feat.shape
        whole = np.zeros((L, 1 << D))
        whole[:, -1] = self.leaf_value
        leaves = np.arange(L)
        return *conditions, {**per_input, n_inputs: (leaves, leaves[:, None] << D, whole.ravel())}

    def _group_plan(self, n_inputs: int) -> tuple | None:
        """Like :func:`_leaf_plan` for groups of leaves, for rows without missing inputs."""
        if not hasattr(self, "_grouped"):
            self._grouped, found = None, self._leaf_groups()
            if found is not None:
                (L, D), (group, wanted, met) = self.path_feat.shape, found
                conditions, slots = np.unique(wanted.reshape(-1, 3), axis=0, return_inverse=True)
                code = np.zeros(met.shape[::2], np.int64)                       # (L, patterns)
                for d in range(D):
                    code |= met[:, d].astype(np.int64) << d
                terms, per_input = self._pattern_table(), {}
                for i in range(n_inputs + 1):
                    if i < n_inputs:
                        leaves, places = np.nonzero(self.path_feat == i)
                        own = terms[leaves[:, None], code[leaves], places[:, None]]
                    else:
                        leaves, own = np.arange(L), self.leaf_value[:, None] * (code == (1 << D) - 1)
                    if len(leaves):
                        groups, first = np.unique(group[leaves], return_index=True)     # a group's leaves are neighbours
                        table = np.add.reduceat(own, first, axis=0)
                        per_input[i] = groups, np.arange(len(groups))[:, None] * table.shape[1], table.ravel()
                self._grouped = (conditions[:, 0].astype(np.int64), conditions[:, 1:2], conditions[:, 2:],
                                 slots.reshape(wanted.shape[:2]), per_input)
        return self._grouped

    def _leaf_groups(self) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Each leaf's group, each group's conditions, and which path conditions each pattern of them meets.

        A group is a subtree of at most two levels of splits. Its conditions are the splits on the
        way to it and its own, so four leaves need one more than a single leaf. None if there are
        many more, since long paths use few inputs again and again.
        """
        L, D = self.path_feat.shape
        paths, height = [], {}
        for root in self.roots:                      # leaves in the order of ``path_feat``
            todo = [(int(root), ())]
            while todo:
                node, path = todo.pop()
                if self.feature[node] >= 0:
                    todo += [(int(self.left[node]), (*path, (node, 1))), (int(self.right[node]), (*path, (node, 0)))]
                    continue
                paths.append(path)
                for up, (above, _) in enumerate(reversed(path), 1):
                    height[above] = max(up, height.get(above, 0))
        members, group = {}, np.empty(L, np.int64)
        for leaf, path in enumerate(paths):
            top = next((path[:up] for up, (node, _) in enumerate(path) if height[node] <= 2), leaf)
            splits = members.setdefault(top, {})
            for node, _ in path:
                splits.setdefault(node, len(splits))
            group[leaf] = len(members) - 1
        width = max(map(len, members.values()))
        if width > D + 1:
            return None
        wanted = np.tile([-1.0, -np.inf, np.inf], (len(members), width, 1))
        for g, splits in enumerate(members.values()):
            for node, k in splits.items():
                wanted[g, k] = self.feature[node], -np.inf, self.threshold[node]
        met, patterns = np.ones((L, D, 1 << width), bool), np.arange(1 << width)
        holds = [[(patterns >> k) & 1 == went_left for went_left in (0, 1)] for k in range(width)]
        all_splits = list(members.values())
        for leaf, path in enumerate(paths):
            place = {f: d for d, f in enumerate(self.path_feat[leaf].tolist())}
            for node, went_left in path:
                met[leaf, place[int(self.feature[node])]] &= holds[all_splits[group[leaf]][node]][went_left]
        return group, wanted, met

    def _pattern_table(self) -> np.ndarray:
        """(L, 2^D, D) Shapley terms for every pattern of met path conditions."""
        L, D = self.path_feat.shape
        codes = np.arange(2 ** D)
        bits = ((codes[:, None] >> np.arange(D)) & 1).astype(np.float64)   # (C, D)
        table = np.empty((L, 2 ** D, D))
        for c in codes:
            o = np.broadcast_to(bits[c], (L, D))
            table[:, c, :] = self._quadrature_terms(o)
        return table


def _missing(v) -> bool:
    return v is None or v is pd.NA or (isinstance(v, float) and math.isnan(v))


def compile_trees(nodes: pd.DataFrame, inputs: Sequence[str] = MODEL_INPUTS,
                  name: str = "") -> CompiledTrees:
    """Flatten one model's nodes into arrays.

    A node without a feature is a leaf. Parts the table leaves undefined (a
    leaf without a value, a split without a threshold or a known input, a
    child id with no node, a tree without node 0) lead to an undefined leaf:
    rows that reach it get no prediction from the model, and the model's
    Shapley values are undefined for every row.
    """
    pos = {f: i for i, f in enumerate(inputs)}
    nodes = nodes.sort_values(["tree_id", "node_id"]).reset_index(drop=True)
    key = {(int(t), int(nid)): i for i, (t, nid) in
           enumerate(zip(nodes["tree_id"], nodes["node_id"]))}
    N = len(nodes)
    undefined = N              # index of the shared undefined leaf
    feature = np.full(N + 1, -1, dtype=np.int64)
    threshold = np.zeros(N + 1)
    left = np.arange(N + 1, dtype=np.int64)
    right = np.arange(N + 1, dtype=np.int64)
    value = np.zeros(N + 1)
    value[undefined] = np.nan
    cover = np.append(nodes["cover"].to_numpy(dtype=np.float64), np.nan)
    tree_col = nodes["tree_id"].to_numpy()
    broken = 0

    def child(tree_id, child_id) -> int:
        if _missing(child_id):
            return undefined
        return key.get((int(tree_id), int(child_id)), undefined)

    for i, row in enumerate(nodes.itertuples(index=False)):
        if not _missing(row.feature):
            if row.feature not in pos or _missing(row.threshold):
                value[i] = np.nan
                broken += 1
                continue
            left[i] = child(row.tree_id, row.left_child)
            right[i] = child(row.tree_id, row.right_child)
            broken += int(left[i] == undefined) + int(right[i] == undefined)
            feature[i] = pos[row.feature]
            threshold[i] = float(row.threshold)
        elif _missing(row.value):
            value[i] = np.nan
            broken += 1
        else:
            value[i] = float(row.value)
    trees = np.unique(tree_col)
    roots = np.empty(len(trees), dtype=np.int64)
    weights = np.empty(len(trees))
    for j, t in enumerate(trees):
        roots[j] = key.get((int(t), 0), undefined)
        broken += int(roots[j] == undefined)
        weights[j] = float(nodes["tree_weight"].iloc[roots[j] if roots[j] < N else
                                                     int(np.nonzero(tree_col == t)[0][0])])

    # Depth-first walk: leaf paths with conditions merged per feature.
    leaf_value, paths, depth = [], [], 0
    for j, t in enumerate(trees):
        stack = [(roots[j], {}, 0)]
        while stack:
            i, conds, d = stack.pop()
            depth = max(depth, d)
            if d > N:
                raise ModelError(f"{name}: tree {t} has a cycle")
            if feature[i] < 0:
                leaf_value.append(weights[j] * value[i])
                paths.append(conds)
                continue
            f, thr = int(feature[i]), threshold[i]
            parent = cover[i]
            for nxt, go_left in ((left[i], True), (right[i], False)):
                lo, hi, z = conds.get(f, (-np.inf, np.inf, 1.0))
                frac = cover[nxt] / parent if parent > 0 else 0.0
                if go_left:
                    hi = min(hi, thr)
                else:
                    lo = max(lo, thr)
                nc = dict(conds)
                nc[f] = (lo, hi, z * frac)
                stack.append((nxt, nc, d + 1))
    D = max((len(p) for p in paths), default=0)
    L = len(paths)
    path_feat = np.full((L, D), -1, dtype=np.int64)
    path_lo = np.full((L, D), -np.inf)
    path_hi = np.full((L, D), np.inf)
    path_z = np.ones((L, D))
    for li, p in enumerate(paths):
        for k, (f, (lo, hi, z)) in enumerate(sorted(p.items())):
            path_feat[li, k], path_lo[li, k], path_hi[li, k], path_z[li, k] = f, lo, hi, z
    return CompiledTrees(name, trees.astype(np.int64), weights, roots, feature, threshold,
                         left, right, value, depth, np.asarray(leaf_value, dtype=np.float64),
                         path_feat, path_lo, path_hi, path_z, broken,
                         nodes[["tree_id", "node_id"]].to_numpy(dtype=np.int64), cover,
                         np.searchsorted(trees, np.append(tree_col, trees[-1:])))


# ---------------------------------------------------------------- loading

def model_names(nodes: DataFrame) -> list[str]:
    """Names of the models in a node table (one row per model, bounded)."""
    return sorted(r[0] for r in nodes.select("model_name").distinct().collect())


def load_model_chunks(nodes: DataFrame, model_name: str, inputs: Sequence[str] = MODEL_INPUTS,
                      max_nodes_per_chunk: int = MAX_NODES_PER_CHUNK) -> list[CompiledTrees]:
    """Read one model as tree chunks of about ``max_nodes_per_chunk`` nodes each.

    A larger tree is a chunk of its own.

    Only per-tree node counts are aggregated first; each chunk's nodes are then
    read separately, so no read is much larger than a chunk or a single tree.
    """
    model = nodes.where(F.col("model_name") == model_name)
    sizes = (model.groupBy("tree_id").count().orderBy("tree_id").collect())
    if not sizes:
        raise ModelError(f"no model named {model_name!r}")
    chunks, current, count = [], [], 0
    for r in sizes:
        if current and count + r["count"] > max_nodes_per_chunk:
            chunks.append((current[0], current[-1]))
            current, count = [], 0
        current.append(r["tree_id"])
        count += r["count"]
    chunks.append((current[0], current[-1]))
    out = []
    for lo, hi in chunks:
        part = (model.where(F.col("tree_id").between(lo, hi)).select(*NODE_COLUMNS).toPandas())
        out.append(compile_trees(part, inputs, model_name))
    broken = sum(c.undefined_parts for c in out)
    if broken:
        log.warning("model %s has %d undefined nodes or links: rows reaching them get no "
                    "prediction and its Shapley values are undefined", model_name, broken)
    return out


# ---------------------------------------------------------------- Spark stages

def spread(df: DataFrame) -> DataFrame:
    """Give a compute-heavy per-row stage at least one partition per core.

    A small input (one season read from a few files) would otherwise run the
    kernel in a handful of tasks; large inputs keep their partitioning.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def _nullable(values) -> pd.Series:
    """Doubles with NaN as missing, so undefined results reach Spark as null."""
    return pd.Series(np.asarray(values, dtype=np.float64)).astype("Float64")


def _input_matrix(pdf: pd.DataFrame, inputs: Sequence[str]) -> np.ndarray:
    return pdf[list(inputs)].to_numpy(dtype=np.float64, na_value=np.nan)


def _apply_chunks(df: DataFrame, chunks: list[CompiledTrees], inputs: Sequence[str],
                  out_field: str, kernel) -> DataFrame:
    """Run ``kernel`` per chunk as successive narrow stages, adding into ``out_field``."""
    spark = df.sparkSession
    ship_package(spark)
    schema = T.StructType(df.schema.fields + [T.StructField(out_field, T.DoubleType(), True)])
    acc = df.withColumn(out_field, F.lit(0.0))
    for chunk in chunks:
        bc = spark.sparkContext.broadcast(chunk)
        cols = list(inputs)

        def run(batches: Iterator[pd.DataFrame], bc=bc, cols=cols) -> Iterator[pd.DataFrame]:
            model = bc.value
            for pdf in batches:
                X = _input_matrix(pdf, cols)
                current = pdf[out_field].to_numpy(dtype=np.float64, na_value=np.nan)
                pdf[out_field] = _nullable(current + kernel(model, X)).array
                yield pdf

        acc = acc.mapInPandas(run, schema)
    return acc


def score(df: DataFrame, chunks: list[CompiledTrees], inputs: Sequence[str] = MODEL_INPUTS,
          prediction: str = "prediction") -> DataFrame:
    """Add the model's prediction for every row; rows keep their partitions."""
    return _apply_chunks(df, chunks, inputs, prediction, lambda m, X: m.predict(X))


def score_models(df: DataFrame, models: dict[str, list[CompiledTrees]], inputs: Sequence[str] = MODEL_INPUTS,
                 predictions: str = "predictions") -> DataFrame:
    """Add an array with each model's prediction, in the order of ``models``, in one pass over the rows."""
    spark = df.sparkSession
    ship_package(spark)
    shared = [[spark.sparkContext.broadcast(chunk) for chunk in chunks] for chunks in models.values()]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            X = _input_matrix(pdf, inputs)
            each = [_nullable(sum(chunk.value.predict(X) for chunk in chunks)) for chunks in shared]
            pdf[predictions] = [[None if v is pd.NA else v for v in row] for row in zip(*each)]
            yield pdf

    return df.mapInPandas(run, T.StructType(df.schema.fields + [T.StructField(predictions, T.ArrayType(T.DoubleType()))]))


def with_cover(nodes: DataFrame, rows: DataFrame, model_name: str,
               inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One model's nodes with ``cover`` set to how many of ``rows`` reach each.

    Every task adds up its own rows' visits before they are shuffled.
    """
    ship_package(rows.sparkSession)
    counts = None
    for chunk in load_model_chunks(nodes, model_name, inputs):
        shared = rows.sparkSession.sparkContext.broadcast(chunk)

        def run(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            model = shared.value
            total = np.zeros(len(model.feature), dtype=np.int64)
            for pdf in batches:
                total += model.visits(_input_matrix(pdf, inputs))
            tree_id, node_id = model.node_keys.T
            yield pd.DataFrame({"tree_id": tree_id, "node_id": node_id, "_n": total[:len(tree_id)]})

        own = rows.select(*inputs).mapInPandas(run, "tree_id int, node_id int, _n long")
        counts = own if counts is None else counts.unionByName(own)
    reached = counts.groupBy("tree_id", "node_id").agg(F.sum("_n").cast("double").alias("_n"))
    return (nodes.where(F.col("model_name") == model_name).join(reached, ["tree_id", "node_id"], "left")
            .withColumn("cover", F.coalesce("_n", F.lit(0.0))).select(*NODE_COLUMNS))


def round_errors(df: DataFrame, chunks: list[CompiledTrees], label: str = "label",
                 inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Squared error after each boosting round k, pre-aggregated per batch.

    Emits one row per (batch, k) with the partial sum of squared errors, the
    row count and the number of rows whose error is undefined; the caller sums
    them per k. Trees are taken in tree_id order.
    """
    spark = df.sparkSession
    ship_package(spark)
    sizes = [c.n_trees for c in chunks]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    bcs = [spark.sparkContext.broadcast(c) for c in chunks]
    total = int(offsets[-1])
    schema = T.StructType([T.StructField("trees", T.IntegerType(), False),
                           T.StructField("sse", T.DoubleType(), False),
                           T.StructField("n", T.LongType(), False),
                           T.StructField("undefined", T.LongType(), False)])
    cols = list(inputs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            X = _input_matrix(pdf, cols)
            y = pdf[label].to_numpy(dtype=np.float64)
            running = np.zeros(len(pdf))
            sse = np.empty(total)
            undefined = np.empty(total, dtype=np.int64)
            for bc, start in zip(bcs, offsets[:-1]):
                per_tree = bc.value.tree_outputs(X)
                cum = np.cumsum(per_tree, axis=1) + running[:, None]
                sq = (y[:, None] - cum) ** 2
                end = start + per_tree.shape[1]
                sse[start:end] = np.nansum(sq, axis=0)
                undefined[start:end] = np.isnan(sq).sum(axis=0)
                running = cum[:, -1]
            yield pd.DataFrame({"trees": np.arange(1, total + 1, dtype=np.int32), "sse": sse,
                                "n": np.full(total, len(pdf), dtype=np.int64),
                                "undefined": undefined})

    return df.select(*cols, label).mapInPandas(run, schema)


def shapley_values(df: DataFrame, chunks: list[CompiledTrees],
                   inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """Add ``phi_0 .. phi_{k-1}`` (one per input), ``base_value`` and ``prediction``."""
    spark = df.sparkSession
    ship_package(spark)
    k = len(inputs)
    phi_cols = [f"phi_{i}" for i in range(k)]
    extra = [T.StructField(c, T.DoubleType(), True) for c in phi_cols + ["base_value",
                                                                        "prediction"]]
    schema = T.StructType(df.schema.fields + extra)
    bcs = [spark.sparkContext.broadcast(c) for c in chunks]
    base = float(sum(c.base_value for c in chunks))
    df = spread(df)
    cols = list(inputs)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            X = _input_matrix(pdf, cols)
            phi = np.zeros((len(pdf), k))
            pred = np.zeros(len(pdf))
            for bc in bcs:
                p, y = bc.value.shapley(X, k)
                phi += p
                pred += y
            for i, c in enumerate(phi_cols):
                pdf[c] = _nullable(phi[:, i]).array
            pdf["base_value"] = _nullable(np.full(len(pdf), base)).array
            pdf["prediction"] = _nullable(pred).array
            yield pdf

    return df.mapInPandas(run, schema)


def long_contributions(wide: DataFrame, keys: Sequence[str],
                       inputs: Sequence[str] = MODEL_INPUTS) -> DataFrame:
    """One row per input row and input: feature, value, phi, base value and prediction."""
    entries = F.array(*[F.struct(F.lit(name).alias("feature"),
                                 F.col(name).cast(T.DoubleType()).alias("value"),
                                 F.col(f"phi_{i}").alias("phi"))
                        for i, name in enumerate(inputs)])
    return wide.select(*keys, "base_value", "prediction", F.inline(entries)).select(
        *keys, "feature", "value", "phi", "base_value", "prediction")
