"""Shapley values of deep trees, by sums along their edges.

A leaf's share is an integral over t of a product with one factor per input on its path:
``z (1-t) + o t``, where z is the share of training rows that its conditions keep and o
tells whether the row meets them. Gauss-Legendre points make the integral exact. The
products are carried down from node to node, and the leaves' shares back up, so each edge
is visited twice whatever the number of leaves behind it (the idea of linear TreeSHAP, Yu
et al., 2022). Doing so by leaves costs a path's length more, and a table of all
patterns of met conditions doubles with each input on a path.
"""

from __future__ import annotations

import numpy as np

CELLS = 1 << 20
#: Stands for a share of no rows at all, so that factors can be divided.
NONE = 1e-90


class EdgeSums:
    """The edges of a set of trees, level by level, with all that doesn't depend on a row.

    An edge is in one of three states: the row meets the input's conditions down to and
    with this edge (0), only those above it (1), or not even those (2).
    """

    def __init__(self, roots, feature, threshold, left, right, leaf_value, cover):
        self.feature, self.threshold = [], []          # of the split above each node
        node, parent, above = list(roots), [-1] * len(roots), [{} for _ in roots]
        split, is_left, upper, share = [-1] * len(roots), [False] * len(roots), [-1] * len(roots), [1.0] * len(roots)
        limit, self.levels, at = [0.0] * len(roots), [slice(0, len(roots))], 0
        while at < len(node):
            for i in range(at, len(node)):
                n = node[i]
                if feature[n] < 0:
                    continue
                for child, goes_left in ((left[n], True), (right[n], False)):
                    f, before = int(feature[n]), above[i].get(int(feature[n]), -1)
                    part = cover[child] / cover[n] if cover[n] > 0 else 0.0
                    share.append(max((share[before] if before >= 0 else 1.0) * part, NONE))
                    above.append({**above[i], f: len(node)})
                    upper.append(before)
                    parent.append(i)
                    split.append(f)
                    limit.append(threshold[n])
                    is_left.append(goes_left)
                    node.append(child)
            at = self.levels[-1].stop
            self.levels.append(slice(at, len(node)))
        self.levels = [s for s in self.levels[1:] if s.stop > s.start]
        self.n_roots, self.parent, self.upper = len(roots), np.array(parent), np.array(upper)
        self.split, self.limit, self.is_left = np.array(split), np.array(limit), np.array(is_left)
        node = np.array(node, int)
        self.value = np.where(feature[node] < 0, leaf_value[node], 0.0)
        points = max(1, -(-max(map(len, above), default=1) // 2))
        t, weight = np.polynomial.legendre.leggauss(points)
        t, weight = (t + 1) / 2, weight / 2
        z = np.array(share)[:, None]
        # The same input's share above this edge.
        z_up = np.where(self.upper >= 0, z[self.upper, 0], 1.0)[:, None]
        factor, change = [], []
        for now, before in ((1, 1), (0, 1), (0, 0)):
            f, f_up = z * (1 - t) + now * t, z_up * (1 - t) + before * t
            factor.append(f / f_up)
            change.append(weight * ((now - z) / f - (before - z_up) / f_up))
        self.factor, self.change = np.stack(factor, 1), np.stack(change, 1)      # (edge, state, point)

    def contributions(self, x: np.ndarray, inputs: int) -> np.ndarray:
        """(row, input): each input's Shapley value."""
        edges, points = len(self.parent), self.factor.shape[2]
        to_input = np.zeros((edges, inputs))
        to_input[np.arange(self.n_roots, edges), self.split[self.n_roots:]] = 1.0
        block = max(1, CELLS // (edges * points))
        return np.concatenate([self._block(x[at:at + block], to_input) for at in range(0, len(x), block)]
                              or [np.zeros((0, inputs))])

    def _block(self, x: np.ndarray, to_input: np.ndarray) -> np.ndarray:
        edges, points = len(self.parent), self.factor.shape[2]
        state = np.zeros((edges, len(x)), np.int8)
        product = np.ones((edges, len(x), points))
        for level in self.levels:
            up, upper = self.parent[level], self.upper[level]
            met = (x[:, self.split[level]] <= self.limit[level]).T == self.is_left[level, None]
            before = (state[upper] == 0) | (upper < 0)[:, None]
            state[level] = np.where(before, np.where(met, 0, 1), 2)
            product[level] = product[up] * self.factor[np.arange(level.start, level.stop)[:, None], state[level]]
        product *= self.value[:, None, None]            # inner nodes wait for their children's sums
        for level in reversed(self.levels):
            pairs = product[level].reshape(-1, 2, len(x), points).sum(1)
            product[self.parent[level][::2]] += pairs
        shares = np.einsum("erp,erp->er", product, self.change[np.arange(edges)[:, None], state])
        return shares.T @ to_input
