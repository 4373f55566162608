"""Many ridge regressions from one pass over the rows.

A ridge fit needs only counts, sums and sums of products of its columns. Spark
sums these once per group of rows; any number of fits on subsets of the inputs,
or on running totals of the groups, are then solved from those few numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.schema import LABEL


def moments(rows: DataFrame, group: Column, inputs: Sequence[str],
            label: str = LABEL) -> dict[object, np.ndarray]:
    """Per group value, the matrix of summed products of (1, inputs, label)."""
    columns = [F.lit(1.0), *(F.col(c).cast(T.DoubleType()) for c in [*inputs, label])]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    sums = rows.groupBy(group.alias("_group")).agg(
        F.array(*(F.sum(columns[i] * columns[j]) for i, j in pairs)).alias("_sums")).collect()
    found = {}
    for row in sums:
        m = np.zeros((len(columns), len(columns)))
        for (i, j), value in zip(pairs, row["_sums"]):
            m[i, j] = m[j, i] = value
        found[row["_group"]] = m
    return found


def solve(m: np.ndarray, chosen: Sequence[int] | None = None,
          alpha: float = 1.0) -> list[float] | None:
    """Intercept and weights of the chosen inputs (all by default); None without rows."""
    n = m[0, 0]
    if n == 0:
        return None
    at = np.arange(1, len(m) - 1) if chosen is None else np.asarray(chosen) + 1
    centred = m - np.outer(m[0], m[0]) / n
    weights = np.linalg.solve(centred[np.ix_(at, at)] + alpha * np.eye(len(at)), centred[at, -1])
    return [float((m[0, -1] - weights @ m[0, at]) / n), *map(float, weights)]


def predicted(terms: Column, inputs: Sequence[str]) -> Column:
    """The prediction from an array column of intercept and weights; null if it is null."""
    total = terms[0]
    for k, name in enumerate(inputs):
        total = total + terms[k + 1] * F.col(name)
    return total
