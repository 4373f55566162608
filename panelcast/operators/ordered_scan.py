"""Lagged history for entities too large for one task: a split ordered scan.

A window partitioned by entity sends each entity's whole history to one task.
When one id holds a large share of all rows (a feed's placeholder id, say),
that task is the job. Here such entities are scanned in pieces, with built-in
operators only:

1. Their rows are range-partitioned on (entity, order), which splits one
   entity's history into contiguous pieces of bounded size; the piece number
   is fixed by a reliable checkpoint so a recomputed task cannot move rows.
2. Windows run per (piece, entity): local row number, frame sums and counts.
3. A summary table holds one row per (piece, entity): row count, running
   totals and the last few rows' values. A window over that small table gives
   each piece the totals of all earlier pieces and the rows just before it.
4. Each row combines its local values with its piece's carry.

Entities at or under the threshold keep the single window, which is cheaper.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workspace import checkpointed


def hot_entities(df: DataFrame, entity: str, threshold: int) -> DataFrame:
    """Entities with more than ``threshold`` rows (at most rows / threshold of them)."""
    return (df.groupBy(entity).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") > threshold))


def _halo_sum(halo: Column, field: str, take: Column, what: str) -> Column:
    """Sum (or non-null count) of ``field`` over the last ``take`` halo entries."""
    size = F.size(halo)
    start = F.greatest(size - take + 1, F.lit(1))
    part = F.when(take > 0, F.slice(halo, start, F.least(take, size)))
    if what == "sum":
        init = F.lit(0.0)
        step = (lambda acc, x: acc + F.coalesce(x[field].cast(T.DoubleType()), F.lit(0.0)))
    else:
        init = F.lit(0).cast(T.LongType())
        step = (lambda acc, x: acc + F.when(x[field].isNotNull(), 1).otherwise(0))
    return F.coalesce(F.aggregate(part, init, step), init)


def split_scan(df: DataFrame, metrics: Sequence[str], windows: Sequence[int],
               expanding: dict[str, str], entity: str, order: Sequence[Column],
               rows_per_piece: int, extra_outputs: bool = False,
               initial: DataFrame | None = None) -> DataFrame:
    """History features of ``df`` (all rows of the entities to split) by pieces.

    Adds ``{m}_roll{k}`` for each metric and window and the expanding means.
    With ``extra_outputs`` also ``game_index`` and ``prev_{m}``. ``initial``
    is an optional per-entity carry of rows before ``df`` (as made by
    :func:`advance_carry`).
    """
    spark = df.sparkSession
    total = df.count()
    if total == 0:
        cols = [F.lit(None).cast(T.DoubleType()).alias(f"{m}_roll{k}")
                for m in metrics for k in windows]
        cols += [F.lit(None).cast(T.DoubleType()).alias(n) for n in expanding]
        if extra_outputs:
            cols += [F.lit(None).cast(T.LongType()).alias("game_index")]
            cols += [F.lit(None).cast(T.DoubleType()).alias(f"prev_{m}") for m in metrics]
        return df.select("*", *cols)
    pieces = max(1, math.ceil(total / rows_per_piece))
    halo_len = max(list(windows) + [1])
    vals = sorted(set(metrics) | set(expanding.values()))
    base_cols = df.columns
    ranged = df.repartitionByRange(pieces, F.col(entity).asc(), *order)
    ranged = checkpointed(ranged.withColumn("_piece", F.spark_partition_id()))

    w = Window.partitionBy("_piece", entity).orderBy(*order)
    scanned = ranged.select("*", *local_columns(w, metrics, windows, expanding,
                                                extra_outputs))

    # One row per (piece, entity): size, totals, and the last rows' values.
    tail_w = Window.partitionBy("_piece", entity).orderBy(F.col("_i").desc())
    tails = (scanned.select("_piece", entity, "_i", *vals,
                            F.row_number().over(tail_w).alias("_j"))
             .where(F.col("_j") <= halo_len)
             .groupBy("_piece", entity)
             .agg(F.sort_array(F.collect_list(F.struct("_i", *vals))).alias("_tail")))
    totals = scanned.groupBy("_piece", entity).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(F.col(m).cast(T.DoubleType())).alias(f"_ts_{name}")
          for name, m in expanding.items()],
        *[F.count(F.col(m)).alias(f"_tc_{name}") for name, m in expanding.items()])
    summary = totals.join(tails, ["_piece", entity])
    sw = Window.partitionBy(entity).orderBy("_piece")
    before = sw.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "_piece", entity,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_prev"),
        *[F.coalesce(F.sum(f"_ts_{n}").over(before), F.lit(0.0)).alias(f"_ps_{n}")
          for n in expanding],
        *[F.coalesce(F.sum(f"_tc_{n}").over(before), F.lit(0)).alias(f"_pc_{n}")
          for n in expanding],
        F.flatten(F.collect_list("_tail").over(sw.rowsBetween(-halo_len, -1))).alias("_all"))
    if initial is not None:
        empty = F.array().cast(tail_type(df, vals))
        carry = carry.join(initial, entity, "left").select(
            "_piece", entity,
            (F.col("_n_prev") + F.coalesce("_n0", F.lit(0))).alias("_n_prev"),
            *[(F.col(f"_ps_{n}") + F.coalesce(f"_s0_{n}", F.lit(0.0))).alias(f"_ps_{n}")
              for n in expanding],
            *[(F.col(f"_pc_{n}") + F.coalesce(f"_c0_{n}", F.lit(0))).alias(f"_pc_{n}")
              for n in expanding],
            F.concat(F.coalesce("_tail0", empty), "_all").alias("_all"))
    carry = carry.select(
        "*", F.slice("_all", F.greatest(F.size("_all") - halo_len + 1, F.lit(1)),
                     halo_len).alias("_halo")).drop("_all")

    joined = scanned.join(carry, ["_piece", entity], "left")
    return combine(joined, base_cols, metrics, windows, expanding, extra_outputs)


def local_columns(w, metrics, windows, expanding, extra_outputs=False) -> list[Column]:
    """Row number, frame sums and counts, and lags within one window partition."""
    local = [F.row_number().over(w).alias("_i")]
    for m in metrics:
        v = F.col(m).cast(T.DoubleType())
        for k in windows:
            frame = w.rowsBetween(-k, -1)
            local += [F.coalesce(F.sum(v).over(frame), F.lit(0.0)).alias(f"_s_{m}_{k}"),
                      F.count(v).over(frame).alias(f"_c_{m}_{k}")]
        if extra_outputs:
            local.append(F.lag(v).over(w).alias(f"_lag_{m}"))
    for name, m in expanding.items():
        v = F.col(m).cast(T.DoubleType())
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
        local += [F.coalesce(F.sum(v).over(frame), F.lit(0.0)).alias(f"_es_{name}"),
                  F.count(v).over(frame).alias(f"_ec_{name}")]
    return local


def combine(joined: DataFrame, base_cols, metrics, windows, expanding,
            extra_outputs=False) -> DataFrame:
    """Final features from local window values and the carry of earlier rows.

    The carry columns are ``_n_prev`` (rows before), ``_ps_*``/``_pc_*`` (sums
    and counts before) and ``_halo`` (the last rows before, oldest first).
    """
    i = F.col("_i")
    halo = F.col("_halo")
    out = []
    for m in metrics:
        for k in windows:
            take = F.greatest(F.lit(k) - i + 1, F.lit(0))
            s = F.col(f"_s_{m}_{k}") + _halo_sum(halo, m, take, "sum")
            c = F.col(f"_c_{m}_{k}") + _halo_sum(halo, m, take, "count")
            out.append(F.when(c > 0, s / c).cast(T.DoubleType()).alias(f"{m}_roll{k}"))
    for name in expanding:
        s = F.col(f"_es_{name}") + F.col(f"_ps_{name}")
        c = F.col(f"_ec_{name}") + F.col(f"_pc_{name}")
        out.append(F.when(c > 0, s / c).cast(T.DoubleType()).alias(name))
    if extra_outputs:
        out.append((F.col("_n_prev") + i).cast(T.LongType()).alias("game_index"))
        last = F.element_at(halo, -1)
        for m in metrics:
            prev_from_halo = F.when(F.size(halo) > 0, last[m].cast(T.DoubleType()))
            out.append(F.when(i > 1, F.col(f"_lag_{m}")).otherwise(prev_from_halo)
                       .alias(f"prev_{m}"))
    return joined.select(*[F.col(c) for c in base_cols], *out)


MAX_LISTED_KEYS = 1000


def partition_hot(keyed: DataFrame, entity: str, threshold: int):
    """(ordinary rows, hot rows), or None when no entity exceeds ``threshold``.

    The hot ids are collected: there are at most rows / threshold of them. A
    short list becomes a pushed-down ``isin`` filter; a long one a broadcast join.
    """
    keys = [r[0] for r in hot_entities(keyed, entity, threshold).select(entity).collect()]
    if not keys:
        return None
    if len(keys) <= MAX_LISTED_KEYS:
        hot = F.col(entity).isin(keys)
        return keyed.where(~hot), keyed.where(hot)
    table = keyed.sparkSession.createDataFrame([(k,) for k in keys], [entity])
    return (keyed.join(F.broadcast(table), entity, "left_anti"),
            keyed.join(F.broadcast(table), entity, "left_semi"))


def split_hot_history(keyed: DataFrame, metrics: Sequence[str], windows: Sequence[int],
                      expanding: dict[str, str], entity: str, order: Sequence[Column] | None,
                      threshold: int) -> DataFrame:
    """Single windows for ordinary entities, the split scan for entities over ``threshold``."""
    from panelcast.operators.history import _history_exprs, chronological_order, entity_window
    order = list(order or chronological_order())
    w = entity_window(entity, order)
    parts = partition_hot(keyed, entity, threshold)
    if parts is None:
        return keyed.select("*", *_history_exprs(w, metrics, windows, expanding))
    ordinary, heavy = parts
    plain = ordinary.select("*", *_history_exprs(w, metrics, windows, expanding))
    split = split_scan(heavy, metrics, windows, expanding, entity, order,
                       rows_per_piece=max(1, threshold))
    return plain.unionByName(split.select(*plain.columns))


def tail_type(df: DataFrame, vals: Sequence[str]) -> T.ArrayType:
    fields = [T.StructField("_i", T.IntegerType(), False)]
    fields += [T.StructField(v, df.schema[v].dataType, True) for v in vals]
    return T.ArrayType(T.StructType(fields), False)


def carried_history(rows: DataFrame, carry: DataFrame | None, metrics: Sequence[str],
                    windows: Sequence[int], expanding: dict[str, str], entity: str,
                    order: Sequence[Column]) -> DataFrame:
    """History features of ``rows`` continuing from a per-entity carry of earlier rows.

    ``carry`` has one row per entity: ``_n0`` rows before, ``_s0_{name}`` and
    ``_c0_{name}`` sums and counts of each expanding metric, and ``_tail0`` the
    last rows before (oldest first). Entities without a carry start fresh.
    """
    halo_len = max(list(windows) + [1])
    vals = sorted(set(metrics) | set(expanding.values()))
    w = Window.partitionBy(entity).orderBy(*order)
    scanned = rows.select("*", *local_columns(w, metrics, windows, expanding))
    empty = F.array().cast(tail_type(rows, vals))
    if carry is None:
        joined = scanned.select("*", F.lit(0).cast(T.LongType()).alias("_n_prev"),
                                *[F.lit(0.0).alias(f"_ps_{n}") for n in expanding],
                                *[F.lit(0).cast(T.LongType()).alias(f"_pc_{n}")
                                  for n in expanding],
                                empty.alias("_halo"))
    else:
        c = carry.select(
            entity, F.col("_n0").alias("_n_prev"),
            *[F.col(f"_s0_{n}").alias(f"_ps_{n}") for n in expanding],
            *[F.col(f"_c0_{n}").alias(f"_pc_{n}") for n in expanding],
            F.slice("_tail0", F.greatest(F.size("_tail0") - halo_len + 1, F.lit(1)),
                    halo_len).alias("_halo"))
        joined = scanned.join(c, entity, "left").select(
            *scanned.columns,
            F.coalesce("_n_prev", F.lit(0)).cast(T.LongType()).alias("_n_prev"),
            *[F.coalesce(f"_ps_{n}", F.lit(0.0)).alias(f"_ps_{n}") for n in expanding],
            *[F.coalesce(f"_pc_{n}", F.lit(0)).cast(T.LongType()).alias(f"_pc_{n}")
              for n in expanding],
            F.coalesce(F.col("_halo"), empty).alias("_halo"))
    return combine(joined, rows.columns, metrics, windows, expanding)


def advance_carry(rows: DataFrame, carry: DataFrame | None, metrics: Sequence[str],
                  windows: Sequence[int], expanding: dict[str, str], entity: str,
                  newest_first: Sequence[Column]) -> DataFrame:
    """The carry after ``rows``: earlier carry plus these rows' counts, sums and last rows.

    Only the last few rows of each entity are wanted, so with the newest first
    Spark limits each task's rows before the shuffle: a hot entity stays small.
    """
    halo_len = max(list(windows) + [1])
    vals = sorted(set(metrics) | set(expanding.values()))
    newest = Window.partitionBy(entity).orderBy(*newest_first)
    tails = (rows.withColumn("_j", F.row_number().over(newest)).where(F.col("_j") <= halo_len)
             .withColumn("_i", -F.col("_j")).groupBy(entity)
             .agg(F.sort_array(F.collect_list(F.struct("_i", *vals))).alias("_tail")))
    totals = rows.groupBy(entity).agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("_n"),
        *[F.coalesce(F.sum(F.col(m).cast(T.DoubleType())), F.lit(0.0)).alias(f"_s_{n}")
          for n, m in expanding.items()],
        *[F.count(F.col(m)).cast(T.LongType()).alias(f"_c_{n}") for n, m in expanding.items()])
    new = totals.join(tails, entity)
    if carry is None:
        return new.select(entity, F.col("_n").alias("_n0"),
                          *[F.col(f"_s_{n}").alias(f"_s0_{n}") for n in expanding],
                          *[F.col(f"_c_{n}").alias(f"_c0_{n}") for n in expanding],
                          F.col("_tail").alias("_tail0"))
    both = carry.join(new, entity, "full")
    empty = F.array().cast(tail_type(rows, vals))
    merged = F.concat(F.coalesce("_tail0", empty), F.coalesce("_tail", empty))
    return both.select(
        entity,
        (F.coalesce("_n0", F.lit(0)) + F.coalesce("_n", F.lit(0))).cast(T.LongType())
        .alias("_n0"),
        *[(F.coalesce(f"_s0_{n}", F.lit(0.0)) + F.coalesce(f"_s_{n}", F.lit(0.0)))
          .alias(f"_s0_{n}") for n in expanding],
        *[(F.coalesce(f"_c0_{n}", F.lit(0)) + F.coalesce(f"_c_{n}", F.lit(0)))
          .cast(T.LongType()).alias(f"_c0_{n}") for n in expanding],
        F.slice(merged, F.greatest(F.size(merged) - halo_len + 1, F.lit(1)), halo_len)
        .alias("_tail0"))
