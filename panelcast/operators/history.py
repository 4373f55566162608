"""Lagged history of each entity: game order, previous game, rolling and expanding means.

Every feature looks only at the entity's earlier rows in a fixed chronological
order, so a row never feeds its own features and a later row never changes an
earlier row's. Frames count rows, not weeks: a missing value still takes a slot.

Windows partition by the entity alone. Rows without an entity id are routed
around the window (their history is null), so they never pile up in one
partition. Entities whose history is larger than ``hot_threshold`` rows are
scanned by :mod:`panelcast.operators.ordered_scan`, which splits one entity's
history over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.schema import ROLL_WINDOWS, ROLLED_METRICS

ENTITY = "player_id"
# Entities with more rows than this are scanned in pieces rather than in one task.
HOT_ENTITY_ROWS = 1_000_000
EXPANDING = {"yards_season_avg": "receiving_yards", "targets_season_avg": "targets"}


# Row values that break ties between rows published at the same time. Rows equal
# in all of them are interchangeable: no feature and no output column can tell
# which comes first, so the columns left out need not be read.
TIE_BREAK = ["team", "opponent_team", "receiving_yards", "targets", "receptions",
             "target_share", "wopr", "receiving_epa", "player_name"]


def newest_first() -> list[Column]:
    """The exact reverse of :func:`chronological_order`."""
    return [F.col(c).desc_nulls_first() for c in ("season", "week", "updated_at", *TIE_BREAK)]


def chronological_order() -> list[Column]:
    """Season, week (missing last), publication time, then the row's own values.

    The value tie-break makes the order total up to rows that are
    interchangeable, so lagged features never depend on how tied rows happen
    to be partitioned.
    """
    return ([F.col("season").asc_nulls_last(), F.col("week").asc_nulls_last(),
             F.col("updated_at").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in TIE_BREAK])


def entity_window(entity: str = ENTITY, order: Sequence[Column] | None = None):
    return Window.partitionBy(entity).orderBy(*(order or chronological_order()))


def history_columns(metrics: Sequence[str] = ROLLED_METRICS,
                    windows: Sequence[int] = ROLL_WINDOWS,
                    expanding: dict[str, str] | None = None) -> list[str]:
    expanding = EXPANDING if expanding is None else expanding
    return [f"{m}_roll{k}" for m in metrics for k in windows] + list(expanding)


def _history_exprs(w, metrics, windows, expanding) -> list[Column]:
    exprs = []
    for m in metrics:
        v = F.col(m).cast(T.DoubleType())
        for k in windows:
            exprs.append(F.avg(v).over(w.rowsBetween(-k, -1)).alias(f"{m}_roll{k}"))
    for name, m in expanding.items():
        v = F.col(m).cast(T.DoubleType())
        exprs.append(F.avg(v).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias(name))
    return exprs


def _split_unkeyed(df: DataFrame, entity: str):
    return df.where(F.col(entity).isNotNull()), df.where(F.col(entity).isNull())


def game_index(df: DataFrame, entity: str = ENTITY,
               order: Sequence[Column] | None = None,
               hot_threshold: int | None = None) -> DataFrame:
    """1-based position of each keyed row in its entity's chronological history."""
    keyed, _ = _split_unkeyed(df, entity)
    w = entity_window(entity, order)
    if hot_threshold is None:
        return keyed.withColumn("game_index", F.row_number().over(w).cast(T.LongType()))
    ordinary, split = _split_hot(keyed, entity, order, hot_threshold, ROLLED_METRICS)
    plain = ordinary.withColumn("game_index", F.row_number().over(w).cast(T.LongType()))
    return plain if split is None else plain.unionByName(split.select(*plain.columns))


def _split_hot(keyed: DataFrame, entity: str, order, threshold: int, metrics):
    from panelcast.operators.ordered_scan import partition_hot, split_scan
    parts = partition_hot(keyed, entity, threshold)
    if parts is None:
        return keyed, None
    ordinary, heavy = parts
    split = split_scan(heavy, metrics, ROLL_WINDOWS, EXPANDING, entity,
                       list(order or chronological_order()), max(1, threshold),
                       extra_outputs=True)
    return ordinary, split


def previous_values(df: DataFrame, metrics: Sequence[str] = ROLLED_METRICS,
                    entity: str = ENTITY, order: Sequence[Column] | None = None,
                    prefix: str = "prev_", hot_threshold: int | None = None) -> DataFrame:
    """Each keyed row gets the metrics of its entity's immediately preceding row."""
    keyed, _ = _split_unkeyed(df, entity)
    w = entity_window(entity, order)
    lagged = [F.lag(F.col(m).cast(T.DoubleType())).over(w).alias(f"{prefix}{m}")
              for m in metrics]
    if hot_threshold is None:
        return keyed.select("*", *lagged)
    ordinary, split = _split_hot(keyed, entity, order, hot_threshold, metrics)
    plain = ordinary.select("*", *lagged)
    return plain if split is None else plain.unionByName(split.select(*plain.columns))


def rolling_history(df: DataFrame, metrics: Sequence[str] = ROLLED_METRICS,
                    windows: Sequence[int] = ROLL_WINDOWS,
                    expanding: dict[str, str] | None = None, entity: str = ENTITY,
                    order: Sequence[Column] | None = None, keep_unkeyed: bool = False,
                    hot_threshold: int | None = None) -> DataFrame:
    """Prior-k means of ``metrics`` for each k in ``windows`` plus expanding means.

    ``roll{k}`` is the mean of the present values among the entity's up to k
    preceding rows; the expanding columns average all preceding rows. With
    ``keep_unkeyed`` rows without an entity id are kept with null history.
    With ``hot_threshold``, entities with more rows than that are handled by the
    split ordered scan instead of a single window partition.
    """
    expanding = EXPANDING if expanding is None else expanding
    keyed, unkeyed = _split_unkeyed(df, entity)
    cols = history_columns(metrics, windows, expanding)
    if hot_threshold is not None:
        from panelcast.operators.ordered_scan import split_hot_history
        out = split_hot_history(keyed, metrics, windows, expanding, entity, order,
                                hot_threshold)
    else:
        w = entity_window(entity, order)
        out = keyed.select("*", *_history_exprs(w, metrics, windows, expanding))
    if keep_unkeyed:
        out = out.unionByName(
            unkeyed.select("*", *[F.lit(None).cast(T.DoubleType()).alias(c) for c in cols]))
    return out
