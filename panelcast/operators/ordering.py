"""Consecutive positions in a global order without funnelling rows into one task.

A window with no partition key sorts everything in a single task. Instead the
rows are range-partitioned and sorted by Spark, each row takes its partition
index and in-partition offset from ``monotonically_increasing_id`` (partition
index in the upper 31 bits), and partition sizes (one row per partition) are
prefix-summed into offsets. The sorted rows are checkpointed first so the ids
cannot change if a task is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.workspace import checkpointed

LOCAL_BITS = 33


def global_positions(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add 1-based consecutive positions in ``order`` (which should be a total order)."""
    ids = checkpointed(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << LOCAL_BITS) - 1))
    # One row per partition: small by construction, prefix-summed on the driver.
    sizes = sorted(ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
                   .collect())
    running, table = 0, []
    for row in sizes:
        table.append((int(row["_part"]), running))
        running += int(row["_n"])
    offsets = df.sparkSession.createDataFrame(table or [(0, 0)], "_part long, _offset long")
    joined = ids.join(F.broadcast(offsets), part == F.col("_part"))
    pos = (F.col("_offset") + local + 1).cast(T.IntegerType())
    return joined.select(*[F.col(c) for c in df.columns], pos.alias(name))


def positions_within(df: DataFrame, key: str, order: list[Column], name: str = "position",
                     hot_threshold: int = 1_000_000) -> DataFrame:
    """1-based positions of rows within each ``key`` group, in ``order``.

    Ordinary groups use a window partitioned by ``key``. Groups larger than
    ``hot_threshold`` rows (collected: at most rows / threshold of them) are
    numbered from a global ordering instead: a row's position is its global
    position minus its group's first global position, plus one.
    """
    from pyspark.sql import Window

    sizes = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
             .where(F.col("_rows") > hot_threshold).select(key).collect())
    hot = [r[0] for r in sizes]
    w = Window.partitionBy(key).orderBy(*order)
    ordinary = df.where(~F.col(key).isin(hot)) if hot else df
    numbered = ordinary.select("*", F.row_number().over(w).cast(T.IntegerType()).alias(name))
    if not hot:
        return numbered
    heavy = df.where(F.col(key).isin(hot))
    ranked = global_positions(heavy, [F.col(key).asc(), *order], "_global")
    first = ranked.groupBy(key).agg(F.min("_global").alias("_first"))
    spread = (ranked.join(F.broadcast(first), key)
              .select(*df.columns, (F.col("_global") - F.col("_first") + 1)
                      .cast(T.IntegerType()).alias(name)))
    return numbered.unionByName(spread)
