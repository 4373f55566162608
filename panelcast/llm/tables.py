"""Join helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """Marked for broadcast if its counted rows are few; else left to a shuffled join.

    For narrow tables (ids, hashes) that are cheap to count, such as checkpointed ones.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def bounded_sample_of_each(df: DataFrame, rows: int, group: str, *keys: str) -> DataFrame:
    """About ``rows`` rows at most of each group, all of a smaller one, picked by a hash of the keys."""
    parts = 1 << 40
    limits = df.groupBy(group).agg((F.lit(rows) / F.count("*") * parts).alias("limit"))
    return df.join(F.broadcast(limits), group).filter(
        F.pmod(F.xxhash64(*keys, F.lit(7)), F.lit(parts)) < F.col("limit")).drop("limit")


def bounded_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows at most, the same ones each time, picked by a hash of the keys."""
    share = min(1.0, rows / max(1, df.count()))
    return df if share == 1 else df.filter(
        F.pmod(F.xxhash64(*keys, F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))
