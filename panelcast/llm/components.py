"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.workspace import checkpointed


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003)).first())


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in links (u, v); the component is its smallest id.

    Each pass hangs neighbours on smaller ids until all links lead to the
    smallest one. Keys are aggregated before they are shuffled.
    """
    ordered = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    stars = checkpointed(ordered.filter("u > v").distinct())
    before = _state(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = checkpointed(large.filter("u > v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = checkpointed(small.union(least).distinct())
        after = _state(stars)
        if after == before:
            break
        before = after
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
