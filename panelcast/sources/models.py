"""Fitted tree ensembles stored as a node table, one row per node."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import NODE_SCHEMA, cast_to


def load_tree_nodes(spark: SparkSession, path: str) -> DataFrame:
    """The node table with fixed types; copies of a node collapse to one row."""
    df = cast_to(spark.read.parquet(path), NODE_SCHEMA)
    return df.dropDuplicates(["model_name", "tree_id", "node_id"])
