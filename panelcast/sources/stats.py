"""The weekly player stats feed: landing it and reading it with fixed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import (DEFAULT_SEASONS, STATS_COLUMNS, STATS_REQUIRED,
                              STATS_SCHEMA, cast_to)
from panelcast.sources.tables import land_seasons, read_landed


def read_stats(spark: SparkSession, path: str) -> DataFrame:
    """The raw feed with its own schema, nothing changed."""
    return spark.read.parquet(path)


def ingest_stats(spark: SparkSession, source_path: str, table_path: str,
                 seasons=DEFAULT_SEASONS) -> DataFrame:
    """Land the feed's rows of ``seasons`` as a season-partitioned table.

    Every row and value is kept as delivered; reruns replace the table.
    Returns the landed table in feed column order.
    """
    land_seasons(read_stats(spark, source_path), STATS_SCHEMA, STATS_REQUIRED,
                 table_path, seasons, "weekly_stats")
    return read_landed(spark, table_path, STATS_SCHEMA).select(*STATS_COLUMNS)


def load_stats(spark: SparkSession, path: str, landed: bool = False) -> DataFrame:
    """The feed as every downstream job sees it: fixed types, NaN as null."""
    if landed:
        df = read_landed(spark, path, STATS_SCHEMA)
    else:
        df = read_stats(spark, path)
    return clean_stats(df)


def clean_stats(df: DataFrame) -> DataFrame:
    return cast_to(df, STATS_SCHEMA, nan_to_null=True)
