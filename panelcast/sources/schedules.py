"""Game schedules with betting lines: landing them and reading them with fixed types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import (DEFAULT_SEASONS, SCHEDULE_COLUMNS, SCHEDULE_REQUIRED,
                              SCHEDULE_SCHEMA, cast_to)
from panelcast.sources.tables import land_seasons, read_landed


def read_schedules(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def ingest_schedules(spark: SparkSession, source_path: str, table_path: str,
                     seasons=DEFAULT_SEASONS) -> DataFrame:
    """Land the schedule rows of ``seasons``, keeping the publisher's ``game_order``.

    Games listed twice stay twice: the lookups later take the earliest listing.
    """
    land_seasons(read_schedules(spark, source_path), SCHEDULE_SCHEMA, SCHEDULE_REQUIRED,
                 table_path, seasons, "schedules")
    return read_landed(spark, table_path, SCHEDULE_SCHEMA).select(*SCHEDULE_COLUMNS)


def load_schedules(spark: SparkSession, path: str, landed: bool = False) -> DataFrame:
    """Schedules with fixed types; NaN lines become null, strings stay as stored."""
    df = read_landed(spark, path, SCHEDULE_SCHEMA) if landed else read_schedules(spark, path)
    return clean_schedules(df)


def clean_schedules(df: DataFrame) -> DataFrame:
    return cast_to(df, SCHEDULE_SCHEMA, nan_to_null=True)
