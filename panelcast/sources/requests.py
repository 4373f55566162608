"""Game-card requests. A retried request repeats its whole row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.schema import REQUEST_SCHEMA, cast_to


def load_card_requests(spark: SparkSession, path: str, distinct: bool = True) -> DataFrame:
    """Requests with fixed types; with ``distinct`` each request_id appears once.

    Retries are exact copies of the first row, so keeping any copy is exact.
    """
    df = cast_to(spark.read.parquet(path), REQUEST_SCHEMA)
    return df.dropDuplicates(["request_id"]) if distinct else df
