"""The receiver population every feature is computed on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.schema import (COHORT_POSITION, COHORT_SEASON_TYPE, DEFAULT_SEASONS,
                              REQUIRED_METRICS, nan_as_null)


def in_seasons(df: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    if seasons is None:
        return df
    return df.where(F.col("season").isin(list(seasons)))


def cohort_condition(position: str = COHORT_POSITION,
                     season_type: str = COHORT_SEASON_TYPE) -> Column:
    """Exact, case- and blank-sensitive match; nulls never match."""
    return (F.col("position") == F.lit(position)) & (F.col("season_type") == F.lit(season_type))


def receiver_cohort(stats: DataFrame, position: str = COHORT_POSITION,
                    season_type: str = COHORT_SEASON_TYPE,
                    seasons=DEFAULT_SEASONS) -> DataFrame:
    """Regular-season rows of one position; repeats and rows without an id are kept."""
    return in_seasons(stats, seasons).where(cohort_condition(position, season_type))


def metrics_present(cols=REQUIRED_METRICS) -> Column:
    """True when every column is present: null and NaN are missing, infinities present."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & nan_as_null(F.col(c)).isNotNull()
    return cond


def require_metrics(df: DataFrame, cols=REQUIRED_METRICS) -> DataFrame:
    """Drop rows missing any of ``cols``."""
    return df.where(metrics_present(cols))
