"""Data-quality and size reports over the raw feed and the matrix."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.cohort import cohort_condition, in_seasons
from panelcast.schema import (DEFAULT_SEASONS, DEFAULT_TEST_SEASON, MATRIX_COLUMNS,
                              REQUIRED_METRICS, STATS_COLUMNS, STATS_SCHEMA)


def _measures(df: DataFrame, names: list[str]) -> DataFrame:
    entries = F.array(*[F.struct(F.lit(n).alias("measure"),
                                 F.col(n).cast(T.LongType()).alias("value")) for n in names])
    return df.select(F.inline(entries))


def table_row_counts(stats: DataFrame, schedules: DataFrame, matrix: DataFrame,
                     test_season: int = DEFAULT_TEST_SEASON,
                     seasons=DEFAULT_SEASONS) -> DataFrame:
    """Landed row counts, matrix shape, split sizes and earliest matrix season."""
    stats_rows = in_seasons(stats, seasons).agg(F.count(F.lit(1)).alias("stats_rows"))
    schedule_rows = in_seasons(schedules, seasons).agg(F.count(F.lit(1)).alias("schedule_rows"))
    m = matrix.agg(
        F.count(F.lit(1)).alias("matrix_rows"),
        F.lit(len(MATRIX_COLUMNS)).alias("matrix_columns"),
        F.coalesce(F.sum(F.when(F.col("season") < test_season, 1).otherwise(0)), F.lit(0)).alias("train_rows"),
        F.coalesce(F.sum(F.when(F.col("season") == test_season, 1).otherwise(0)), F.lit(0)).alias("test_rows"),
        F.min("season").alias("first_season"))
    return (_measures(stats_rows, ["stats_rows"])
            .unionByName(_measures(schedule_rows, ["schedule_rows"]))
            .unionByName(_measures(m, ["matrix_rows", "matrix_columns", "train_rows",
                                       "test_rows", "first_season"])))


def _is_nan(c: str):
    return F.coalesce(F.isnan(F.col(c)), F.lit(False))


def stats_quality_profile(raw: DataFrame) -> DataFrame:
    """Per season: repeats, missing ids, repeated player-weeks, missing/NaN metrics, cohort.

    ``raw`` keeps NaN distinct from null. Rows are first collapsed to distinct
    rows with their multiplicity, told apart by two 64-bit digests of all columns
    (NaN equals NaN, null equals null), so that no whole row is shuffled. The
    season counts are multiplicity-weighted sums over that smaller table.
    """
    doubles = [n for n, t in STATS_SCHEMA if isinstance(t, T.DoubleType)]
    missing = reduce(or_, [F.col(c).isNull() | _is_nan(c) for c in REQUIRED_METRICS])
    flags = {"_missing": missing, "_nan": reduce(or_, map(_is_nan, doubles)),
             "_cohort": F.coalesce(cohort_condition(), F.lit(False))}
    # A digest skips nulls, so it also takes which columns are null.
    nulls = F.concat(*(F.when(F.col(c).isNull(), "1").otherwise("0") for c in STATS_COLUMNS))
    digests = {f"_d{seed}": F.xxhash64(F.lit(seed), nulls, *STATS_COLUMNS) for seed in (1, 2)}
    keys = {c: F.col(c) for c in ("season", "player_id", "week")} | flags | digests
    distinct = raw.groupBy(*(v.alias(k) for k, v in keys.items())).agg(F.count(F.lit(1)).alias("_c"))

    def weighted(cond):
        return F.sum(F.when(cond, F.col("_c")).otherwise(0)).cast(T.LongType())

    per_season = distinct.groupBy("season").agg(
        F.sum("_c").cast(T.LongType()).alias("rows"),
        (F.sum("_c") - F.count(F.lit(1))).cast(T.LongType()).alias("exact_repeats"),
        weighted(F.col("player_id").isNull()).alias("null_player_id"),
        weighted(F.col("_missing")).alias("missing_required"),
        weighted(F.col("_nan")).alias("nan_rows"),
        weighted(F.col("_cohort")).alias("cohort_rows"))
    keyed = (distinct.where(F.col("player_id").isNotNull() & F.col("week").isNotNull())
             .groupBy("season", "player_id", "week").agg(F.sum("_c").alias("_k"))
             .groupBy("season")
             .agg((F.sum("_k") - F.count(F.lit(1))).cast(T.LongType())
                  .alias("repeated_player_weeks")))
    return (per_season.join(keyed, "season", "left")
            .select("season", "rows", "exact_repeats", "null_player_id",
                    F.coalesce("repeated_player_weeks", F.lit(0)).cast(T.LongType())
                    .alias("repeated_player_weeks"),
                    "missing_required", "nan_rows", "cohort_rows"))


def hot_player_report(cohort: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Per season, player ids holding more than ``min_share`` of the season's cohort rows.

    These ids (a feed's placeholder, typically) are the ones whose history the
    feature job splits across tasks once they outgrow one; the report lets
    them be audited. Two small aggregates and a join on season.
    """
    keyed = cohort.where(F.col("player_id").isNotNull())
    per_player = keyed.groupBy("season", "player_id").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("rows"))
    per_season = cohort.groupBy("season").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("season_rows"))
    return (per_player.join(per_season, "season")
            .select("season", "player_id", "rows", "season_rows",
                    (F.col("rows") / F.col("season_rows")).alias("share"))
            .where(F.col("share") > min_share))
