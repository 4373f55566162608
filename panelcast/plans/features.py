"""The 25-column receiver feature matrix and the views derived from it.

One lazy plan: cohort filter, required-metric filter, per-player lagged
windows, season opponent strength (aggregate then join back), first-listed
schedule context (unpivot, first-row aggregate, join) and a complete-case
projection. Joins to the two small per-season tables are left to the planner:
Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise, with adaptive
execution splitting skewed join keys.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.cohort import receiver_cohort, require_metrics
from panelcast.operators.history import rolling_history
from panelcast.operators.opponent import (STRENGTH, opponent_strength,
                                          opponent_strength_prior_weeks,
                                          with_opponent_strength)
from panelcast.operators.schedule import team_week_first_game, with_game_context
from panelcast.schema import (COHORT_POSITION, DEFAULT_SEASONS, HISTORY_COLUMNS, MATRIX_COLUMNS,
                              MATRIX_TYPES, MODEL_INPUTS, ROW_KEYS, STATS_REQUIRED,
                              STATS_SCHEMA, SCHEDULE_REQUIRED, SCHEDULE_SCHEMA,
                              check_columns)
from panelcast.sources.tables import rows_as_they_come

log = logging.getLogger(__name__)

# Source-row publication time kept beside the matrix for stable ordering.
SOURCE_UPDATED_AT = "source_updated_at"


def receiver_rows(stats: DataFrame, seasons=DEFAULT_SEASONS,
                  position: str = COHORT_POSITION) -> DataFrame:
    """Cohort rows with every required metric present (stats already NaN-cleaned)."""
    return require_metrics(receiver_cohort(stats, position, seasons=seasons))


def feature_frame(stats: DataFrame, schedules: DataFrame, seasons=DEFAULT_SEASONS,
                  leak_free: bool = False, hot_threshold: int | None = None,
                  carry: DataFrame | None = None, position: str = COHORT_POSITION) -> DataFrame:
    """Every cohort row with its 25 matrix columns before the complete-case drop.

    Rows without a player id keep null history. With ``leak_free`` opponent
    strength uses only the opponent's earlier weeks of the season. With
    ``carry`` (per-player state after all earlier seasons, see
    :func:`panelcast.operators.ordered_scan.advance_carry`) ``stats`` holds
    only later seasons and history continues from the carry.
    """
    check_columns(stats, STATS_SCHEMA, STATS_REQUIRED)
    check_columns(schedules, SCHEDULE_SCHEMA, SCHEDULE_REQUIRED)
    cohort = receiver_rows(stats, seasons, position)
    if carry is None:
        history = rolling_history(cohort, keep_unkeyed=True, hot_threshold=hot_threshold)
    else:
        history = continued_history(cohort, carry, hot_threshold)
    if leak_free:
        strength = opponent_strength_prior_weeks(cohort)
        enriched = history.join(strength, ["season", "opponent_team", "week"], "left")
    else:
        enriched = with_opponent_strength(history, opponent_strength(cohort))
    framed = with_game_context(enriched, team_week_first_game(schedules, seasons))
    return framed.select(*[F.col(c).cast(MATRIX_TYPES[c]).alias(c) for c in MATRIX_COLUMNS],
                         F.col("updated_at").alias(SOURCE_UPDATED_AT))


def continued_history(cohort: DataFrame, carry: DataFrame,
                      hot_threshold: int | None = None) -> DataFrame:
    """History of ``cohort`` rows continuing from a per-player carry; unkeyed rows get nulls.

    With ``hot_threshold``, players with more rows than that are scanned in
    pieces, starting from the same carry.
    """
    from panelcast.operators.history import (EXPANDING, ROLLED_METRICS, chronological_order,
                                             history_columns)
    from panelcast.operators.ordered_scan import carried_history, partition_hot, split_scan
    keyed = cohort.where(F.col("player_id").isNotNull())
    unkeyed = cohort.where(F.col("player_id").isNull())
    args = (ROLLED_METRICS, (3, 5), EXPANDING, "player_id", chronological_order())
    parts = partition_hot(keyed, "player_id", hot_threshold) if hot_threshold else None
    if parts is None:
        out = carried_history(keyed, carry, *args)
    else:
        ordinary, heavy = parts
        plain = carried_history(ordinary, carry, *args)
        split = split_scan(heavy, *args, rows_per_piece=max(1, hot_threshold), initial=carry)
        out = plain.unionByName(split.select(*plain.columns))
    return out.unionByName(unkeyed.select(
        "*", *[F.lit(None).cast(T.DoubleType()).alias(c) for c in history_columns()]))


def build_features(stats: DataFrame, schedules: DataFrame, seasons=DEFAULT_SEASONS,
                   leak_free: bool = False, keep_source_order: bool = False,
                   hot_threshold: int | None = None, carry: DataFrame | None = None,
                   position: str = COHORT_POSITION) -> DataFrame:
    """The feature matrix: one complete row per receiver-game, repeats kept.

    With ``keep_source_order`` the source row's ``updated_at`` rides along as
    ``source_updated_at`` for ordering; it is not a matrix column.
    """
    frame = feature_frame(stats, schedules, seasons, leak_free, hot_threshold, carry, position)
    matrix = frame.na.drop(subset=MATRIX_COLUMNS)
    return matrix if keep_source_order else matrix.select(*MATRIX_COLUMNS)


def build_position_features(stats: DataFrame, schedules: DataFrame, positions: Sequence[str],
                            hot_threshold: int | None = None) -> DataFrame:
    """The matrices of several positions in one plan, told apart by a ``position`` column.

    Players and opponents carry their rows' position in their ids while features are built,
    so every window and average stays within one position.
    """
    tagged = ["player_id", "opponent_team"]
    rows = stats.where(F.col("position").isin(list(positions))).withColumns(
        {c: F.concat("position", F.lit("|"), c) for c in tagged} | {"position": F.lit(COHORT_POSITION)})
    matrix = build_features(rows, schedules, hot_threshold=hot_threshold)
    return matrix.withColumn("position", F.substring_index("opponent_team", "|", 1)).withColumns(
        {c: F.substring_index(c, "|", -1) for c in tagged})


def write_matrix(matrix: DataFrame, path: str, max_records_per_file: int = 2_000_000) -> None:
    """Replace the stored matrix, partitioned by season.

    Each task writes its own rows' seasons from the existing partitioning, so a
    season is spread over many files instead of being funnelled into one task.
    """
    with rows_as_they_come(matrix.sparkSession):
        (matrix.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
         .partitionBy("season").parquet(path))


def read_matrix(spark: SparkSession, path: str, keep_source_order: bool = False) -> DataFrame:
    """The stored matrix, columns restored to matrix order."""
    df = spark.read.option("basePath", path).parquet(path)
    cols = [F.col(c).cast(MATRIX_TYPES[c]).alias(c) for c in MATRIX_COLUMNS]
    if keep_source_order and SOURCE_UPDATED_AT in df.columns:
        cols.append(F.col(SOURCE_UPDATED_AT))
    return df.select(*cols)


def report_matrix(matrix: DataFrame, preview_rows: int = 5) -> tuple[int, int]:
    """Log the matrix shape and a preview, as the feature job prints them."""
    rows = matrix.count()
    shape = (rows, len(MATRIX_COLUMNS))
    log.info("feature matrix shape: %s", shape)
    for row in preview(matrix, preview_rows).collect():
        log.info("preview: %s", row.asDict())
    return shape


def preview(matrix: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in player order, numbered by ``position``.

    Needs ``source_updated_at`` beside the matrix to order ties like the source.
    ``orderBy(...).limit(n)`` plans as a top-n (each task keeps n rows); the n
    survivors are numbered by sorting them as one small array.
    """
    keys = ["player_id", "season", "week"]
    if SOURCE_UPDATED_AT in matrix.columns:
        keys.append(SOURCE_UPDATED_AT)
    # Rows tied on all of the above are told apart by their own values.
    keys += [c for c in MATRIX_COLUMNS if c not in ("player_id", "season", "week")]
    top = matrix.orderBy(*[F.col(c).asc() for c in keys]).limit(n)
    rows = top.agg(F.sort_array(F.collect_list(F.struct(*keys))).alias("_rows"))
    numbered = rows.select(F.posexplode("_rows").alias("_p", "_r"))
    return numbered.select((F.col("_p") + 1).cast(T.IntegerType()).alias("position"),
                           *[F.col(f"_r.{c}").alias(c) for c in MATRIX_COLUMNS])


def design_matrix(matrix: DataFrame, keys=ROW_KEYS) -> DataFrame:
    """The 16 ordered, unscaled model inputs as ``features`` and the label."""
    features = F.array(*[F.col(c).cast(T.DoubleType()) for c in MODEL_INPUTS])
    return matrix.select(*keys, features.alias("features"),
                         F.col("receiving_yards").cast(T.DoubleType()).alias("label"))


def drop_reasons(stats: DataFrame, schedules: DataFrame, seasons=DEFAULT_SEASONS,
                 hot_threshold: int | None = None) -> DataFrame:
    """Per season, why cohort rows fail to reach the matrix; a row may count under several."""
    frame = feature_frame(stats, schedules, seasons, hot_threshold=hot_threshold)
    history_null = F.lit(False)
    for c in HISTORY_COLUMNS + [STRENGTH]:
        history_null = history_null | F.col(c).isNull()
    complete = F.lit(True)
    for c in MATRIX_COLUMNS:
        complete = complete & F.col(c).isNotNull()

    def n(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast(T.LongType())

    return frame.groupBy("season").agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("cohort_rows"),
        n(F.col("player_id").isNull()).alias("no_player_id"),
        n(history_null).alias("no_history"),
        n(F.col("is_home").isNull()).alias("no_game"),
        n(F.col("is_home").isNotNull()
          & (F.col("total_line").isNull() | F.col("team_implied_total").isNull()))
        .alias("no_lines"),
        n(F.col("receiving_yards").isNull()).alias("no_label"),
        n(complete).alias("kept"))
