"""Column names, types and validation shared by every job.

The stats feed and the schedules are read by name with their own Parquet
schema; this module fixes the types every downstream job relies on and checks
that the columns a job needs are present and castable before it writes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Weekly stats feed: column name and Spark type, in table order.
STATS_SCHEMA: list[tuple[str, T.DataType]] = [
    ("player_id", T.StringType()),
    ("player_name", T.StringType()),
    ("player_display_name", T.StringType()),
    ("position", T.StringType()),
    ("position_group", T.StringType()),
    ("season", T.IntegerType()),
    ("week", T.IntegerType()),
    ("season_type", T.StringType()),
    ("team", T.StringType()),
    ("opponent_team", T.StringType()),
    ("targets", T.IntegerType()),
    ("receptions", T.IntegerType()),
    ("receiving_yards", T.DoubleType()),
    ("receiving_tds", T.IntegerType()),
    ("receiving_air_yards", T.DoubleType()),
    ("receiving_yards_after_catch", T.DoubleType()),
    ("receiving_epa", T.DoubleType()),
    ("target_share", T.DoubleType()),
    ("air_yards_share", T.DoubleType()),
    ("wopr", T.DoubleType()),
    ("carries", T.IntegerType()),
    ("rushing_yards", T.DoubleType()),
    ("fantasy_points_ppr", T.DoubleType()),
    ("updated_at", T.TimestampType()),
]
STATS_COLUMNS = [name for name, _ in STATS_SCHEMA]

# Columns the stats jobs cannot run without.
STATS_REQUIRED = [
    "player_id", "player_name", "position", "season", "week", "season_type", "team",
    "opponent_team", "targets", "receptions", "receiving_yards", "target_share",
    "air_yards_share", "receiving_epa", "wopr",
]

# Game schedules: column name and Spark type, in table order.
SCHEDULE_SCHEMA: list[tuple[str, T.DataType]] = [
    ("game_order", T.LongType()),
    ("game_id", T.StringType()),
    ("season", T.IntegerType()),
    ("game_type", T.StringType()),
    ("week", T.IntegerType()),
    ("kickoff", T.TimestampType()),
    ("away_team", T.StringType()),
    ("away_score", T.IntegerType()),
    ("home_team", T.StringType()),
    ("home_score", T.IntegerType()),
    ("location", T.StringType()),
    ("total_line", T.DoubleType()),
    ("spread_line", T.DoubleType()),
    ("away_moneyline", T.IntegerType()),
    ("home_moneyline", T.IntegerType()),
    ("roof", T.StringType()),
    ("surface", T.StringType()),
    ("stadium", T.StringType()),
]
SCHEDULE_COLUMNS = [name for name, _ in SCHEDULE_SCHEMA]
SCHEDULE_REQUIRED = ["game_order", "season", "week", "home_team", "away_team",
                     "total_line", "spread_line"]

# Game-card requests.
REQUEST_SCHEMA: list[tuple[str, T.DataType]] = [
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("player_name", T.StringType()),
    ("season", T.IntegerType()),
    ("week", T.IntegerType()),
    ("user_agent", T.StringType()),
]

# Fitted additive tree ensembles, one row per node.
NODE_SCHEMA: list[tuple[str, T.DataType]] = [
    ("model_name", T.StringType()),
    ("tree_id", T.IntegerType()),
    ("node_id", T.IntegerType()),
    ("feature", T.StringType()),
    ("threshold", T.DoubleType()),
    ("left_child", T.IntegerType()),
    ("right_child", T.IntegerType()),
    ("cover", T.DoubleType()),
    ("value", T.DoubleType()),
    ("tree_weight", T.DoubleType()),
]
NODE_COLUMNS = [name for name, _ in NODE_SCHEMA]

# Receiver cohort and the metrics every feature needs.
COHORT_POSITION = "WR"
COHORT_SEASON_TYPE = "REG"
REQUIRED_METRICS = ["target_share", "air_yards_share", "receiving_epa", "wopr"]

# The six metrics rolled over a player's earlier games.
ROLLED_METRICS = ["receiving_yards", "targets", "receptions", "target_share", "wopr",
                  "receiving_epa"]
ROLL_WINDOWS = (3, 5)

# The 16 model inputs, in the order every model sees them.
MODEL_INPUTS = [
    "receiving_yards_roll3", "receiving_yards_roll5",
    "targets_roll3", "targets_roll5",
    "receptions_roll3", "receptions_roll5",
    "target_share_roll3", "target_share_roll5",
    "wopr_roll3", "wopr_roll5",
    "receiving_epa_roll3", "receiving_epa_roll5",
    "yards_season_avg", "targets_season_avg",
    "opp_yards_allowed_per_game", "is_home",
]
LABEL = "receiving_yards"

HISTORY_COLUMNS = [f"{m}_roll{k}" for m in ROLLED_METRICS for k in ROLL_WINDOWS] + [
    "yards_season_avg", "targets_season_avg"]

# The 25-column feature matrix, in order.
MATRIX_COLUMNS = (
    ["player_id", "player_name", "season", "week", "team", "opponent_team", "is_home"]
    + HISTORY_COLUMNS
    + ["opp_yards_allowed_per_game", "total_line", "team_implied_total", "receiving_yards"]
)
MATRIX_TYPES: dict[str, T.DataType] = {
    "player_id": T.StringType(), "player_name": T.StringType(), "season": T.IntegerType(),
    "week": T.IntegerType(), "team": T.StringType(), "opponent_team": T.StringType(),
    "is_home": T.IntegerType(),
    **{c: T.DoubleType() for c in HISTORY_COLUMNS},
    "opp_yards_allowed_per_game": T.DoubleType(), "total_line": T.DoubleType(),
    "team_implied_total": T.DoubleType(), "receiving_yards": T.DoubleType(),
}

# Identifying columns carried by per-row outputs.
ROW_KEYS = ["player_id", "season", "week", "team", "opponent_team"]
STATS_ROW_KEYS = ["player_id", "season", "week", "team", "updated_at"]

DEFAULT_SEASONS = tuple(range(2020, 2026))
DEFAULT_TEST_SEASON = 2025


class SchemaError(ValueError):
    """A required input column is missing or cannot be cast to its table type."""


def _castable(source: T.DataType, target: T.DataType) -> bool:
    numeric = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
               T.DoubleType, T.DecimalType)
    if isinstance(target, T.StringType):
        return isinstance(source, (T.StringType, T.VarcharType, T.CharType))
    if isinstance(target, numeric):
        return isinstance(source, numeric) or isinstance(source, T.BooleanType)
    if isinstance(target, T.TimestampType):
        return isinstance(source, (T.TimestampType, T.TimestampNTZType, T.DateType))
    return source == target


def check_columns(df: DataFrame, schema: list[tuple[str, T.DataType]],
                  required: list[str]) -> None:
    """Fail before any write when a required column is absent or not castable."""
    present = {f.name: f.dataType for f in df.schema.fields}
    types = dict(schema)
    missing = [c for c in required if c not in present]
    if missing:
        raise SchemaError(f"missing required columns: {', '.join(missing)}")
    bad = [f"{c} ({present[c].simpleString()} -> {types[c].simpleString()})"
           for c in required if not _castable(present[c], types[c])]
    if bad:
        raise SchemaError(f"columns not castable to the table type: {', '.join(bad)}")


def cast_to(df: DataFrame, schema: list[tuple[str, T.DataType]],
            nan_to_null: bool = False, keep_extra: bool = False) -> DataFrame:
    """Cast the listed columns to their table types, in table order.

    Listed columns absent from the input become typed nulls. With ``nan_to_null``
    every NaN in a double column becomes null (infinities are kept).
    """
    present = set(df.columns)
    cols: list[Column] = []
    for name, dtype in schema:
        c = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        if nan_to_null and isinstance(dtype, T.DoubleType):
            c = nan_as_null(c)
        cols.append(c.alias(name))
    if keep_extra:
        listed = {n for n, _ in schema}
        cols += [F.col(c) for c in df.columns if c not in listed]
    return df.select(*cols)


def nan_as_null(c: Column) -> Column:
    """NaN becomes null; every other value, infinities included, is unchanged."""
    return F.nanvl(c, F.lit(None).cast(T.DoubleType()))


def matrix_schema() -> T.StructType:
    return T.StructType([T.StructField(c, MATRIX_TYPES[c], True) for c in MATRIX_COLUMNS])
