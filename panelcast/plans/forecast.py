"""Forecasts for games that are scheduled but not yet played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators import trees
from panelcast.operators.history import EXPANDING, entity_window
from panelcast.operators.opponent import opponent_strength
from panelcast.operators.schedule import TEAM_WEEK, team_listings, team_week_first_game
from panelcast.plans.current_lines import PLACEHOLDER_ID
from panelcast.plans.features import receiver_rows
from panelcast.schema import DEFAULT_TEST_SEASON, MODEL_INPUTS, ROLL_WINDOWS, ROLLED_METRICS


def unplayed_games(schedules: DataFrame, season: int) -> DataFrame:
    """(season, week, team, is_home, opponent_team) of team-weeks without any final score."""
    own = schedules.where(F.col("season") == season)
    played = team_listings(own.where(F.col("home_score").isNotNull())).select(*TEAM_WEEK).distinct()
    sides = own.select("game_order", "home_team", "away_team")
    return (team_week_first_game(own, [season]).join(played, TEAM_WEEK, "left_anti").join(sides, "game_order")
            .select(*TEAM_WEEK, "is_home",
                    F.when(F.col("is_home") == 1, F.col("away_team")).otherwise(F.col("home_team"))
                    .alias("opponent_team")))


def next_game_history(cohort: DataFrame) -> DataFrame:
    """Each player's last row with the history that a following game would have."""
    w = entity_window()
    means = [F.avg(F.col(m).cast("double")).over(w.rowsBetween(1 - k, 0)).alias(f"{m}_roll{k}")
             for m in ROLLED_METRICS for k in ROLL_WINDOWS]
    means += [F.avg(F.col(m).cast("double")).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
              for name, m in EXPANDING.items()]
    return cohort.where(F.col("player_id") != PLACEHOLDER_ID).select(
        "player_id", "player_name", "season", F.col("week").alias("last_week"), "team", *means,
        F.lead(F.lit(1)).over(w).isNull().alias("_last")).where("_last").drop("_last")


def upcoming_games(stats: DataFrame, schedules: DataFrame, nodes: DataFrame, model_name: str,
                   season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Predicted receiving yards of each team's present receivers in its unplayed games."""
    cohort = receiver_rows(stats)
    players = next_game_history(cohort).where(F.col("season") == season)
    games = players.join(unplayed_games(schedules, season), ["season", "team"]).where(
        F.col("last_week").isNull() | (F.col("last_week") < F.col("week")))
    strength = opponent_strength(cohort.where(F.col("season") == season))
    rows = games.join(strength, ["season", "opponent_team"]).na.drop(subset=list(MODEL_INPUTS))
    scored = trees.score(rows, trees.load_model_chunks(nodes, model_name), prediction="predicted")
    return scored.select("player_id", "player_name", "season", "week", "team", "opponent_team", "is_home",
                         "receiving_yards_roll3", "yards_season_avg", "opp_yards_allowed_per_game", "predicted")
