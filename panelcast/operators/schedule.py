"""Betting-line and home/away context from the schedules.

A game lists two team-weeks: (season, week, home_team) and (season, week,
away_team). When several schedule rows list the same team-week the first
listed one (smallest ``game_order``) wins, even when its lines are missing; a
later listing never fills in a line the first lacks. If a team sits on both
sides of the chosen row, the home side wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators.cohort import in_seasons
from panelcast.schema import DEFAULT_SEASONS

TEAM_WEEK = ["season", "week", "team"]


def implied_total(total: Column, spread: Column, is_home: Column,
                  home_sign: int = -1) -> Column:
    """The team's implied points: (total - spread)/2 at home, (total + spread)/2 away.

    ``home_sign`` flips the sign convention of the spread; nulls propagate.
    """
    home = (total + F.lit(home_sign) * spread) / 2
    away = (total - F.lit(home_sign) * spread) / 2
    return F.when(is_home == 1, home).when(is_home == 0, away)


def team_listings(schedules: DataFrame) -> DataFrame:
    """One row per (schedule row, side): the team-weeks each game lists."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.lit(0).alias("away_rank")),
        F.struct(F.col("away_team").alias("team"), F.lit(1).alias("away_rank")))
    return (schedules
            .select("season", "week", "game_order", "total_line", "spread_line",
                    F.inline(sides)))


def team_week_first_game(schedules: DataFrame, seasons=DEFAULT_SEASONS,
                         home_sign: int = -1) -> DataFrame:
    """Resolve each listed team-week to its first listed schedule row.

    ``min`` over a struct led by ``game_order`` picks the whole first row in one
    partial-then-final aggregate; the home side sorts first on a tie.
    """
    first = (team_listings(in_seasons(schedules, seasons))
             .groupBy(*TEAM_WEEK)
             .agg(F.min(F.struct("game_order", "away_rank", "total_line", "spread_line"))
                  .alias("g")))
    is_home = (1 - F.col("g.away_rank")).cast(T.IntegerType())
    return first.select(
        *TEAM_WEEK,
        F.col("g.game_order").alias("game_order"),
        is_home.alias("is_home"),
        F.col("g.total_line").alias("total_line"),
        F.col("g.spread_line").alias("spread_line"),
        implied_total(F.col("g.total_line"), F.col("g.spread_line"), is_home, home_sign)
        .cast(T.DoubleType()).alias("team_implied_total"))


def with_game_context(df: DataFrame, team_weeks: DataFrame) -> DataFrame:
    """Left join on the team-week; the opponent is not compared. Row count preserved."""
    ctx = team_weeks.select(*TEAM_WEEK, "is_home", "total_line", "team_implied_total")
    return df.join(ctx, TEAM_WEEK, "left")


def schedule_conflicts(schedules: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Team-weeks listed by two or more schedule rows, with the row the first-listed rule picks."""
    agg = (team_listings(in_seasons(schedules, seasons))
           .groupBy(*TEAM_WEEK)
           .agg(F.countDistinct("game_order").alias("n_rows"),
                F.min(F.struct("game_order", "away_rank", "total_line", "spread_line"))
                .alias("g")))
    return (agg.where(F.col("n_rows") >= 2)
            .select(*TEAM_WEEK,
                    F.col("n_rows").cast(T.LongType()).alias("n_rows"),
                    F.col("g.game_order").alias("chosen_game_order"),
                    (1 - F.col("g.away_rank")).cast(T.IntegerType()).alias("chosen_is_home"),
                    (F.col("g.total_line").isNotNull() & F.col("g.spread_line").isNotNull())
                    .alias("chosen_has_lines")))
