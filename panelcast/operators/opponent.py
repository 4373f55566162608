"""Opponent strength: how many receiving yards each defense allows.

The season-wide mean is a mean per receiver row over the whole season, so it
includes the row's own game and later weeks (it leaks the label). The
prior-weeks variant aggregates per opponent-week first and then accumulates
strictly earlier weeks, so same-week teammates never leak into each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

STRENGTH = "opp_yards_allowed_per_game"


def opponent_strength(cohort: DataFrame, value: str = "receiving_yards",
                      keys=("season", "opponent_team")) -> DataFrame:
    """Mean present ``value`` per season and opponent over every cohort row."""
    return cohort.groupBy(*keys).agg(F.avg(F.col(value).cast(T.DoubleType())).alias(STRENGTH))


def with_opponent_strength(df: DataFrame, strength: DataFrame,
                           keys=("season", "opponent_team")) -> DataFrame:
    """Many-to-one left join: row count is preserved."""
    return df.join(strength, list(keys), "left")


def opponent_strength_prior_weeks(cohort: DataFrame, value: str = "receiving_yards") -> DataFrame:
    """Mean present ``value`` over the opponent's strictly earlier weeks of the season.

    One row per (season, opponent_team, week) with a present week. Partial sums
    are aggregated per opponent-week before the running window, so the window
    runs over at most one row per week.
    """
    per_week = (cohort.where(F.col("week").isNotNull())
                .groupBy("season", "opponent_team", "week")
                .agg(F.sum(F.col(value).cast(T.DoubleType())).alias("_sum"),
                     F.count(F.col(value)).alias("_n")))
    w = (Window.partitionBy("season", "opponent_team").orderBy("week")
         .rowsBetween(Window.unboundedPreceding, -1))
    s = F.sum("_sum").over(w)
    n = F.sum("_n").over(w)
    return per_week.select(
        "season", "opponent_team", "week",
        F.when(n > 0, s / n).cast(T.DoubleType()).alias(STRENGTH))


def opponent_strength_per_game(cohort: DataFrame, value: str = "receiving_yards") -> DataFrame:
    """Receiver yards a defense allows per game: per-game team totals, then their mean.

    A game is one (season, week, opponent_team); rows without a week cannot be
    placed in a game and are left out. Games whose rows have no present value
    do not count. Partial sums per game come first, so no group holds rows.
    """
    per_game = (cohort.where(F.col("week").isNotNull())
                .groupBy("season", "opponent_team", "week")
                .agg(F.sum(F.col(value).cast(T.DoubleType())).alias("_total")))
    return (per_game.groupBy("season", "opponent_team")
            .agg(F.count(F.col("_total")).cast(T.LongType()).alias("games"),
                 F.avg("_total").alias("yards_allowed_per_game")))
