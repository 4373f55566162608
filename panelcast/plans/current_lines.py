"""One current stat line for each player-game, and how steady each metric is.

The feed delivers lines again, some of them corrected. The current line is the
one published last; lines that belong to no player-game are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.cohort import cohort_condition, in_seasons, metrics_present
from panelcast.schema import DEFAULT_SEASONS, ROLLED_METRICS, STATS_COLUMNS

GAME = ["player_id", "season", "week", "team"]
#: The feed's id for players it could not resolve.
PLACEHOLDER_ID = "QX00000000"

CURRENT_LINES_SQL = """WITH feed AS (
  SELECT {columns} FROM weekly_stats
  WHERE season BETWEEN 2020 AND 2025 AND player_id <> 'QX00000000' AND week IS NOT NULL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY player_id, season, week, team ORDER BY updated_at DESC) AS age,
         count(*) OVER (PARTITION BY player_id, season, week, team) AS versions
  FROM feed
)
SELECT player_id, season, week, team, {smallest}, max(updated_at) AS updated_at, max(versions) AS versions
FROM ranked WHERE age = 1 GROUP BY player_id, season, week, team"""


def assignable() -> Column:
    """Whether a row belongs to a player-game; never null."""
    return F.coalesce(F.col("player_id") != PLACEHOLDER_ID, F.lit(False)) & F.col("week").isNotNull()


def unassigned_lines(stats: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Rows without a week, or whose player is missing or unresolved."""
    return in_seasons(stats, seasons).where(~assignable())


def current_lines(stats: DataFrame, seasons=DEFAULT_SEASONS) -> DataFrame:
    """The line published last for each player-game, with the number of versions delivered.

    Of several rows published last, each column takes its smallest value. Both
    aggregates use one shuffle on the player-game, which has few rows each.
    """
    others = [c for c in STATS_COLUMNS if c not in (*GAME, "updated_at")]
    versions = (in_seasons(stats, seasons).where(assignable()).repartition(*GAME)
                .groupBy(*GAME, "updated_at").agg(F.count(F.lit(1)).alias("_n"), *(F.min(c).alias(c) for c in others)))
    latest = versions.groupBy(*GAME).agg(
        F.max_by(F.struct("updated_at", *others), F.struct("updated_at")).alias("_line"), F.sum("_n").alias("versions"))
    return latest.select(*GAME, "_line.*", "versions").select(*STATS_COLUMNS, "versions")


def metric_stability(lines: DataFrame) -> DataFrame:
    """(metric, pairs, correlation, rank): each metric in a receiver's game and in the next."""
    games = Window.partitionBy("player_id").orderBy("season", "week", F.col("team").asc_nulls_last())
    pairs = lines.where(cohort_condition() & metrics_present()).select(
        *ROLLED_METRICS, F.lag(F.struct(*ROLLED_METRICS)).over(games).alias("_before"))

    def finite(c: Column) -> Column:
        return F.when(F.abs(c.cast("double")) < float("inf"), c.cast("double"))

    measures = []
    for m in ROLLED_METRICS:
        both = finite(F.col(m)).isNotNull() & finite(F.col(f"_before.{m}")).isNotNull()
        x, y = F.when(both, F.col(f"_before.{m}").cast("double")), F.when(both, F.col(m).cast("double"))
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        measures.append(F.struct(F.lit(m).alias("metric"), F.count(x).alias("pairs"),
                                 F.when(varies, F.corr(x, y)).alias("correlation")))
    # Six rows: ranked by sorting them as one array.
    rows = pairs.agg(F.array(*measures).alias("_m")).select(F.sort_array(F.transform("_m", lambda s: F.struct(
        s["correlation"].isNull().alias("none"), (-s["correlation"]).alias("down"), s["metric"].alias("metric"),
        s["pairs"].alias("pairs"), s["correlation"].alias("correlation")))).alias("_m"))
    return rows.select(F.posexplode("_m").alias("_at", "s")).select(
        "s.metric", "s.pairs", "s.correlation", (F.col("_at") + 1).alias("rank"))
