"""The app's lookups as batch jobs: selectors, drill-down, history and game cards.

Requests name a player, season and week. Matching is exact (case, blanks and
code points matter; nulls never match), retried requests are answered once,
and a request that finds nothing is a warning, not a failure.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.text import matchup, whole_number_text
from panelcast.operators import trees
from panelcast.operators.ordering import global_positions, positions_within
from panelcast.plans.features import SOURCE_UPDATED_AT
from panelcast.schema import MODEL_INPUTS, ROW_KEYS
from panelcast.workspace import checkpointed

log = logging.getLogger(__name__)

SERVED_MODEL = "gbt_tuned"


def player_names(matrix: DataFrame) -> DataFrame:
    """Distinct names in code-point order, numbered from 1."""
    names = matrix.select("player_name").distinct()
    return global_positions(names, [F.col("player_name").asc()]).select("player_name",
                                                                         "position")


def seasons_desc(matrix: DataFrame) -> DataFrame:
    """Each name's distinct seasons, newest first; namesakes merged."""
    return (matrix.select("player_name", "season").distinct().groupBy("player_name")
            .agg(F.sort_array(F.collect_list("season"), asc=False).alias("seasons")))


def season_weeks(matrix: DataFrame) -> DataFrame:
    """Each (name, season)'s distinct weeks, ascending; namesakes merged."""
    return (matrix.select("player_name", "season", "week").distinct()
            .groupBy("player_name", "season")
            .agg(F.sort_array(F.collect_list("week")).alias("weeks")))


def matchup_labels(matrix: DataFrame) -> DataFrame:
    return matrix.select(*ROW_KEYS, "is_home",
                         matchup(F.col("opponent_team"), F.col("is_home")).alias("matchup"))


def _requested_games(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "player_name", "season", "week")


def drilldown(requests: DataFrame, matrix: DataFrame) -> DataFrame:
    """Every matrix row each request selects; repeats and namesakes give several rows."""
    matched = _requested_games(requests).join(matrix, ["player_name", "season", "week"])
    return matched.select("request_id", "player_id", "season", "week", "team",
                          "opponent_team", "is_home", "receiving_yards")


def unmatched_requests(requests: DataFrame, matrix: DataFrame) -> DataFrame:
    keys = matrix.select("player_name", "season", "week").distinct()
    return _requested_games(requests).join(keys, ["player_name", "season", "week"], "left_anti")


def season_history(requests: DataFrame, matrix: DataFrame,
                   hot_threshold: int = 1_000_000) -> DataFrame:
    """For each request with a name and season, that name's whole season, week by week.

    A request whose name matches more than ``hot_threshold`` rows is numbered
    from a distributed global ordering rather than one window task.
    """
    asks = (requests.where(F.col("player_name").isNotNull() & F.col("season").isNotNull())
            .select("request_id", "player_name", "season"))
    rows = asks.join(matrix, ["player_name", "season"])
    order = [F.col("week").asc(), F.col("player_id").asc()]
    if SOURCE_UPDATED_AT in matrix.columns:
        order.append(F.col(SOURCE_UPDATED_AT).asc())
    # Exact repeats of a source row tie on all of the above; break the tie on the
    # values shown so the numbering is deterministic.
    order += [F.col(c).asc() for c in ("opponent_team", "receiving_yards_roll3",
                                       "receiving_yards_roll5", "receiving_yards")]
    numbered = positions_within(rows, "request_id", order, hot_threshold=hot_threshold)
    return numbered.select(
        "request_id", "position",
        "player_id", "week", F.col("opponent_team").alias("opponent"),
        F.col("receiving_yards_roll3").alias("yards_roll3"),
        F.col("receiving_yards_roll5").alias("yards_roll5"),
        F.col("receiving_yards").alias("actual_yards"))


def chosen_rows(requests: DataFrame, matrix: DataFrame) -> DataFrame:
    """Each request's first match: smallest player_id, then earliest source row.

    ``min`` over a struct led by the tie-break keys picks the whole row in a
    partial-then-final aggregate per request.
    """
    carry = ["player_id", SOURCE_UPDATED_AT, "team", "opponent_team", "is_home",
             "receiving_yards", *[c for c in MODEL_INPUTS if c != "is_home"]]
    matched = _requested_games(requests).join(matrix, ["player_name", "season", "week"])
    best = (matched.groupBy("request_id", "season", "week")
            .agg(F.min(F.struct(*carry)).alias("m")))
    return best.select("request_id", "season", "week", *[F.col(f"m.{c}").alias(c)
                                                         for c in carry])


def game_cards(requests: DataFrame, matrix: DataFrame, nodes: DataFrame,
               model_name: str = SERVED_MODEL, warn: bool = True) -> DataFrame:
    """One card per distinct request: prediction, outcome and matchup, or found = false."""
    chosen = chosen_rows(requests, matrix)
    scored = trees.score(chosen.drop(SOURCE_UPDATED_AT),
                         trees.load_model_chunks(nodes, model_name),
                         prediction="predicted")
    cards = requests.select("request_id").join(scored, "request_id", "left")
    found = F.col("player_id").isNotNull()
    out = cards.select(
        "request_id", found.alias("found"), "player_id",
        F.when(found, F.col("season")).alias("season"),
        F.when(found, F.col("week")).alias("week"),
        "predicted", F.col("receiving_yards").alias("actual"),
        whole_number_text(F.col("predicted")).alias("predicted_text"),
        whole_number_text(F.col("receiving_yards")).alias("actual_text"),
        F.when(found, matchup(F.col("opponent_team"), F.col("is_home"))).alias("matchup"))
    if warn:
        # One row per request: materialise once, so the warning count and the
        # caller read the same computed cards.
        out = checkpointed(out)
        missing = out.where(~F.col("found")).count()
        if missing:
            log.warning("%d game-card requests matched no game", missing)
    return out


def card_contributions(requests: DataFrame, matrix: DataFrame, nodes: DataFrame,
                       model_name: str = SERVED_MODEL) -> DataFrame:
    """Long-form Shapley contributions of each found request's chosen game.

    The chosen rows (one per found request) are checkpointed first, so the
    attribution and step windows plan over a short lineage.
    """
    from panelcast.plans.attribution import contributions
    chosen = checkpointed(chosen_rows(requests, matrix).drop(SOURCE_UPDATED_AT))
    return contributions(chosen, nodes, model_name, keys=["request_id"])
