"""Ridge experiments: input groups, weekly retraining and other positions."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import ridge
from panelcast.plans.evaluation import split_by_season
from panelcast.schema import DEFAULT_TEST_SEASON, LABEL, MODEL_INPUTS
from panelcast.workspace import checkpointed

LINES = ["total_line", "team_implied_total"]
POSITIONS = ("WR", "RB", "QB", "TE")
TERMS = "array<double>"


def input_sets() -> dict[str, list[str]]:
    """The model inputs without each group of them, and with the betting lines added."""
    def without(dropped: Callable[[str], bool]) -> list[str]:
        return [c for c in MODEL_INPUTS if not dropped(c)]

    return {
        "all": list(MODEL_INPUTS),
        "no_recent_form": without(lambda c: c.endswith(("_roll3", "_roll5"))),
        "no_season_average": without(lambda c: c.endswith("_season_avg")),
        "no_opponent": without(lambda c: c == "opp_yards_allowed_per_game"),
        "no_home": without(lambda c: c == "is_home"),
        "with_lines": [*MODEL_INPUTS, *LINES],
    }


def _errors(prediction) -> list:
    miss = F.col(LABEL) - prediction
    return [F.avg(F.abs(miss)).alias("mae"), F.sqrt(F.avg(miss * miss)).alias("rmse")]


def input_group_ablation(matrix: DataFrame, test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """(input_set, n_inputs, mae, rmse): held-out errors of a ridge on each set of inputs."""
    train, test = split_by_season(matrix, test_season)
    every = [*MODEL_INPUTS, *LINES]
    sums = ridge.moments(train, F.lit(0), every).get(0)
    if sums is None:
        raise ValueError("cannot fit ridge regression: the training set is empty")
    measured, sets = [], input_sets()
    for name, inputs in sets.items():
        terms = ridge.solve(sums, [every.index(c) for c in inputs])
        prediction = ridge.predicted(F.array(*map(F.lit, terms)), inputs)
        measured += [e.alias(f"{name}_{kind}") for e, kind in zip(_errors(prediction), ("mae", "rmse"))]
    rows = [F.struct(F.lit(name).alias("input_set"), F.lit(len(inputs)).alias("n_inputs"),
                     F.col(f"{name}_mae").alias("mae"), F.col(f"{name}_rmse").alias("rmse"))
            for name, inputs in sets.items()]
    return test.agg(*measured).select(F.inline(F.array(*rows)))


def weekly_retrain_backtest(matrix: DataFrame, test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Errors of each test week for a ridge retrained before it, one frozen before the season,
    and the prior-3 mean.

    The rows of each week are summed once; a week's fit uses the running total of earlier ones.
    """
    rows = matrix.where(F.col("season") <= test_season)
    weekly = ridge.moments(rows, F.when(F.col("season") == test_season, F.col("week")), MODEL_INPUTS)
    size = len(MODEL_INPUTS) + 2
    before = weekly.pop(None, np.zeros((size, size)))
    frozen, running, fits = ridge.solve(before), before, []
    for week in sorted(weekly):
        fits += [(week, "retrained", int(running[0, 0]), ridge.solve(running)),
                 (week, "frozen", int(before[0, 0]), frozen), (week, "baseline", 0, None)]
        running = running + weekly[week]
    models = matrix.sparkSession.createDataFrame(
        fits, f"week int, model string, n_train bigint, _terms {TERMS}")
    prediction = F.when(F.col("model") == "baseline", F.col("receiving_yards_roll3")).otherwise(
        ridge.predicted(F.col("_terms"), MODEL_INPUTS))
    # At most three rows a week.
    return (rows.where(F.col("season") == test_season).join(F.broadcast(models), "week")
            .groupBy("season", "week", "model", "n_train")
            .agg(F.count(F.lit(1)).alias("n_test"), *_errors(prediction))
            .select("season", "week", "model", "n_train", "n_test", "mae", "rmse"))


def position_model_comparison(matrix: DataFrame, test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Held-out errors of the prior-3 mean and a ridge for each ``position`` of a matrix."""
    every = checkpointed(matrix.select("position", "season", LABEL, *MODEL_INPUTS))
    train, test = split_by_season(every, test_season)
    sums = ridge.moments(train, F.col("position"), MODEL_INPUTS)
    fits = []
    for position in POSITIONS:
        own = sums.get(position)
        n = int(own[0, 0]) if own is not None else 0
        fits += [(position, "baseline", n, None), (position, "ridge", n, ridge.solve(own) if n else None)]
    models = every.sparkSession.createDataFrame(
        fits, f"position string, model string, n_train bigint, _terms {TERMS}")
    prediction = F.when(F.col("model") == "baseline", F.col("receiving_yards_roll3")).otherwise(
        ridge.predicted(F.col("_terms"), MODEL_INPUTS))
    scored = test.join(F.broadcast(models), "position").groupBy("position", "model").agg(
        F.count(F.lit(1)).alias("n_test"), *_errors(prediction))
    return models.join(scored, ["position", "model"], "left").select(
        "position", "model", "n_train", F.coalesce("n_test", F.lit(0)).cast("long").alias("n_test"), "mae", "rmse")
