"""Bulk scoring with fitted tree ensembles and the holdout comparison of all models."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import trees
from panelcast.operators.metrics import error_aggs
from panelcast.plans.evaluation import split_by_season
from panelcast.schema import DEFAULT_TEST_SEASON, LABEL, MODEL_INPUTS, ROW_KEYS


def score_models(matrix: DataFrame, nodes: DataFrame, keys=ROW_KEYS,
                 models: list[str] | None = None) -> DataFrame:
    """One row per matrix row and model: identifying columns, model_name, prediction."""
    names = models or trees.model_names(nodes)
    scored = trees.score_models(matrix.select(*keys, *MODEL_INPUTS),
                                {name: trees.load_model_chunks(nodes, name) for name in names})
    return scored.select(*keys, F.inline(_by_model(names, F.col("predictions"))))


def _by_model(names: list[str], predictions: Column, column: str = "model_name") -> Column:
    """An array of one prediction for each name as rows (name, prediction)."""
    return F.arrays_zip(F.array(*map(F.lit, names)).alias(column), predictions.alias("prediction"))


def given_model_holdout_error(matrix: DataFrame, nodes: DataFrame,
                              test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    _, test = split_by_season(matrix, test_season)
    scored = score_models(test, nodes, keys=[LABEL])
    return (scored.groupBy("model_name").agg(*error_aggs(LABEL))
            .select("model_name", "n_test", "mae", "rmse"))


def holdout_error_curve(matrix: DataFrame, nodes: DataFrame,
                        test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Held-out RMSE after each boosting round k, trees taken in tree_id order."""
    _, test = split_by_season(matrix, test_season)
    test = test.select(*MODEL_INPUTS, F.col(LABEL).cast(T.DoubleType()).alias("label"))
    out = None
    for name in trees.model_names(nodes):
        chunks = trees.load_model_chunks(nodes, name)
        curve = (trees.round_errors(test, chunks, label="label")
                 .groupBy("trees").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n"),
                                       F.sum("undefined").alias("undefined"))
                 .select(F.lit(name).alias("model_name"), "trees",
                         F.when(F.col("undefined") == 0, F.sqrt(F.col("sse") / F.col("n")))
                         .alias("rmse")))
        out = curve if out is None else out.unionByName(curve)
    return out


def holdout_predictions(matrix: DataFrame, nodes: DataFrame, ridge: PipelineModel,
                        test_season: int = DEFAULT_TEST_SEASON,
                        tree_models: list[str] | None = None) -> DataFrame:
    """Every test row under every compared model, long form.

    All tree models score the test rows in one pass, and the comparison below
    aggregates a single table.
    """
    _, test = split_by_season(matrix, test_season)
    base = test.select(*ROW_KEYS, *MODEL_INPUTS, F.col(LABEL).cast(T.DoubleType()).alias(LABEL))
    names = tree_models or trees.model_names(nodes)
    wide = trees.score_models(ridge.transform(base).drop("features"),
                              {name: trees.load_model_chunks(nodes, name) for name in names})
    entries = _by_model(["baseline", "ridge", *names], F.concat(
        F.array(F.col("receiving_yards_roll3"), F.col("prediction")), F.col("predictions")), "model")
    return (wide.select(*ROW_KEYS, LABEL, F.inline(entries))
            .select(*ROW_KEYS, "model", "prediction", LABEL,
                    F.abs(F.col(LABEL) - F.col("prediction")).alias("abs_error")))


def model_comparison(predictions: DataFrame) -> DataFrame:
    return (predictions.groupBy("model").agg(*error_aggs(LABEL))
            .select("model", "n_test", "mae", "rmse"))


def residuals_by_decile(predictions: DataFrame, buckets: int = 10,
                        accuracy: int = 10000) -> DataFrame:
    """Held-out residuals per model and decile of the model's own prediction.

    Decile cut points come from approximate quantiles per model (one small row
    per model, broadcast), so no global sort or single-partition window is
    needed; a row's decile is one plus the number of cut points below its
    prediction.
    """
    probs = [i / buckets for i in range(1, buckets)]
    cuts = predictions.groupBy("model").agg(
        F.percentile_approx("prediction", probs, accuracy).alias("_cuts"))
    decile = (F.size(F.filter("_cuts", lambda c: c < F.col("prediction"))) + 1)
    resid = F.col(LABEL) - F.col("prediction")
    return (predictions.join(F.broadcast(cuts), "model")
            .groupBy("model", decile.cast(T.IntegerType()).alias("decile"))
            .agg(F.count(F.lit(1)).cast(T.LongType()).alias("n"),
                 F.avg("prediction").alias("mean_prediction"),
                 F.avg(LABEL).alias("mean_actual"),
                 F.avg(resid).alias("mean_residual"),
                 F.avg(F.abs(resid)).alias("mae"),
                 F.sqrt(F.avg(resid * resid)).alias("rmse")))
