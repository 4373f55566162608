"""Season split, holdout errors and the training script's printed summary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.functions.text import one_decimal_text, thousands_text
from panelcast.operators.metrics import error_aggs
from panelcast.schema import DEFAULT_TEST_SEASON, LABEL
from panelcast.session import ship_package


def split_by_season(matrix: DataFrame, test_season: int) -> tuple[DataFrame, DataFrame]:
    """Train is every season before ``test_season``, test is that season; never random."""
    if test_season is None:
        raise ValueError("test_season is required")
    return (matrix.where(F.col("season") < F.lit(test_season)),
            matrix.where(F.col("season") == F.lit(test_season)))


def split_summary(matrix: DataFrame, test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Rows and season span of each side, in one aggregate; an empty side has 0 rows."""
    side = (F.when(F.col("season") < test_season, F.lit("train"))
            .when(F.col("season") == test_season, F.lit("test")))
    agg = (matrix.select(side.alias("split"), "season").where(F.col("split").isNotNull())
           .groupBy("split")
           .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
                F.min("season").cast(T.IntegerType()).alias("min_season"),
                F.max("season").cast(T.IntegerType()).alias("max_season")))
    sides = matrix.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return (sides.join(agg, "split", "left")
            .select("split", F.coalesce("rows", F.lit(0)).cast(T.LongType()).alias("rows"),
                    "min_season", "max_season"))


def baseline_predictions(test: DataFrame, prediction: str = "prediction") -> DataFrame:
    """The naive baseline: next game equals the prior-3 mean."""
    return test.withColumn(prediction, F.col("receiving_yards_roll3"))


def holdout_error(scored: DataFrame, model: str, label: str = LABEL) -> DataFrame:
    """One row: model name, n_test, MAE and RMSE; an empty holdout gives null errors."""
    return scored.agg(*error_aggs(label)).select(F.lit(model).alias("model"), "n_test",
                                                 "mae", "rmse")


def baseline_holdout_error(matrix: DataFrame,
                           test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    _, test = split_by_season(matrix, test_season)
    return holdout_error(baseline_predictions(test), "baseline")


def holdout_error_by_week(matrix: DataFrame,
                          test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    _, test = split_by_season(matrix, test_season)
    return (baseline_predictions(test).groupBy("season", "week").agg(*error_aggs())
            .select("season", "week", "n_test", "mae", "rmse"))


def report_measures(matrix: DataFrame, test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Rows loaded, split sizes, first season and baseline errors, all in one pass."""
    err = F.col(LABEL) - F.col("receiving_yards_roll3")
    is_test = F.col("season") == test_season
    row = matrix.agg(
        F.count(F.lit(1)).cast(T.DoubleType()).alias("loaded_rows"),
        F.coalesce(F.sum(F.when(F.col("season") < test_season, 1).otherwise(0)), F.lit(0)).cast(T.DoubleType())
        .alias("train_rows"),
        F.coalesce(F.sum(F.when(is_test, 1).otherwise(0)), F.lit(0)).cast(T.DoubleType()).alias("test_rows"),
        F.min("season").cast(T.DoubleType()).alias("first_season"),
        F.avg(F.when(is_test, F.abs(err))).alias("baseline_mae"),
        F.sqrt(F.avg(F.when(is_test, err * err))).alias("baseline_rmse"))
    names = ["loaded_rows", "train_rows", "test_rows", "first_season", "baseline_mae",
             "baseline_rmse"]
    entries = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("value"))
                        for n in names])
    return row.select(F.inline(entries))


def holdout_report_text(matrix: DataFrame, test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """The printed summary as values and text: counts with commas, errors to one decimal."""
    ship_package(matrix.sparkSession)
    m = report_measures(matrix, test_season)
    counts = F.col("measure").isin("loaded_rows", "train_rows", "test_rows")
    text = (F.when(F.col("value").isNull(), F.lit(None).cast(T.StringType()))
            .when(counts, thousands_text(F.col("value")))
            .when(F.col("measure") == "first_season",
                  F.col("value").cast(T.LongType()).cast(T.StringType()))
            .otherwise(one_decimal_text(F.col("value"))))
    return m.select("measure", "value", text.alias("text"))
