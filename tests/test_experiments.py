"""Current lines, forecasts, ridge experiments and the served model."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast import jobs
from panelcast.operators import history, ridge
from panelcast.plans import current_lines, features, forecast
from panelcast.plans import experiments as exp
from panelcast.plans.features import receiver_rows
from panelcast.schema import LABEL, STATS_COLUMNS
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_current_lines_equal_their_sql(spark, data_root, tables):
    from panelcast.duckdb_sql import STATS_CLEAN_COLUMNS
    data_dir = os.path.join(data_root, tables)
    others = [c for c in STATS_COLUMNS if c not in (*current_lines.GAME, "updated_at")]
    sql = current_lines.CURRENT_LINES_SQL.format(
        columns=STATS_CLEAN_COLUMNS, smallest=", ".join(f"min({c}) AS {c}" for c in others))
    found = current_lines.current_lines(jobs.stats_table(spark, data_dir))
    assert_same_rows(spark_rows(found), duck_rows(duck_connection(data_dir), sql, found.columns))


def test_doubled_feed_changes_versions_only(spark, folder):
    stats = jobs.stats_table(spark, folder)
    once, twice = (current_lines.current_lines(x) for x in (stats, stats.union(stats)))
    assert once.drop("versions").exceptAll(twice.drop("versions")).isEmpty()
    total = once.agg(F.sum("versions")).first()[0]
    assert twice.agg(F.sum("versions")).first()[0] == 2 * total
    in_range = stats.where("season between 2020 and 2025").count()
    assert total + current_lines.unassigned_lines(stats).count() == in_range


def test_stability_equals_a_plain_correlation(spark, folder):
    lines = current_lines.current_lines(jobs.stats_table(spark, folder))
    found = {r.metric: r for r in current_lines.metric_stability(lines).collect()}
    pdf = receiver_rows(lines).toPandas().sort_values(["player_id", "season", "week", "team"])
    before = pdf.groupby("player_id")["wopr"].shift()
    assert found["wopr"].pairs == before.notna().sum()
    assert found["wopr"].correlation == pytest.approx(before.corr(pdf["wopr"]))
    assert sorted(r.rank for r in found.values()) == list(range(1, 7))


def test_next_game_history_is_that_of_an_added_row(spark, folder):
    cohort = receiver_rows(jobs.stats_table(spark, folder)).where("player_id <> 'QX00000000'")
    added = cohort.dropDuplicates(["player_id"]).withColumn("season", F.lit(2099))
    columns = ["player_id", *history.history_columns()]
    expected = history.rolling_history(cohort.unionByName(added)).where("season = 2099").select(columns)
    found = forecast.next_game_history(cohort).select(columns)
    assert_same_rows(spark_rows(found), spark_rows(expected))


def test_ablation_with_all_inputs_is_the_ridge_evaluation(spark, folder):
    found = {r.input_set: r for r in jobs.input_group_ablation(spark, folder).collect()}
    plain = jobs.ridge_holdout_eval(spark, folder).first()
    assert {k: r.n_inputs for k, r in found.items()} == {
        "all": 16, "no_recent_form": 4, "no_season_average": 14, "no_opponent": 15, "no_home": 15, "with_lines": 18}
    assert (found["all"].mae, found["all"].rmse) == pytest.approx((plain.mae, plain.rmse))


def test_retrained_model_sees_earlier_weeks_only(spark, folder):
    matrix = jobs.stored_matrix(spark, folder, leak_free=True)
    rows = {(r.week, r.model): r for r in exp.weekly_retrain_backtest(matrix).collect()}
    weeks = sorted({w for w, _ in rows})
    assert rows[weeks[0], "retrained"].mae == pytest.approx(rows[weeks[0], "frozen"].mae)
    late = weeks[len(weeks) // 2]
    changed = matrix.withColumn(LABEL, F.when((F.col("season") == 2025) & (F.col("week") > late), 999.0)
                                .otherwise(F.col(LABEL)))
    again = {(r.week, r.model): r for r in exp.weekly_retrain_backtest(changed).collect()}
    assert all(again[k].mae == pytest.approx(r.mae) for k, r in rows.items() if k[0] <= late)
    assert ridge.solve(np.zeros((4, 4))) is None


def test_positions_in_one_plan_equal_their_own_matrices(spark, folder):
    tables = jobs.stats_table(spark, folder), jobs.schedules_table(spark, folder)
    together = features.build_position_features(*tables, exp.POSITIONS)
    errors = {(r.position, r.model): r for r in jobs.position_model_comparison(spark, folder).collect()}
    assert len(errors) == 2 * len(exp.POSITIONS)
    for position in ("WR", "TE"):
        own = features.build_features(*tables, position=position)
        mine = together.where(F.col("position") == position).select(*own.columns)
        assert sorted(map(str, mine.collect())) == sorted(map(str, own.collect()))
        test = own.where("season = 2025").toPandas()
        off = (test[LABEL] - test["receiving_yards_roll3"]).abs()
        assert errors[position, "baseline"].mae == pytest.approx(off.mean())
        assert errors[position, "ridge"].n_train == own.where("season < 2025").count()
