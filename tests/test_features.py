"""The feature matrix: a hand-derived golden panel, plan shape, and history laws."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast.plans import features as feat
from panelcast.schema import MATRIX_COLUMNS, STATS_SCHEMA, SCHEDULE_SCHEMA, cast_to

NAN = float("nan")

# Invented panel: every row has target_share and air_yards_share 0.25 and wopr 0.5.
GOLDEN_STATS = [
    ("P1", "A.Reed", "WR", 2024, 1, "REG", "AAA", "BBB", 4, 2, 10.0, 1.0),
    ("P1", "A.Reed", "WR", 2024, 2, "REG", "AAA", "CCC", 6, 4, 20.0, -1.0),
    ("P1", "A.Reed", "WR", 2024, 3, "REG", "AAA", "BBB", 9, 9, 900.0, NAN),
    ("P1", "A.Reed", "WR", 2024, 5, "REG", "AAA", "BBB", 8, 6, 60.0, 2.0),
    ("P1", "A.Reed", "WR", 2024, 6, "REG", "AAA", "CCC", 2, 1, 30.0, 0.0),
    ("P1", "A.Reed", "WR", 2024, 19, "POST", "AAA", "BBB", 9, 9, 500.0, 5.0),
    ("P1", "A.Reed", "WR", 2025, 1, "REG", "DDD", "BBB", 10, 7, 80.0, 3.0),
    ("P1", "A.Reed", "WR", 2025, 2, "REG", "DDD", "CCC", 6, 3, 40.0, 1.0),
    ("P1", "A.Reed", "WR", 2025, 3, "REG", "DDD", "BBB", 4, 2, 50.0, 2.0),
    ("P2", "A.Reed", "WR", 2025, 1, "REG", "BBB", "DDD", 3, 1, -4.0, -2.0),
    ("P2", "A.Reed", "WR", 2025, 2, "REG", "BBB", "AAA", 5, 2, NAN, 0.0),
    ("P2", "A.Reed", "WR", 2025, 3, "REG", "BBB", "DDD", 7, 5, 70.0, 4.0),
    ("P3", "B.Cole", "TE", 2025, 1, "REG", "DDD", "BBB", 9, 9, 300.0, 6.0),
    ("P4", "C.Dunn", "WR", 2025, 1, "REG", "DDD", "BBB", 2, 2, 20.0, 1.0),
]
GOLDEN_GAMES = [
    (1, 2024, 1, "AAA", "BBB", 44.0, 3.0),
    (2, 2024, 2, "CCC", "AAA", 48.0, -6.0),
    (3, 2024, 5, "BBB", "AAA", 40.0, None),
    (4, 2024, 5, "BBB", "AAA", 41.0, 1.0),
    (5, 2025, 1, "DDD", "BBB", 50.0, 7.0),
    (6, 2025, 2, "CCC", "DDD", 42.0, 2.0),
    (7, 2025, 2, "DDD", "CCC", 99.0, 9.0),
    (8, 2025, 2, "BBB", "AAA", 43.0, 0.0),
    (9, 2025, 3, "BBB", "DDD", 45.0, -3.0),
]
# Expected rows, derived by hand from the feature definitions.
GOLDEN_EXPECTED = [
    ("P1", 2024, 2, 0, 10, 10, 10, 4, 25, 48, 21, 20),
    ("P1", 2025, 1, 1, 36.666667, 30, 30, 5, 50, 50, 21.5, 80),
    ("P1", 2025, 2, 0, 56.666667, 40, 40, 6, 40, 42, 22, 40),
    ("P1", 2025, 3, 0, 50, 46, 40, 6, 50, 45, 21, 50),
    ("P2", 2025, 3, 1, -4, -4, -4, 4, 33, 45, 24, 70),
]
EXPECTED_COLS = ["player_id", "season", "week", "is_home", "receiving_yards_roll3",
                 "receiving_yards_roll5", "yards_season_avg", "targets_season_avg",
                 "opp_yards_allowed_per_game", "total_line", "team_implied_total",
                 "receiving_yards"]


def golden_tables(spark):
    t0 = dt.datetime(2026, 2, 1)
    stats = pd.DataFrame(
        [dict(zip(["player_id", "player_name", "position", "season", "week", "season_type",
                   "team", "opponent_team", "targets", "receptions", "receiving_yards",
                   "receiving_epa"], r), target_share=0.25, air_yards_share=0.25, wopr=0.5,
              player_display_name=r[1], updated_at=t0 + dt.timedelta(hours=i))
         for i, r in enumerate(GOLDEN_STATS)])
    games = pd.DataFrame(GOLDEN_GAMES, columns=["game_order", "season", "week", "home_team",
                                                "away_team", "total_line", "spread_line"])
    games["game_id"] = "g" + games.game_order.astype(str)
    s = cast_to(spark.createDataFrame(stats), STATS_SCHEMA, nan_to_null=True)
    g = cast_to(spark.createDataFrame(games.astype(object).where(games.notna(), None)),
                SCHEDULE_SCHEMA, nan_to_null=True)
    return s, g


def test_golden_panel(spark):
    stats, games = golden_tables(spark)
    got = (feat.build_features(stats, games).select(*EXPECTED_COLS)
           .orderBy("player_id", "season", "week").collect())
    assert len(got) == len(GOLDEN_EXPECTED)
    for row, want in zip(got, GOLDEN_EXPECTED):
        for name, value in zip(EXPECTED_COLS, want):
            if isinstance(value, str):
                assert row[name] == value
            else:
                assert row[name] == pytest.approx(value, abs=1e-6), (name, row)


def test_golden_split_and_baseline(spark):
    from panelcast.plans import evaluation as ev
    stats, games = golden_tables(spark)
    matrix = feat.build_features(stats, games)
    sides = {r["split"]: r["rows"] for r in ev.split_summary(matrix, 2025).collect()}
    assert sides == {"train": 1, "test": 4}
    base = ev.baseline_holdout_error(matrix, 2025).collect()[0]
    assert base["n_test"] == 4
    assert base["mae"] == pytest.approx(33.5)
    assert base["rmse"] == pytest.approx(43.679, abs=1e-3)


def test_matrix_schema_and_plan(spark):
    stats, games = golden_tables(spark)
    matrix = feat.build_features(stats, games)
    assert matrix.columns == MATRIX_COLUMNS
    plan = matrix._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                      "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    # Every window is partitioned by the player.
    for line in plan.splitlines():
        if "Window [" in line:
            assert "player_id" in line.split("]")[-2] or "player_id" in line


def test_history_ignores_later_rows(spark):
    """Changing a later game never changes features at or before it."""
    stats, games = golden_tables(spark)
    base = feat.build_features(stats, games)
    changed_stats = stats.withColumn(
        "receiving_yards",
        F.when((F.col("player_id") == "P1") & (F.col("season") == 2025) & (F.col("week") == 3),
               F.lit(1000.0)).otherwise(F.col("receiving_yards")))
    hist_cols = [c for c in MATRIX_COLUMNS if "roll" in c or c.endswith("season_avg")]
    a = base.where("season = 2025 and week <= 3").select("player_id", "week", *hist_cols)
    b = (feat.build_features(changed_stats, games).where("season = 2025 and week <= 3")
         .select("player_id", "week", *hist_cols))
    assert sorted(a.collect()) == sorted(b.collect())


def test_results_do_not_depend_on_partitioning(spark):
    stats, games = golden_tables(spark)
    one = feat.build_features(stats.coalesce(1), games).collect()
    many = feat.build_features(stats.repartition(7), games.repartition(3)).collect()
    key = lambda r: tuple("" if v is None else str(v) for v in r)
    assert sorted(one, key=key) == sorted(many, key=key)


def test_drop_reasons_add_up(spark):
    stats, games = golden_tables(spark)
    reasons = {r["season"]: r for r in feat.drop_reasons(stats, games).collect()}
    kept = feat.build_features(stats, games).groupBy("season").count().collect()
    for r in kept:
        assert reasons[r["season"]]["kept"] == r["count"]
    assert reasons[2024]["cohort_rows"] == 4
    assert reasons[2025]["cohort_rows"] == 7
