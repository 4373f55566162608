"""Relational jobs stay in the JVM: no Python stage, Cartesian product or global window."""

import os

import pytest

from panelcast import jobs

RELATIONAL = ["wr_cohort", "required_metrics_filter", "player_game_order", "prior_game_lag",
              "rolling_history_features", "opponent_strength_table", "opponent_strength_enrich",
              "opponent_strength_prior_weeks_table", "team_week_first_game",
              "game_context_lookup", "schedule_conflicts", "matrix_drop_reasons",
              "stats_quality_profile", "feature_matrix", "opponent_strength_per_game_table",
              "hot_player_report"]
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF",
             "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", RELATIONAL)
def test_relational_plan(spark, data_root, name):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word
    for line in plan.splitlines():
        if "Window [" in line:
            assert "[]" not in line.split("]")[-1] or "partitionBy" in line or "," in line


def test_feature_scan_is_pruned_and_filtered(spark, data_root):
    df = jobs.feature_matrix(spark, os.path.join(data_root, "sf0.01"))
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    plan = df._jdf.queryExecution().explainString(mode)
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(position,WR)" in p and "EqualTo(season_type,REG)" in p for p in pushed)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and not any("player_display_name" in s for s in schemas)
    assert not any("fantasy_points_ppr" in s for s in schemas)
