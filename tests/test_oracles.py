"""Every relational job against an independent DuckDB statement of its result."""

import os

import pytest

from panelcast import jobs
from panelcast.duckdb_sql import ORACLES
from tests.compare import assert_same_rows, duck_connection, duck_rows, spark_rows

JOBS = {
    "feature_build": jobs.feature_build,
    "wr_cohort": jobs.wr_cohort,
    "required_metrics_filter": jobs.required_metrics_filter,
    "player_game_order": jobs.player_game_order,
    "prior_game_lag": jobs.prior_game_lag,
    "rolling_history_features": jobs.rolling_history_features,
    "opponent_strength": jobs.opponent_strength_table,
    "opponent_strength_enrich": jobs.opponent_strength_enrich,
    "opponent_strength_prior_weeks": jobs.opponent_strength_prior_weeks_table,
    "opponent_strength_per_game": jobs.opponent_strength_per_game_table,
    "team_week_first_game": jobs.team_week_first_game,
    "game_context_lookup": jobs.game_context_lookup,
    "schedule_conflicts": jobs.schedule_conflicts,
    "feature_preview": jobs.feature_preview,
    "matrix_drop_reasons": jobs.matrix_drop_reasons,
    "design_matrix": jobs.design_matrix,
    "stats_ingest": jobs.stats_ingest,
    "schedules_ingest": jobs.schedules_ingest,
    "stats_clean_load": jobs.stats_clean_load,
    "schedules_clean_load": jobs.schedules_clean_load,
    "split_summary": jobs.split_summary,
    "baseline_holdout_error": jobs.baseline_holdout_error,
    "holdout_error_by_week": jobs.holdout_error_by_week,
    "holdout_report_text": jobs.holdout_report_text,
    "table_row_counts": jobs.table_row_counts,
    "stats_quality_profile": jobs.stats_quality_profile,
    "hot_player_report": jobs.hot_player_report,
    "player_name_list": jobs.player_name_list,
    "player_seasons_desc": jobs.player_seasons_desc,
    "player_season_weeks": jobs.player_season_weeks,
    "matchup_label": jobs.matchup_label,
    "player_game_drilldown": jobs.player_game_drilldown,
    "player_season_history": jobs.player_season_history,
}


def test_every_oracle_has_a_job():
    assert set(ORACLES) == set(JOBS)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_oracle(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    df = JOBS[name](spark, data_dir)
    con = duck_connection(data_dir)
    assert_same_rows(spark_rows(df), duck_rows(con, ORACLES[name], df.columns))
