"""Runnable jobs over one dataset folder.

Each job takes a SparkSession and the folder holding the tables
(``weekly_stats.parquet``, ``schedules.parquet``, ``card_requests.parquet``,
``tree_nodes.parquet``) and returns its result as a DataFrame. Jobs that land
tables, save models or keep stream state write under the session's shared
workspace (see :mod:`panelcast.workspace`).
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.operators import history as hist
from panelcast.operators import models as mdl
from panelcast.operators.cohort import receiver_cohort
from panelcast.operators.opponent import (opponent_strength, opponent_strength_prior_weeks,
                                          with_opponent_strength)
from panelcast.operators.schedule import (schedule_conflicts as conflicts,
                                          team_week_first_game as first_game,
                                          with_game_context)
from panelcast.plans import app
from panelcast.plans import attribution as attr
from panelcast.plans import current_lines as lines
from panelcast.plans import evaluation as ev
from panelcast.plans import experiments as exp
from panelcast.plans import features as feat
from panelcast.plans import forecast
from panelcast.plans import profile as prof
from panelcast.plans import scoring as sc
from panelcast.plans import training as tr
from panelcast.schema import (DEFAULT_SEASONS, DEFAULT_TEST_SEASON, LABEL, MATRIX_COLUMNS,
                              MODEL_INPUTS, SCHEDULE_COLUMNS, STATS_COLUMNS, STATS_ROW_KEYS,
                              STATS_SCHEMA, cast_to)
from panelcast.sources.models import load_tree_nodes
from panelcast.sources.requests import load_card_requests
from panelcast.sources.schedules import clean_schedules, ingest_schedules
from panelcast.sources.stats import clean_stats, ingest_stats
from panelcast.sources.tables import finished_version, new_version, source_state, table_path
from panelcast.workspace import Workspace

log = logging.getLogger(__name__)
_STORE_LOCK = threading.Lock()


# ---------------------------------------------------------------- inputs

def stats_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stats feed with fixed types and NaN as null."""
    return clean_stats(spark.read.parquet(table_path(data_dir, "weekly_stats")))


def schedules_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedules with fixed types and NaN lines as null."""
    return clean_schedules(spark.read.parquet(table_path(data_dir, "schedules")))


def feature_matrix(spark: SparkSession, data_dir: str, keep_source_order: bool = False,
                   leak_free: bool = False) -> DataFrame:
    """The feature matrix as a lazy plan over the dataset's raw tables."""
    return feat.build_features(stats_table(spark, data_dir), schedules_table(spark, data_dir),
                               leak_free=leak_free, keep_source_order=keep_source_order,
                               hot_threshold=hist.HOT_ENTITY_ROWS)


def stored_matrix(spark: SparkSession, data_dir: str, leak_free: bool = False,
                  rebuild: bool = False) -> DataFrame:
    """The feature matrix as stored in the workspace, built once for each state of the tables.

    Downstream jobs (training, scoring, attribution, the app lookups) read the
    stored matrix as the feature job leaves it, rather than re-planning the
    whole feature lineage inside every query. Each build is a new version named
    after the source files' state: any application reuses it while the files
    stay the same, changed files lead to a new build, and readers of an older
    version keep theirs.
    """
    ws = Workspace.for_dataset(spark, data_dir)
    root = ws.matrix_table("feature_matrix_leak_free" if leak_free else "feature_matrix")
    state = source_state(spark, table_path(data_dir, "weekly_stats"),
                         table_path(data_dir, "schedules"))
    with _STORE_LOCK:
        path = None if rebuild else finished_version(spark, root, state)
        if path is None:
            path = new_version(root, state)
            feat.write_matrix(feature_matrix(spark, data_dir, keep_source_order=True,
                                             leak_free=leak_free), path)
    return feat.read_matrix(spark, path, keep_source_order=True)


def cohort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiver cohort rows with the four advanced metrics present."""
    return feat.receiver_rows(stats_table(spark, data_dir))


# ---------------------------------------------------------------- landing and loading

def stats_ingest(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Land the stats feed for ``seasons`` as a season-partitioned table."""
    ws = Workspace.for_dataset(spark, data_dir)
    return ingest_stats(spark, table_path(data_dir, "weekly_stats"), ws.stats_table, seasons)


def schedules_ingest(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Land the schedules for ``seasons``, keeping ``game_order``."""
    ws = Workspace.for_dataset(spark, data_dir)
    return ingest_schedules(spark, table_path(data_dir, "schedules"), ws.schedules_table,
                            seasons)


def stats_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the feed, then read it back with fixed types and NaN as null."""
    landed = stats_ingest(spark, data_dir)
    return clean_stats(landed).select(*STATS_COLUMNS)


def schedules_clean_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the schedules, then read them back with fixed types and NaN as null."""
    landed = schedules_ingest(spark, data_dir)
    return clean_schedules(landed).select(*SCHEDULE_COLUMNS)


def current_stat_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player-game's latest line; lines of no player-game go to a table of their own."""
    stats = stats_table(spark, data_dir)
    ws = Workspace.for_dataset(spark, data_dir)
    lines.unassigned_lines(stats).write.mode("overwrite").parquet(ws.path("tables", "unassigned_lines"))
    return lines.current_lines(stats)


def metric_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each metric of a receiver's game tells the same metric of the next game."""
    return lines.metric_stability(lines.current_lines(stats_table(spark, data_dir)))


# ---------------------------------------------------------------- cohort and history

def wr_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regular-season wide-receiver rows, every column unchanged (NaN kept)."""
    raw = cast_to(spark.read.parquet(table_path(data_dir, "weekly_stats")), STATS_SCHEMA)
    return receiver_cohort(raw)


def required_metrics_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort rows with all four advanced metrics present, NaN shown as null."""
    return cohort_rows(spark, data_dir).select(*STATS_COLUMNS)


def player_game_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """1-based position of each keyed cohort row in its player's history."""
    out = hist.game_index(cohort_rows(spark, data_dir), hot_threshold=hist.HOT_ENTITY_ROWS)
    return out.select(*STATS_ROW_KEYS, "game_index")


def prior_game_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six metrics of each row's previous cohort row of the same player."""
    out = hist.previous_values(cohort_rows(spark, data_dir),
                               hot_threshold=hist.HOT_ENTITY_ROWS)
    return out.select(*STATS_ROW_KEYS, *[f"prev_{m}" for m in hist.ROLLED_METRICS])


def rolling_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior-3 and prior-5 means of six metrics and two expanding means per row."""
    out = hist.rolling_history(cohort_rows(spark, data_dir), hot_threshold=hist.HOT_ENTITY_ROWS)
    return out.select(*STATS_ROW_KEYS, *hist.history_columns())


# ---------------------------------------------------------------- context

def opponent_strength_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean receiver yards per row allowed by each defense over its season."""
    return opponent_strength(cohort_rows(spark, data_dir))


def opponent_strength_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cohort row with its season's opponent strength attached."""
    cohort = cohort_rows(spark, data_dir)
    out = with_opponent_strength(cohort, opponent_strength(cohort))
    return out.select(*STATS_ROW_KEYS, "opponent_team", "opp_yards_allowed_per_game")


def opponent_strength_prior_weeks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opponent strength from the season's strictly earlier weeks only."""
    return opponent_strength_prior_weeks(cohort_rows(spark, data_dir))


def opponent_strength_per_game_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and defense: receiver yards allowed per game, from per-game totals."""
    from panelcast.operators.opponent import opponent_strength_per_game
    return opponent_strength_per_game(cohort_rows(spark, data_dir))


def team_week_first_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listed team-week resolved to its first listed schedule row."""
    return first_game(schedules_table(spark, data_dir))


def game_context_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home/away flag, betting total and implied points for every cohort row."""
    cohort = cohort_rows(spark, data_dir)
    out = with_game_context(cohort, first_game(schedules_table(spark, data_dir)))
    return out.select(*STATS_ROW_KEYS, "is_home", "total_line", "team_implied_total")


def schedule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-weeks listed by several schedule rows, with the row chosen."""
    return conflicts(schedules_table(spark, data_dir))


# ---------------------------------------------------------------- the matrix

def feature_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the matrix, replace the stored copy, report shape and preview."""
    stored = stored_matrix(spark, data_dir, rebuild=True)
    feat.report_matrix(stored)
    return stored.select(*MATRIX_COLUMNS)


def feature_build_leak_free(spark: SparkSession, data_dir: str) -> DataFrame:
    """The matrix with opponent strength from earlier weeks only, stored separately."""
    return stored_matrix(spark, data_dir, leak_free=True, rebuild=True).select(*MATRIX_COLUMNS)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five matrix rows in player order."""
    return feat.preview(feature_matrix(spark, data_dir, keep_source_order=True))


def matrix_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, why cohort rows fail to reach the matrix."""
    return feat.drop_reasons(stats_table(spark, data_dir), schedules_table(spark, data_dir),
                             hot_threshold=hist.HOT_ENTITY_ROWS)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 ordered model inputs and the label of every matrix row."""
    return feat.design_matrix(stored_matrix(spark, data_dir))


# ---------------------------------------------------------------- holdout evaluation

def split_summary(spark: SparkSession, data_dir: str,
                  test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Rows and season span of the training and test sides."""
    return ev.split_summary(stored_matrix(spark, data_dir), test_season)


def baseline_holdout_error(spark: SparkSession, data_dir: str,
                           test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """MAE and RMSE of the prior-3 baseline on the test season."""
    return ev.baseline_holdout_error(stored_matrix(spark, data_dir), test_season)


def holdout_error_by_week(spark: SparkSession, data_dir: str,
                          test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """The baseline's holdout error broken down by week."""
    return ev.holdout_error_by_week(stored_matrix(spark, data_dir), test_season)


def holdout_report_text(spark: SparkSession, data_dir: str,
                        test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """The training summary as values and printed text."""
    return ev.holdout_report_text(stored_matrix(spark, data_dir), test_season)


def table_row_counts(spark: SparkSession, data_dir: str,
                     test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Landed row counts, matrix shape, split sizes and first season."""
    return prof.table_row_counts(stats_table(spark, data_dir), schedules_table(spark, data_dir),
                                 stored_matrix(spark, data_dir), test_season)


def stats_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: repeats, missing ids, repeated player-weeks, missing metrics."""
    raw = cast_to(spark.read.parquet(table_path(data_dir, "weekly_stats")), STATS_SCHEMA)
    return prof.stats_quality_profile(raw)


def hot_player_report(spark: SparkSession, data_dir: str, min_share: float = 0.05) -> DataFrame:
    """Player ids holding more than ``min_share`` of a season's cohort rows."""
    return prof.hot_player_report(cohort_rows(spark, data_dir), min_share)


# ---------------------------------------------------------------- tree ensembles

def tree_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node table of fitted tree ensembles."""
    return load_tree_nodes(spark, table_path(data_dir, "tree_nodes"))


def tree_ensemble_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every matrix row scored by every ensemble in the node table."""
    return sc.score_models(stored_matrix(spark, data_dir), tree_nodes(spark, data_dir))


def given_model_holdout_error(spark: SparkSession, data_dir: str,
                              test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """MAE and RMSE of each node-table ensemble on the test season."""
    return sc.given_model_holdout_error(stored_matrix(spark, data_dir),
                                        tree_nodes(spark, data_dir), test_season)


def tree_holdout_error_curve(spark: SparkSession, data_dir: str,
                             test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Holdout RMSE after each boosting round of each ensemble."""
    return sc.holdout_error_curve(stored_matrix(spark, data_dir), tree_nodes(spark, data_dir),
                                  test_season)


def upcoming_game_forecast(spark: SparkSession, data_dir: str,
                           season: int = DEFAULT_TEST_SEASON,
                           model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Predicted yards of every current receiver in the season's unplayed games."""
    return forecast.upcoming_games(stats_table(spark, data_dir), schedules_table(spark, data_dir),
                                   tree_nodes(spark, data_dir), model_name, season)


# ---------------------------------------------------------------- attribution

def tree_shapley_contributions(spark: SparkSession, data_dir: str,
                               season: int = attr.DEFAULT_SEASON,
                               model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Exact path-dependent Shapley values of a season's matrix rows."""
    return attr.season_contributions(stored_matrix(spark, data_dir),
                                     tree_nodes(spark, data_dir), season, model_name)


def attribution_importance(spark: SparkSession, data_dir: str,
                           season: int = attr.DEFAULT_SEASON,
                           model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Inputs ranked by mean absolute Shapley value over a season."""
    return attr.importance(tree_shapley_contributions(spark, data_dir, season, model_name))


def attribution_value_pairs(spark: SparkSession, data_dir: str,
                            season: int = attr.DEFAULT_SEASON,
                            model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Each contribution beside its input value and the input's rank."""
    long = attr.checkpointed_contributions(stored_matrix(spark, data_dir),
                                           tree_nodes(spark, data_dir), season, model_name)
    return attr.value_pairs(long, attr.importance(long))


def attribution_dependence_summary(spark: SparkSession, data_dir: str,
                                   season: int = attr.DEFAULT_SEASON,
                                   model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Per input: mean contribution, covariance with the value, quantiles."""
    long = attr.season_contributions(stored_matrix(spark, data_dir), tree_nodes(spark, data_dir),
                                     season, model_name, keys=())
    return attr.dependence_summary(long)


def attribution_waterfall_steps(spark: SparkSession, data_dir: str,
                                model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Contribution steps from base value to prediction per found request."""
    long = app.card_contributions(card_requests(spark, data_dir),
                                  stored_matrix(spark, data_dir),
                                  tree_nodes(spark, data_dir), model_name)
    return attr.waterfall_steps(long)


# ---------------------------------------------------------------- app lookups

def card_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card requests, one row per request id."""
    return load_card_requests(spark, table_path(data_dir, "card_requests"))


def player_name_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct player names in code-point order, numbered."""
    return app.player_names(stored_matrix(spark, data_dir))


def player_seasons_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player name's seasons, newest first."""
    return app.seasons_desc(stored_matrix(spark, data_dir))


def player_season_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player name's weeks within a season, ascending."""
    return app.season_weeks(stored_matrix(spark, data_dir))


def matchup_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each matrix row's opponent with its home or away side."""
    return app.matchup_labels(stored_matrix(spark, data_dir))


def player_game_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matrix rows selected by each request's name, season and week."""
    requests = card_requests(spark, data_dir)
    matrix = stored_matrix(spark, data_dir)
    missing = app.unmatched_requests(requests, matrix).count()
    if missing:
        log.warning("%d drill-down requests matched no game", missing)
    return app.drilldown(requests, matrix)


def player_season_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-by-week history of each requested name and season."""
    return app.season_history(card_requests(spark, data_dir),
                              stored_matrix(spark, data_dir))


def game_card_batch(spark: SparkSession, data_dir: str,
                    model_name: str = app.SERVED_MODEL) -> DataFrame:
    """Prediction, outcome and matchup for every distinct request."""
    return app.game_cards(card_requests(spark, data_dir),
                          stored_matrix(spark, data_dir),
                          tree_nodes(spark, data_dir), model_name)


# ---------------------------------------------------------------- training

def _training_inputs(spark: SparkSession, data_dir: str, test_season: int):
    ws = Workspace.for_dataset(spark, data_dir)
    return ws, tr.prepare_split(stored_matrix(spark, data_dir), test_season)


def ridge_fit(spark: SparkSession, data_dir: str,
              test_season: int = DEFAULT_TEST_SEASON, alpha: float = 1.0) -> DataFrame:
    """Fit ridge on the training seasons, save it, and list its 17 coefficients."""
    ws, split = _training_inputs(spark, data_dir, test_season)
    try:
        model = tr.fit_ridge(split, ws, alpha)
    finally:
        split.release()
    return mdl.ridge_terms(model, spark)


def ridge_holdout_eval(spark: SparkSession, data_dir: str,
                       test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Fit ridge on the training seasons and score the test season."""
    matrix = stored_matrix(spark, data_dir)
    train, test = ev.split_by_season(matrix, test_season)
    ridge = mdl.fit_ridge(train.select(LABEL, *MODEL_INPUTS))
    return ev.holdout_error(ridge.transform(test.select(LABEL, *MODEL_INPUTS)), "ridge")


def input_group_ablation(spark: SparkSession, data_dir: str,
                         test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Held-out errors of ridge without each group of inputs, and with betting lines."""
    return exp.input_group_ablation(stored_matrix(spark, data_dir), test_season)


def weekly_retrain_backtest(spark: SparkSession, data_dir: str,
                            test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Weekly errors of a ridge retrained before every week beside one frozen fit."""
    return exp.weekly_retrain_backtest(stored_matrix(spark, data_dir, leak_free=True), test_season)


def position_model_comparison(spark: SparkSession, data_dir: str,
                              test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Baseline and ridge errors for receivers, running backs, quarterbacks and tight ends."""
    matrix = feat.build_position_features(stats_table(spark, data_dir), schedules_table(spark, data_dir),
                                          exp.POSITIONS, hist.HOT_ENTITY_ROWS)
    return exp.position_model_comparison(matrix, test_season)


def boosted_trees_fit(spark: SparkSession, data_dir: str,
                      test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Fit the default boosted trees, record the per-tree holdout curve, export the nodes."""
    ws, split = _training_inputs(spark, data_dir, test_season)
    try:
        return tr.boosted_fit_outputs(split, ws)
    finally:
        split.release()


def served_model_attribution(spark: SparkSession, data_dir: str,
                             season: int = attr.DEFAULT_SEASON) -> DataFrame:
    """Predict and explain a season with the boosted model that training saved last.

    Fits and saves the default model first if there is none.
    """
    nodes = tr.served_model(spark, Workspace.for_dataset(spark, data_dir))
    if nodes is None:
        nodes = boosted_trees_fit(spark, data_dir)
    return attr.season_contributions(stored_matrix(spark, data_dir), nodes, season,
                                     nodes.first()["model_name"])


def boosted_param_search(spark: SparkSession, data_dir: str,
                         test_season: int = DEFAULT_TEST_SEASON, n_trials: int = 50) -> DataFrame:
    """Seeded 50-trial search scored on the holdout MAE; continues a stopped one."""
    ws, split = _training_inputs(spark, data_dir, test_season)
    try:
        return tr.param_search(split, ws, n_trials)
    finally:
        split.release()


def tuned_model_refit(spark: SparkSession, data_dir: str,
                      test_season: int = DEFAULT_TEST_SEASON, n_trials: int = 50) -> DataFrame:
    """Refit the best searched settings and score the test season."""
    ws, split = _training_inputs(spark, data_dir, test_season)
    try:
        trials = tr.param_search(split, ws, n_trials)
        settings, err = tr.tuned_refit(split, ws, trials)
    finally:
        split.release()
    row = (err["model"], settings["n_estimators"], settings["max_depth"],
           settings["learning_rate"], settings["subsample"], settings["colsample_bytree"],
           settings["min_child_weight"], err["n_test"], err["mae"], err["rmse"])
    return spark.createDataFrame([row], (
        "model string, n_estimators int, max_depth int, learning_rate double, subsample double, "
        "colsample_bytree double, min_child_weight int, n_test bigint, mae double, rmse double"))


def model_training_run(spark: SparkSession, data_dir: str,
                       test_season: int = DEFAULT_TEST_SEASON,
                       experiment: str = tr.EXPERIMENT) -> DataFrame:
    """The training script end to end over the stored matrix; returns the four models' errors."""
    ws = Workspace.for_dataset(spark, data_dir)
    out, _ = tr.training_run(stored_matrix(spark, data_dir), ws, test_season, experiment)
    return out


def training_run_log(spark: SparkSession, data_dir: str,
                     test_season: int = DEFAULT_TEST_SEASON,
                     experiment: str = tr.EXPERIMENT) -> DataFrame:
    """Run the training script and return the rows it appended to the run table."""
    ws = Workspace.for_dataset(spark, data_dir)
    _, run_id = tr.training_run(stored_matrix(spark, data_dir), ws, test_season, experiment)
    return tr.read_runs(spark, ws, run_id)


def _holdout_predictions(spark: SparkSession, data_dir: str, test_season: int) -> DataFrame:
    """Every held-out row under every compared model; ridge is fitted on the training seasons."""
    matrix = stored_matrix(spark, data_dir)
    train, _ = ev.split_by_season(matrix, test_season)
    ridge = mdl.fit_ridge(train.select(LABEL, *MODEL_INPUTS))
    return sc.holdout_predictions(matrix, tree_nodes(spark, data_dir), ridge, test_season)


def holdout_prediction_table(spark: SparkSession, data_dir: str,
                             test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Every test row's prediction and error under each compared model."""
    return _holdout_predictions(spark, data_dir, test_season)


def holdout_residuals_by_prediction_decile(spark: SparkSession, data_dir: str,
                                           test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Residual mean and spread per decile of each compared model's held-out prediction."""
    return sc.residuals_by_decile(_holdout_predictions(spark, data_dir, test_season))


def model_comparison(spark: SparkSession, data_dir: str,
                     test_season: int = DEFAULT_TEST_SEASON) -> DataFrame:
    """Baseline, ridge and the two node-table ensembles on the test season."""
    return sc.model_comparison(_holdout_predictions(spark, data_dir, test_season))


def season_attribution_report(spark: SparkSession, data_dir: str,
                              season: int = attr.DEFAULT_SEASON,
                              model_name: str = attr.SERVED_MODEL) -> DataFrame:
    """Explain a season with the served model; store the long contributions and dot-plot pairs.

    Contributions are computed once (checkpointed), written in long form, and
    both summaries read that one result.
    """
    ws = Workspace.for_dataset(spark, data_dir)
    long = attr.checkpointed_contributions(stored_matrix(spark, data_dir),
                                           tree_nodes(spark, data_dir), season, model_name)
    ranks = attr.importance(long)
    long.write.mode("overwrite").parquet(ws.path("tables", f"contributions_{season}_{model_name}"))
    attr.value_pairs(long, ranks).write.mode("overwrite").parquet(
        ws.path("tables", f"dot_plot_pairs_{season}_{model_name}"))
    n_rows = long.where(F.col("feature") == attr.MODEL_INPUTS[0]).count()
    log.info("explained %d rows of season %d with %s", n_rows, season, model_name)
    return ranks.select("feature", "importance", "rank",
                        F.lit(n_rows).cast(T.LongType()).alias("n_rows"))


# ---------------------------------------------------------------- streams

def stats_stream_land(spark: SparkSession, data_dir: str, seasons=DEFAULT_SEASONS) -> DataFrame:
    """Land the stats feed as a stream (exactly once, resumable) and return the table."""
    from panelcast.streaming.landing import land_stats_stream
    ws = Workspace.for_dataset(spark, data_dir)
    return land_stats_stream(spark, table_path(data_dir, "weekly_stats"),
                             ws.stream_path("stats_land", "table"),
                             ws.stream_path("stats_land", "checkpoint"), seasons)


def schedules_stream_land(spark: SparkSession, data_dir: str,
                          seasons=DEFAULT_SEASONS) -> DataFrame:
    """Land the schedules as a stream (exactly once, resumable) and return the table."""
    from panelcast.streaming.landing import land_schedules_stream
    ws = Workspace.for_dataset(spark, data_dir)
    return land_schedules_stream(spark, table_path(data_dir, "schedules"),
                                 ws.stream_path("schedules_land", "table"),
                                 ws.stream_path("schedules_land", "checkpoint"), seasons)


def card_request_stream(spark: SparkSession, data_dir: str,
                        model_name: str = app.SERVED_MODEL) -> DataFrame:
    """Answer the request feed as a stream; each request id is answered once."""
    from panelcast.streaming.cards import read_cards, serve_cards
    ws = Workspace.for_dataset(spark, data_dir)
    table = ws.stream_path("cards", "table")
    serve_cards(spark, table_path(data_dir, "card_requests"), stored_matrix(spark, data_dir),
                tree_nodes(spark, data_dir), table, ws.stream_path("cards", "checkpoint"),
                model_name)
    return read_cards(spark, table)


def feature_stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the matrix current from the streamed stats feed and return it."""
    from panelcast.streaming.refresh import read_refreshed, refresh_features
    ws = Workspace.for_dataset(spark, data_dir)
    matrix = ws.stream_path("feature_refresh", "matrix")
    refresh_features(spark, table_path(data_dir, "weekly_stats"), schedules_table(spark, data_dir),
                     ws.stream_path("feature_refresh", "raw"), matrix,
                     ws.stream_path("feature_refresh", "checkpoint"))
    return read_refreshed(spark, matrix)
