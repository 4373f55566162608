"""Independent DuckDB statements of what the relational jobs return.

Each constant is one complete statement over the raw tables registered as
views named ``weekly_stats``, ``schedules``, ``card_requests`` and
``tree_nodes``. They restate each job's definition in plain SQL, with no
shared code with the Spark plans, and the tests compare the two. NaN is
detected through its text form, because DuckDB may fold ``isnan`` from
Parquet column statistics. Timestamps are returned as UTC wall-clock time.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

_MATRIX_WITH_SOURCE = (_HERE / "plans" / "feature_matrix.sql").read_text()

_STATS_COLS = ("player_id, player_name, player_display_name, position, position_group, season, "
               "week, season_type, team, opponent_team, targets, receptions, {receiving_yards}, "
               "receiving_tds, {receiving_air_yards}, {receiving_yards_after_catch}, "
               "{receiving_epa}, {target_share}, {air_yards_share}, {wopr}, carries, "
               "{rushing_yards}, {fantasy_points_ppr}, "
               "CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at")
_DOUBLES = ["receiving_yards", "receiving_air_yards", "receiving_yards_after_catch",
            "receiving_epa", "target_share", "air_yards_share", "wopr", "rushing_yards",
            "fantasy_points_ppr"]


def _nan_null(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"


STATS_RAW_COLUMNS = _STATS_COLS.format(**{c: c for c in _DOUBLES})
STATS_CLEAN_COLUMNS = _STATS_COLS.format(**{c: _nan_null(c) for c in _DOUBLES})

SCHEDULE_COLUMNS_SQL = (
    "game_order, game_id, season, game_type, week, "
    "CAST(kickoff AT TIME ZONE 'UTC' AS TIMESTAMP) AS kickoff, away_team, away_score, "
    "home_team, home_score, location, {total_line}, {spread_line}, away_moneyline, "
    "home_moneyline, roof, surface, stadium")
SCHEDULE_CLEAN_COLUMNS = SCHEDULE_COLUMNS_SQL.format(total_line=_nan_null("total_line"),
                                                     spread_line=_nan_null("spread_line"))
SCHEDULE_RAW_COLUMNS = SCHEDULE_COLUMNS_SQL.format(total_line="total_line",
                                                   spread_line="spread_line")

_MATRIX_COLS = ("player_id, player_name, season, week, team, opponent_team, is_home, "
                "receiving_yards_roll3, receiving_yards_roll5, targets_roll3, targets_roll5, "
                "receptions_roll3, receptions_roll5, target_share_roll3, target_share_roll5, "
                "wopr_roll3, wopr_roll5, receiving_epa_roll3, receiving_epa_roll5, "
                "yards_season_avg, targets_season_avg, opp_yards_allowed_per_game, total_line, "
                "team_implied_total, receiving_yards")

_COHORT = f"""cohort AS (
  SELECT {STATS_CLEAN_COLUMNS} FROM weekly_stats
  WHERE season BETWEEN 2020 AND 2025 AND position = 'WR' AND season_type = 'REG'
), cohort_rows AS (
  SELECT * FROM cohort
  WHERE target_share IS NOT NULL AND air_yards_share IS NOT NULL
    AND receiving_epa IS NOT NULL AND wopr IS NOT NULL
)"""

_ORDER = ("PARTITION BY player_id ORDER BY season, week NULLS LAST, updated_at, "
          "team NULLS LAST, opponent_team NULLS LAST, receiving_yards NULLS LAST, targets NULLS LAST, receptions NULLS LAST, target_share NULLS LAST, wopr NULLS LAST, receiving_epa NULLS LAST, player_name NULLS LAST")


def _with_matrix(body: str) -> str:
    return f"WITH matrix AS ({_MATRIX_WITH_SOURCE}) {body}"


FEATURE_MATRIX_SQL = _with_matrix(f"SELECT {_MATRIX_COLS} FROM matrix")

RECEIVER_COHORT_SQL = f"""
SELECT {STATS_RAW_COLUMNS} FROM weekly_stats
WHERE season BETWEEN 2020 AND 2025 AND position = 'WR' AND season_type = 'REG'"""

REQUIRED_METRICS_SQL = f"WITH {_COHORT} SELECT * FROM cohort_rows"

GAME_INDEX_SQL = f"""WITH {_COHORT}
SELECT player_id, season, week, team, updated_at,
       CAST(row_number() OVER ({_ORDER}) AS BIGINT) AS game_index
FROM cohort_rows WHERE player_id IS NOT NULL"""

PREVIOUS_GAME_SQL = f"""WITH {_COHORT}
SELECT player_id, season, week, team, updated_at,
  CAST(lag(receiving_yards) OVER w AS DOUBLE) AS prev_receiving_yards,
  CAST(lag(targets) OVER w AS DOUBLE) AS prev_targets,
  CAST(lag(receptions) OVER w AS DOUBLE) AS prev_receptions,
  CAST(lag(target_share) OVER w AS DOUBLE) AS prev_target_share,
  CAST(lag(wopr) OVER w AS DOUBLE) AS prev_wopr,
  CAST(lag(receiving_epa) OVER w AS DOUBLE) AS prev_receiving_epa
FROM cohort_rows WHERE player_id IS NOT NULL
WINDOW w AS ({_ORDER})"""

ROLLING_HISTORY_SQL = f"""WITH {_COHORT}
SELECT player_id, season, week, team, updated_at,
  avg(receiving_yards) OVER w3 AS receiving_yards_roll3,
  avg(receiving_yards) OVER w5 AS receiving_yards_roll5,
  avg(targets) OVER w3 AS targets_roll3, avg(targets) OVER w5 AS targets_roll5,
  avg(receptions) OVER w3 AS receptions_roll3, avg(receptions) OVER w5 AS receptions_roll5,
  avg(target_share) OVER w3 AS target_share_roll3,
  avg(target_share) OVER w5 AS target_share_roll5,
  avg(wopr) OVER w3 AS wopr_roll3, avg(wopr) OVER w5 AS wopr_roll5,
  avg(receiving_epa) OVER w3 AS receiving_epa_roll3,
  avg(receiving_epa) OVER w5 AS receiving_epa_roll5,
  avg(receiving_yards) OVER wall AS yards_season_avg,
  avg(targets) OVER wall AS targets_season_avg
FROM cohort_rows WHERE player_id IS NOT NULL
WINDOW w AS ({_ORDER}),
       w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w5 AS (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
       wall AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

OPPONENT_STRENGTH_SQL = f"""WITH {_COHORT}
SELECT season, opponent_team, avg(receiving_yards) AS opp_yards_allowed_per_game
FROM cohort_rows GROUP BY season, opponent_team"""

OPPONENT_STRENGTH_ENRICH_SQL = f"""WITH {_COHORT}, s AS (
  SELECT season, opponent_team, avg(receiving_yards) AS opp_yards_allowed_per_game
  FROM cohort_rows GROUP BY season, opponent_team)
SELECT c.player_id, c.season, c.week, c.team, c.updated_at, c.opponent_team,
       s.opp_yards_allowed_per_game
FROM cohort_rows c LEFT JOIN s ON c.season = s.season AND c.opponent_team = s.opponent_team"""

OPPONENT_STRENGTH_PRIOR_WEEKS_SQL = f"""WITH {_COHORT}, weeks AS (
  SELECT DISTINCT season, opponent_team, week FROM cohort_rows WHERE week IS NOT NULL)
SELECT w.season, w.opponent_team, w.week,
       (SELECT avg(c.receiving_yards) FROM cohort_rows c
        WHERE c.season = w.season AND c.opponent_team = w.opponent_team
          AND c.week < w.week) AS opp_yards_allowed_per_game
FROM weeks w"""

OPPONENT_STRENGTH_PER_GAME_SQL = f"""WITH {_COHORT}, games AS (
  SELECT season, opponent_team, week, sum(receiving_yards) AS total
  FROM cohort_rows WHERE week IS NOT NULL GROUP BY season, opponent_team, week)
SELECT season, opponent_team, CAST(count(total) AS BIGINT) AS games,
       avg(total) AS yards_allowed_per_game
FROM games GROUP BY season, opponent_team"""

_FIRST_GAME = """listings AS (
  SELECT season, week, home_team AS team, 0 AS away_rank, game_order,
         CASE WHEN CAST(total_line AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE total_line END AS total_line,
         CASE WHEN CAST(spread_line AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE spread_line END AS spread_line
  FROM schedules WHERE season BETWEEN 2020 AND 2025
  UNION ALL
  SELECT season, week, away_team, 1, game_order,
         CASE WHEN CAST(total_line AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE total_line END,
         CASE WHEN CAST(spread_line AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE spread_line END
  FROM schedules WHERE season BETWEEN 2020 AND 2025
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY season, week, team
                               ORDER BY game_order, away_rank) AS rn,
         count(DISTINCT game_order) OVER (PARTITION BY season, week, team) AS n_rows
  FROM listings
), first_game AS (
  SELECT season, week, team, game_order, CAST(1 - away_rank AS INTEGER) AS is_home,
         total_line, spread_line,
         CASE WHEN away_rank = 0 THEN (total_line - spread_line) / 2
              ELSE (total_line + spread_line) / 2 END AS team_implied_total, n_rows
  FROM ranked WHERE rn = 1
)"""

TEAM_WEEK_FIRST_GAME_SQL = f"""WITH {_FIRST_GAME}
SELECT season, week, team, game_order, is_home, total_line, spread_line, team_implied_total
FROM first_game"""

GAME_CONTEXT_SQL = f"""WITH {_COHORT}, {_FIRST_GAME}
SELECT c.player_id, c.season, c.week, c.team, c.updated_at, g.is_home, g.total_line,
       g.team_implied_total
FROM cohort_rows c LEFT JOIN first_game g
  ON c.season = g.season AND c.week = g.week AND c.team = g.team"""

SCHEDULE_CONFLICTS_SQL = f"""WITH {_FIRST_GAME}
SELECT season, week, team, CAST(n_rows AS BIGINT) AS n_rows, game_order AS chosen_game_order,
       is_home AS chosen_is_home,
       (total_line IS NOT NULL AND spread_line IS NOT NULL) AS chosen_has_lines
FROM first_game WHERE n_rows >= 2"""

_PREVIEW_ORDER = ("player_id, season, week, source_updated_at, " + """player_name, team, opponent_team, is_home, receiving_yards_roll3, receiving_yards_roll5, targets_roll3, targets_roll5, receptions_roll3, receptions_roll5, target_share_roll3, target_share_roll5, wopr_roll3, wopr_roll5, receiving_epa_roll3, receiving_epa_roll5, yards_season_avg, targets_season_avg, opp_yards_allowed_per_game, total_line, team_implied_total, receiving_yards""")

FEATURE_PREVIEW_SQL = _with_matrix(f"""
SELECT CAST(row_number() OVER (ORDER BY {_PREVIEW_ORDER}) AS INTEGER) AS position,
       {_MATRIX_COLS}
FROM matrix ORDER BY {_PREVIEW_ORDER} LIMIT 5""")

DESIGN_MATRIX_SQL = _with_matrix("""
SELECT player_id, season, week, team, opponent_team,
  [receiving_yards_roll3, receiving_yards_roll5, targets_roll3, targets_roll5,
   receptions_roll3, receptions_roll5, target_share_roll3, target_share_roll5,
   wopr_roll3, wopr_roll5, receiving_epa_roll3, receiving_epa_roll5,
   yards_season_avg, targets_season_avg, opp_yards_allowed_per_game,
   CAST(is_home AS DOUBLE)] AS features,
  receiving_yards AS label
FROM matrix""")

STATS_LANDED_SQL = f"""
SELECT {STATS_RAW_COLUMNS} FROM weekly_stats WHERE season BETWEEN 2020 AND 2025"""

STATS_CLEAN_SQL = f"""
SELECT {STATS_CLEAN_COLUMNS} FROM weekly_stats WHERE season BETWEEN 2020 AND 2025"""

SCHEDULES_LANDED_SQL = f"""
SELECT {SCHEDULE_RAW_COLUMNS} FROM schedules WHERE season BETWEEN 2020 AND 2025"""

SCHEDULES_CLEAN_SQL = f"""
SELECT {SCHEDULE_CLEAN_COLUMNS} FROM schedules WHERE season BETWEEN 2020 AND 2025"""

SPLIT_SUMMARY_SQL = _with_matrix("""
, sides AS (SELECT * FROM (VALUES ('train'), ('test')) t(split))
SELECT s.split, CAST(count(m.season) AS BIGINT) AS rows,
       CAST(min(m.season) AS INTEGER) AS min_season, CAST(max(m.season) AS INTEGER) AS max_season
FROM sides s LEFT JOIN matrix m
  ON (s.split = 'train' AND m.season < 2025) OR (s.split = 'test' AND m.season = 2025)
GROUP BY s.split""")

BASELINE_ERROR_SQL = _with_matrix("""
SELECT 'baseline' AS model, CAST(count(*) AS BIGINT) AS n_test,
       avg(abs(receiving_yards - receiving_yards_roll3)) AS mae,
       sqrt(avg((receiving_yards - receiving_yards_roll3) ^ 2)) AS rmse
FROM matrix WHERE season = 2025""")

BASELINE_ERROR_BY_WEEK_SQL = _with_matrix("""
SELECT season, week, CAST(count(*) AS BIGINT) AS n_test,
       avg(abs(receiving_yards - receiving_yards_roll3)) AS mae,
       sqrt(avg((receiving_yards - receiving_yards_roll3) ^ 2)) AS rmse
FROM matrix WHERE season = 2025 GROUP BY season, week""")

REPORT_TEXT_SQL = _with_matrix("""
, v AS (
  SELECT CAST(count(*) AS DOUBLE) AS loaded_rows,
         CAST(count(*) FILTER (WHERE season < 2025) AS DOUBLE) AS train_rows,
         CAST(count(*) FILTER (WHERE season = 2025) AS DOUBLE) AS test_rows,
         CAST(min(season) AS DOUBLE) AS first_season,
         avg(abs(receiving_yards - receiving_yards_roll3)) FILTER (WHERE season = 2025)
           AS baseline_mae,
         sqrt(avg((receiving_yards - receiving_yards_roll3) ^ 2) FILTER (WHERE season = 2025))
           AS baseline_rmse
  FROM matrix)
SELECT 'loaded_rows' AS measure, loaded_rows AS value,
       format('{:,}', CAST(loaded_rows AS BIGINT)) AS text FROM v
UNION ALL SELECT 'train_rows', train_rows, format('{:,}', CAST(train_rows AS BIGINT)) FROM v
UNION ALL SELECT 'test_rows', test_rows, format('{:,}', CAST(test_rows AS BIGINT)) FROM v
UNION ALL SELECT 'first_season', first_season, CAST(CAST(first_season AS BIGINT) AS VARCHAR)
  FROM v
UNION ALL SELECT 'baseline_mae', baseline_mae, printf('%.1f', baseline_mae) FROM v
UNION ALL SELECT 'baseline_rmse', baseline_rmse, printf('%.1f', baseline_rmse) FROM v""")

TABLE_ROW_COUNTS_SQL = _with_matrix("""
SELECT 'stats_rows' AS measure,
       CAST((SELECT count(*) FROM weekly_stats WHERE season BETWEEN 2020 AND 2025) AS BIGINT)
         AS value
UNION ALL SELECT 'schedule_rows',
       CAST((SELECT count(*) FROM schedules WHERE season BETWEEN 2020 AND 2025) AS BIGINT)
UNION ALL SELECT 'matrix_rows', CAST((SELECT count(*) FROM matrix) AS BIGINT)
UNION ALL SELECT 'matrix_columns', CAST(25 AS BIGINT)
UNION ALL SELECT 'train_rows', CAST((SELECT count(*) FROM matrix WHERE season < 2025) AS BIGINT)
UNION ALL SELECT 'test_rows', CAST((SELECT count(*) FROM matrix WHERE season = 2025) AS BIGINT)
UNION ALL SELECT 'first_season', CAST((SELECT min(season) FROM matrix) AS BIGINT)""")

MATRIX_DROP_REASONS_SQL = f"""WITH {_COHORT}, hist AS (
  SELECT *,
    avg(receiving_yards) OVER w3 AS y3, avg(receiving_yards) OVER w5 AS y5,
    avg(targets) OVER w3 AS t3, avg(targets) OVER w5 AS t5,
    avg(receptions) OVER w3 AS r3, avg(receptions) OVER w5 AS r5,
    avg(target_share) OVER w3 AS s3, avg(target_share) OVER w5 AS s5,
    avg(wopr) OVER w3 AS o3, avg(wopr) OVER w5 AS o5,
    avg(receiving_epa) OVER w3 AS e3, avg(receiving_epa) OVER w5 AS e5,
    avg(receiving_yards) OVER wall AS ya, avg(targets) OVER wall AS ta
  FROM cohort_rows WHERE player_id IS NOT NULL
  WINDOW w AS ({_ORDER}),
         w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w5 AS (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         wall AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), all_rows AS (
  SELECT * FROM hist
  UNION ALL BY NAME
  SELECT * FROM cohort_rows WHERE player_id IS NULL
), s AS (
  SELECT season, opponent_team, avg(receiving_yards) AS strength
  FROM cohort_rows GROUP BY season, opponent_team
), {_FIRST_GAME.replace('listings AS (', 'listings AS (', 1)}, framed AS (
  SELECT a.*, s.strength, g.is_home, g.total_line, g.team_implied_total,
    (a.y3 IS NULL OR a.y5 IS NULL OR a.t3 IS NULL OR a.t5 IS NULL OR a.r3 IS NULL
     OR a.r5 IS NULL OR a.s3 IS NULL OR a.s5 IS NULL OR a.o3 IS NULL OR a.o5 IS NULL
     OR a.e3 IS NULL OR a.e5 IS NULL OR a.ya IS NULL OR a.ta IS NULL
     OR s.strength IS NULL) AS history_null
  FROM all_rows a
  LEFT JOIN s ON a.season = s.season AND a.opponent_team = s.opponent_team
  LEFT JOIN first_game g ON a.season = g.season AND a.week = g.week AND a.team = g.team
)
SELECT season, CAST(count(*) AS BIGINT) AS cohort_rows,
  CAST(count(*) FILTER (WHERE player_id IS NULL) AS BIGINT) AS no_player_id,
  CAST(count(*) FILTER (WHERE history_null) AS BIGINT) AS no_history,
  CAST(count(*) FILTER (WHERE is_home IS NULL) AS BIGINT) AS no_game,
  CAST(count(*) FILTER (WHERE is_home IS NOT NULL AND (total_line IS NULL
                              OR team_implied_total IS NULL)) AS BIGINT) AS no_lines,
  CAST(count(*) FILTER (WHERE receiving_yards IS NULL) AS BIGINT) AS no_label,
  CAST(count(*) FILTER (WHERE player_id IS NOT NULL AND player_name IS NOT NULL
       AND week IS NOT NULL AND team IS NOT NULL AND opponent_team IS NOT NULL
       AND NOT history_null AND is_home IS NOT NULL AND total_line IS NOT NULL
       AND team_implied_total IS NOT NULL AND receiving_yards IS NOT NULL) AS BIGINT) AS kept
FROM framed GROUP BY season"""

STATS_QUALITY_SQL = f"""WITH raw AS (
  SELECT {STATS_RAW_COLUMNS} FROM weekly_stats
), flags AS (
  SELECT *,
    (target_share IS NULL OR CAST(target_share AS VARCHAR) IN ('nan', '-nan')
     OR air_yards_share IS NULL OR CAST(air_yards_share AS VARCHAR) IN ('nan', '-nan')
     OR receiving_epa IS NULL OR CAST(receiving_epa AS VARCHAR) IN ('nan', '-nan')
     OR wopr IS NULL OR CAST(wopr AS VARCHAR) IN ('nan', '-nan')) AS missing_required,
    ({' OR '.join(f"coalesce(CAST({c} AS VARCHAR) IN ('nan', '-nan'), false)" for c in _DOUBLES)})
      AS has_nan
  FROM raw
), distinct_rows AS (
  SELECT season, count(*) AS n FROM (SELECT DISTINCT * FROM raw) GROUP BY season
), pw AS (
  SELECT season, count(*) - count(DISTINCT (player_id, week)) AS repeated
  FROM raw WHERE player_id IS NOT NULL AND week IS NOT NULL GROUP BY season
)
SELECT f.season, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) - any_value(d.n) AS BIGINT) AS exact_repeats,
  CAST(count(*) FILTER (WHERE player_id IS NULL) AS BIGINT) AS null_player_id,
  CAST(coalesce(any_value(pw.repeated), 0) AS BIGINT) AS repeated_player_weeks,
  CAST(count(*) FILTER (WHERE missing_required) AS BIGINT) AS missing_required,
  CAST(count(*) FILTER (WHERE has_nan) AS BIGINT) AS nan_rows,
  CAST(count(*) FILTER (WHERE position = 'WR' AND season_type = 'REG') AS BIGINT)
    AS cohort_rows
FROM flags f JOIN distinct_rows d ON f.season = d.season
LEFT JOIN pw ON f.season = pw.season
GROUP BY f.season"""

HOT_PLAYER_REPORT_SQL = f"""WITH {_COHORT}, per_season AS (
  SELECT season, count(*) AS season_rows FROM cohort_rows GROUP BY season
), per_player AS (
  SELECT season, player_id, count(*) AS rows FROM cohort_rows
  WHERE player_id IS NOT NULL GROUP BY season, player_id
)
SELECT p.season, p.player_id, CAST(p.rows AS BIGINT) AS rows,
       CAST(s.season_rows AS BIGINT) AS season_rows,
       CAST(p.rows AS DOUBLE) / s.season_rows AS share
FROM per_player p JOIN per_season s ON p.season = s.season
WHERE CAST(p.rows AS DOUBLE) / s.season_rows > 0.05"""

PLAYER_NAME_LIST_SQL = _with_matrix("""
SELECT player_name, CAST(row_number() OVER (ORDER BY player_name COLLATE "binary")
                         AS INTEGER) AS position
FROM (SELECT DISTINCT player_name FROM matrix)""")

PLAYER_SEASONS_SQL = _with_matrix("""
SELECT player_name, list(DISTINCT season ORDER BY season DESC) AS seasons
FROM matrix GROUP BY player_name""")

PLAYER_SEASON_WEEKS_SQL = _with_matrix("""
SELECT player_name, season, list(DISTINCT week ORDER BY week) AS weeks
FROM matrix GROUP BY player_name, season""")

MATCHUP_LABEL_SQL = _with_matrix("""
SELECT player_id, season, week, team, opponent_team, is_home,
       opponent_team || CASE WHEN is_home = 1 THEN ' (Home)' ELSE ' (Away)' END AS matchup
FROM matrix""")

_REQUESTS = """requests AS (
  SELECT DISTINCT ON (request_id) request_id, player_name, season, week FROM card_requests
)"""

DRILLDOWN_SQL = _with_matrix(f""", {_REQUESTS}
SELECT r.request_id, m.player_id, m.season, m.week, m.team, m.opponent_team, m.is_home,
       m.receiving_yards
FROM requests r JOIN matrix m
  ON r.player_name = m.player_name AND r.season = m.season AND r.week = m.week""")

SEASON_HISTORY_SQL = _with_matrix(f""", {_REQUESTS}
SELECT r.request_id,
       CAST(row_number() OVER (PARTITION BY r.request_id
                               ORDER BY m.week, m.player_id, m.source_updated_at,
                                        m.opponent_team, m.receiving_yards_roll3,
                                        m.receiving_yards_roll5, m.receiving_yards)
            AS INTEGER)
         AS position,
       m.player_id, m.week, m.opponent_team AS opponent, m.receiving_yards_roll3 AS yards_roll3,
       m.receiving_yards_roll5 AS yards_roll5, m.receiving_yards AS actual_yards
FROM requests r JOIN matrix m ON r.player_name = m.player_name AND r.season = m.season""")


# Statements keyed by the job they restate.
ORACLES: dict[str, str] = {
    "feature_build": FEATURE_MATRIX_SQL,
    "wr_cohort": RECEIVER_COHORT_SQL,
    "required_metrics_filter": REQUIRED_METRICS_SQL,
    "player_game_order": GAME_INDEX_SQL,
    "prior_game_lag": PREVIOUS_GAME_SQL,
    "rolling_history_features": ROLLING_HISTORY_SQL,
    "opponent_strength": OPPONENT_STRENGTH_SQL,
    "opponent_strength_enrich": OPPONENT_STRENGTH_ENRICH_SQL,
    "opponent_strength_prior_weeks": OPPONENT_STRENGTH_PRIOR_WEEKS_SQL,
    "opponent_strength_per_game": OPPONENT_STRENGTH_PER_GAME_SQL,
    "team_week_first_game": TEAM_WEEK_FIRST_GAME_SQL,
    "game_context_lookup": GAME_CONTEXT_SQL,
    "schedule_conflicts": SCHEDULE_CONFLICTS_SQL,
    "feature_preview": FEATURE_PREVIEW_SQL,
    "matrix_drop_reasons": MATRIX_DROP_REASONS_SQL,
    "design_matrix": DESIGN_MATRIX_SQL,
    "stats_ingest": STATS_LANDED_SQL,
    "schedules_ingest": SCHEDULES_LANDED_SQL,
    "stats_clean_load": STATS_CLEAN_SQL,
    "schedules_clean_load": SCHEDULES_CLEAN_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "baseline_holdout_error": BASELINE_ERROR_SQL,
    "holdout_error_by_week": BASELINE_ERROR_BY_WEEK_SQL,
    "holdout_report_text": REPORT_TEXT_SQL,
    "table_row_counts": TABLE_ROW_COUNTS_SQL,
    "stats_quality_profile": STATS_QUALITY_SQL,
    "hot_player_report": HOT_PLAYER_REPORT_SQL,
    "player_name_list": PLAYER_NAME_LIST_SQL,
    "player_seasons_desc": PLAYER_SEASONS_SQL,
    "player_season_weeks": PLAYER_SEASON_WEEKS_SQL,
    "matchup_label": MATCHUP_LABEL_SQL,
    "player_game_drilldown": DRILLDOWN_SQL,
    "player_season_history": SEASON_HISTORY_SQL,
}
