-- The 25-column receiver feature matrix, written independently of the Spark plan,
-- with the source row's publication time as a 26th column for ordering.
-- NaN is tested through its text form: DuckDB may fold isnan() from Parquet statistics.
WITH stats AS (
  SELECT player_id, player_name, player_display_name, position, position_group, season, week,
         season_type, team, opponent_team, targets, receptions, receiving_tds, carries,
         CASE WHEN CAST(receiving_air_yards AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE receiving_air_yards END AS receiving_air_yards,
         CASE WHEN CAST(receiving_yards_after_catch AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE receiving_yards_after_catch END AS receiving_yards_after_catch,
         CASE WHEN CAST(rushing_yards AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE rushing_yards END AS rushing_yards,
         CASE WHEN CAST(fantasy_points_ppr AS VARCHAR) IN ('nan', '-nan') THEN NULL
              ELSE fantasy_points_ppr END AS fantasy_points_ppr, CAST(updated_at AT TIME ZONE 'UTC' AS TIMESTAMP) AS updated_at,
         CASE WHEN CAST(receiving_yards AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE receiving_yards END AS receiving_yards,
         CASE WHEN CAST(receiving_epa AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE receiving_epa END AS receiving_epa,
         CASE WHEN CAST(target_share AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE target_share END AS target_share,
         CASE WHEN CAST(air_yards_share AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE air_yards_share END AS air_yards_share,
         CASE WHEN CAST(wopr AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE wopr END AS wopr
  FROM weekly_stats
  WHERE season BETWEEN 2020 AND 2025
), cohort AS (
  SELECT * FROM stats
  WHERE position = 'WR' AND season_type = 'REG'
    AND target_share IS NOT NULL AND air_yards_share IS NOT NULL
    AND receiving_epa IS NOT NULL AND wopr IS NOT NULL
), strength AS (
  SELECT season, opponent_team, avg(receiving_yards) AS opp_yards_allowed_per_game
  FROM cohort GROUP BY season, opponent_team
), history AS (
  SELECT *,
    avg(receiving_yards) OVER w3 AS receiving_yards_roll3,
    avg(receiving_yards) OVER w5 AS receiving_yards_roll5,
    avg(targets) OVER w3 AS targets_roll3,
    avg(targets) OVER w5 AS targets_roll5,
    avg(receptions) OVER w3 AS receptions_roll3,
    avg(receptions) OVER w5 AS receptions_roll5,
    avg(target_share) OVER w3 AS target_share_roll3,
    avg(target_share) OVER w5 AS target_share_roll5,
    avg(wopr) OVER w3 AS wopr_roll3,
    avg(wopr) OVER w5 AS wopr_roll5,
    avg(receiving_epa) OVER w3 AS receiving_epa_roll3,
    avg(receiving_epa) OVER w5 AS receiving_epa_roll5,
    avg(receiving_yards) OVER wall AS yards_season_avg,
    avg(targets) OVER wall AS targets_season_avg
  FROM cohort
  WHERE player_id IS NOT NULL
  WINDOW w AS (PARTITION BY player_id ORDER BY season, week NULLS LAST, updated_at,
                            team NULLS LAST, opponent_team NULLS LAST, receiving_yards NULLS LAST, targets NULLS LAST, receptions NULLS LAST, target_share NULLS LAST, wopr NULLS LAST, receiving_epa NULLS LAST, player_name NULLS LAST),
         w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
         w5 AS (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
         wall AS (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), listings AS (
  SELECT season, week, home_team AS team, 0 AS away_rank, game_order, total_line, spread_line
  FROM schedules WHERE season BETWEEN 2020 AND 2025
  UNION ALL
  SELECT season, week, away_team AS team, 1 AS away_rank, game_order, total_line, spread_line
  FROM schedules WHERE season BETWEEN 2020 AND 2025
), first_game AS (
  SELECT season, week, team, 1 - away_rank AS is_home,
         CASE WHEN CAST(total_line AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE total_line END AS total_line,
         CASE WHEN CAST(spread_line AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE spread_line END AS spread_line
  FROM (SELECT *, row_number() OVER (PARTITION BY season, week, team
                                     ORDER BY game_order, away_rank) AS rn
        FROM listings) WHERE rn = 1
)
SELECT h.player_id, h.player_name, h.season, h.week, h.team, h.opponent_team,
       CAST(g.is_home AS INTEGER) AS is_home,
       h.receiving_yards_roll3, h.receiving_yards_roll5, h.targets_roll3, h.targets_roll5,
       h.receptions_roll3, h.receptions_roll5, h.target_share_roll3, h.target_share_roll5,
       h.wopr_roll3, h.wopr_roll5, h.receiving_epa_roll3, h.receiving_epa_roll5,
       h.yards_season_avg, h.targets_season_avg, s.opp_yards_allowed_per_game,
       g.total_line,
       CASE WHEN g.is_home = 1 THEN (g.total_line - g.spread_line) / 2
            ELSE (g.total_line + g.spread_line) / 2 END AS team_implied_total,
       h.receiving_yards, h.updated_at AS source_updated_at
FROM history h
LEFT JOIN strength s ON h.season = s.season AND h.opponent_team = s.opponent_team
LEFT JOIN first_game g ON h.season = g.season AND h.week = g.week AND h.team = g.team
WHERE h.player_name IS NOT NULL AND h.team IS NOT NULL AND h.opponent_team IS NOT NULL
  AND g.is_home IS NOT NULL
  AND h.receiving_yards_roll3 IS NOT NULL AND h.receiving_yards_roll5 IS NOT NULL
  AND h.targets_roll3 IS NOT NULL AND h.targets_roll5 IS NOT NULL
  AND h.receptions_roll3 IS NOT NULL AND h.receptions_roll5 IS NOT NULL
  AND h.target_share_roll3 IS NOT NULL AND h.target_share_roll5 IS NOT NULL
  AND h.wopr_roll3 IS NOT NULL AND h.wopr_roll5 IS NOT NULL
  AND h.receiving_epa_roll3 IS NOT NULL AND h.receiving_epa_roll5 IS NOT NULL
  AND h.yards_season_avg IS NOT NULL AND h.targets_season_avg IS NOT NULL
  AND s.opp_yards_allowed_per_game IS NOT NULL
  AND g.total_line IS NOT NULL AND g.spread_line IS NOT NULL
  AND h.receiving_yards IS NOT NULL AND h.week IS NOT NULL
