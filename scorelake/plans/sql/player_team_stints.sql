WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
g AS (
  SELECT player_id, season, team_id, CAST(count(DISTINCT game_id) AS BIGINT) AS games, CAST(count(*) AS BIGINT) AS attempts,
         min(game_date) AS first_game_date, max(game_date) AS last_game_date
  FROM cur GROUP BY player_id, season, team_id
)
SELECT *, CAST(count(*) OVER (PARTITION BY player_id, season) AS BIGINT) AS teams_in_season FROM g
