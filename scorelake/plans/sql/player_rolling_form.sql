WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
g AS (
  SELECT player_id, game_id, min(game_date) AS game_date, CAST(count(*) AS BIGINT) AS attempts,
         CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made
  FROM cur GROUP BY player_id, game_id
),
r AS (
  SELECT *, CAST(sum(attempts) OVER w AS BIGINT) AS rolling_attempts, CAST(sum(made) OVER w AS BIGINT) AS rolling_made
  FROM g WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
)
SELECT *, rolling_made / rolling_attempts AS rolling_pct FROM r
