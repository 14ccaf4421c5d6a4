WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
g AS (
  SELECT player_id, season, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made,
         CAST(count_if(shot_type = '3PT Field Goal') AS BIGINT) AS three_attempts,
         CAST(count_if(shot_type = '3PT Field Goal' AND coalesce(shot_made_flag = 1, false)) AS BIGINT) AS three_made
  FROM cur GROUP BY player_id, season
)
SELECT *, made / attempts AS fg_pct, (made + 0.5 * three_made) / attempts AS efg_pct,
       CAST(2 * (made - three_made) + 3 * three_made AS BIGINT) AS points
FROM g
