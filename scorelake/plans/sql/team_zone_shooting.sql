WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
g AS (
  SELECT team_id, season, shot_zone_basic, CAST(count(*) AS BIGINT) AS attempts,
         CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made
  FROM cur GROUP BY team_id, season, shot_zone_basic
)
SELECT *, made / attempts AS pct, attempts / sum(attempts) OVER (PARTITION BY team_id, season) AS attempt_share FROM g
