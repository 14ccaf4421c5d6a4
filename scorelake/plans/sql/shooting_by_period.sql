WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
)
SELECT team_id, season, period, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made,
       count_if(coalesce(shot_made_flag = 1, false)) / count(*) AS pct, CAST(count(DISTINCT game_id) AS BIGINT) AS games
FROM cur GROUP BY team_id, season, period
