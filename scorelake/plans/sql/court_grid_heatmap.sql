WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
)
SELECT season, CAST(floor(loc_x / 20) AS BIGINT) AS cell_x, CAST(floor(loc_y / 20) AS BIGINT) AS cell_y,
       CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made,
       count_if(coalesce(shot_made_flag = 1, false)) / count(*) AS pct
FROM cur GROUP BY 1, 2, 3
