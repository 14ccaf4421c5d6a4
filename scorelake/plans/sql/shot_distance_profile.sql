WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
b AS (
  SELECT *, CASE WHEN shot_distance <= 3 THEN '0-3' WHEN shot_distance <= 9 THEN '4-9' WHEN shot_distance <= 15 THEN '10-15'
                 WHEN shot_distance <= 22 THEN '16-22' ELSE '23+' END AS band
  FROM cur
)
SELECT player_id, band, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made,
       count_if(coalesce(shot_made_flag = 1, false)) / count(*) AS pct
FROM b GROUP BY player_id, band
