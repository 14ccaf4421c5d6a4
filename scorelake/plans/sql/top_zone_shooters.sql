WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
g AS (
  SELECT shot_zone_basic, player_id, CAST(count(*) AS BIGINT) AS attempts, CAST(count_if(coalesce(shot_made_flag = 1, false)) AS BIGINT) AS made,
         count_if(coalesce(shot_made_flag = 1, false)) / count(*) AS pct
  FROM cur WHERE season = '2023-24' AND shot_zone_basic IS NOT NULL
  GROUP BY shot_zone_basic, player_id HAVING count(*) >= 50
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY shot_zone_basic ORDER BY pct DESC, attempts DESC, player_id) AS INTEGER) AS rank
  FROM g
)
SELECT shot_zone_basic, rank, player_id, attempts, made, pct FROM r WHERE rank <= 5
