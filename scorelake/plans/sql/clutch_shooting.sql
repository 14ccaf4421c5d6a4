WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
c AS (SELECT *, (period >= 4 AND minutes_remaining < 5) AS clutch FROM cur),
g AS (
  SELECT player_id, season,
         CAST(count_if(clutch) AS BIGINT) AS clutch_attempts, CAST(count_if(clutch AND coalesce(shot_made_flag = 1, false)) AS BIGINT) AS clutch_made,
         CAST(count_if(NOT clutch) AS BIGINT) AS other_attempts, CAST(count_if(NOT clutch AND coalesce(shot_made_flag = 1, false)) AS BIGINT) AS other_made
  FROM c GROUP BY player_id, season
)
SELECT player_id, season, clutch_attempts, clutch_made, clutch_made / clutch_attempts AS clutch_pct,
       other_attempts, other_made, CASE WHEN other_attempts > 0 THEN other_made / other_attempts END AS other_pct
FROM g WHERE clutch_attempts > 0
