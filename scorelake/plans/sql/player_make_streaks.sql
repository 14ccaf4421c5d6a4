WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
l AS (
  SELECT player_id, game_id, coalesce(shot_made_flag = 1, false) AS m,
         sum(CASE WHEN coalesce(shot_made_flag = 1, false) THEN 0 ELSE 1 END) OVER (PARTITION BY player_id, game_id ORDER BY game_event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp
  FROM cur
),
runs AS (SELECT player_id, game_id, grp, count(*) AS n, count_if(m) AS run FROM l GROUP BY ALL)
SELECT player_id, game_id, CAST(sum(n) AS BIGINT) AS attempts, CAST(sum(run) AS BIGINT) AS made,
       CAST(max(run) AS BIGINT) AS longest_streak
FROM runs GROUP BY player_id, game_id
