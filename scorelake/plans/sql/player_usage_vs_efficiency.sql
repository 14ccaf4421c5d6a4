WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
p AS (
  SELECT player_id, season, count(*) AS attempts,
         count(*) FILTER (shot_made_flag = 1) + 0.5 * count(*) FILTER (shot_made_flag = 1 AND shot_type = '3PT Field Goal') AS worth
  FROM cur GROUP BY player_id, season
),
e AS (SELECT *, worth / attempts AS efg_pct, sum(worth) OVER (PARTITION BY season) / sum(attempts) OVER (PARTITION BY season) AS league_efg_pct FROM p),
b AS (SELECT * FROM player_bio_stats QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY fetched_at DESC) = 1)
SELECT e.player_id, e.season, attempts, usg_pct, ts_pct, CAST(efg_pct AS DOUBLE), CAST(league_efg_pct AS DOUBLE),
       coalesce(usg_pct >= 0.25 AND efg_pct < league_efg_pct, false) AS high_usage_low_efficiency
FROM e LEFT JOIN b ON e.player_id = b.player_id AND e.season = b.season
