WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
s AS (
  SELECT season, team_id, shot_zone_basic AS z,
         CASE WHEN shot_made_flag = 1 THEN CASE WHEN contains(shot_zone_basic, '3') THEN 3 ELSE 2 END ELSE 0 END AS pts
  FROM cur WHERE shot_zone_basic IS NOT NULL
),
l AS (SELECT season, count(*) AS n, avg(pts) AS ppa FROM s GROUP BY season),
lz AS (SELECT season, z, count(*) / any_value(l.n) AS q, avg(pts) AS e FROM s JOIN l USING (season) GROUP BY season, z),
t AS (SELECT season, team_id, count(*) AS n, avg(pts) AS ppa FROM s GROUP BY season, team_id),
tz AS (SELECT season, team_id, z, count(*) AS n, avg(pts) AS t FROM s GROUP BY season, team_id, z)
SELECT t.season, t.team_id, t.n AS attempts, t.ppa AS points_per_attempt, any_value(l.ppa) AS league_points_per_attempt,
       sum((coalesce(tz.n / t.n, 0) - lz.q) * lz.e) AS selection_effect,
       sum(coalesce(tz.n / t.n * (tz.t - lz.e), 0)) AS making_effect
FROM t JOIN l USING (season) JOIN lz USING (season)
LEFT JOIN tz ON tz.season = t.season AND tz.team_id IS NOT DISTINCT FROM t.team_id AND tz.z = lz.z
GROUP BY t.season, t.team_id, t.n, t.ppa
