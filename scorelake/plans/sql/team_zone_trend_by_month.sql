WITH cur AS (
  SELECT * FROM shot_chart
  QUALIFY row_number() OVER (PARTITION BY game_id, game_event_id ORDER BY fetched_at DESC) = 1
),
g AS (
  SELECT team_id, season, substr(game_date, 1, 4) || '-' || substr(game_date, 5, 2) AS month, shot_zone_basic,
         count(*) AS attempts, count(*) FILTER (shot_made_flag = 1) AS made
  FROM cur GROUP BY ALL
),
m AS (
  SELECT team_id, season, month, sum(attempts) AS total, lag(month) OVER (PARTITION BY team_id, season ORDER BY month) AS before
  FROM g GROUP BY team_id, season, month
)
SELECT g.team_id, g.season, g.month, g.shot_zone_basic, g.attempts, g.made, g.made / g.attempts AS pct,
       CAST(g.attempts / m.total AS DOUBLE) AS attempt_share,
       CASE WHEN m.before IS NOT NULL THEN CAST(g.attempts / m.total - coalesce(p.attempts / pm.total, 0) AS DOUBLE) END AS share_change
FROM g JOIN m ON (g.team_id, g.season, g.month) IS NOT DISTINCT FROM (m.team_id, m.season, m.month)
LEFT JOIN m pm ON (pm.team_id, pm.season, pm.month) IS NOT DISTINCT FROM (m.team_id, m.season, m.before)
LEFT JOIN g p ON (p.team_id, p.season, p.month, p.shot_zone_basic) IS NOT DISTINCT FROM (m.team_id, m.season, m.before, g.shot_zone_basic)
