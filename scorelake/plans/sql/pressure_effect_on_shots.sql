WITH ev AS (
  SELECT *, CAST(regexp_extract(file_path, '([0-9]+)\.json$', 1) AS BIGINT) AS match_id FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY match_id NULLS LAST, fetched_at, "index") = 1
),
s AS (
  SELECT team.id AS team_id, coalesce(under_pressure, false) AS p, coalesce(shot.outcome.name = 'Goal', false) AS goal, shot.xg AS xg
  FROM ev WHERE type.name = 'Shot'
)
SELECT team_id,
       count(*) FILTER (p) AS ps, count(*) FILTER (p AND goal) AS pg, avg(CAST(goal AS INT)) FILTER (p) AS pc, avg(xg) FILTER (p) AS px,
       count(*) FILTER (NOT p) AS fs, count(*) FILTER (NOT p AND goal) AS fg, avg(CAST(goal AS INT)) FILTER (NOT p) AS fc, avg(xg) FILTER (NOT p) AS fx
FROM s GROUP BY team_id
