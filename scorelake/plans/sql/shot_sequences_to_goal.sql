WITH ev AS (
  SELECT *, CAST(regexp_extract(file_path, '([0-9]+)\.json$', 1) AS BIGINT) AS match_id FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY match_id NULLS LAST, fetched_at, "index") = 1
),
s AS (
  SELECT *, lag(("index", id)) OVER (PARTITION BY match_id, possession, team.id ORDER BY "index", id) AS before
  FROM ev WHERE type.name = 'Shot'
)
SELECT s.id AS shot_id, s.match_id, s.possession, s.team.id AS team_id,
       coalesce(list(m.id ORDER BY m."index", m.id) FILTER (m.id IS NOT NULL), []) AS chain, count(m.id) AS chain_length,
       any_value(s.shot.xg) AS xg, coalesce(any_value(s.shot.outcome.name) = 'Goal', false) AS is_goal
FROM s LEFT JOIN ev m ON m.type.name IN ('Pass', 'Carry')
  AND (m.match_id, m.possession, m.team.id) IS NOT DISTINCT FROM (s.match_id, s.possession, s.team.id)
  AND (m."index", m.id) < (s."index", s.id) AND (s.before IS NULL OR (m."index", m.id) > s.before)
GROUP BY s.id, s.match_id, s.possession, s.team.id
