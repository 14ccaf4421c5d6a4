WITH usable AS (
  SELECT * FROM fetched_payloads
  WHERE feed IN ('matches', 'events') AND status_code = 200 AND sha256(body) = lower(declared_sha256) AND json_type(body) = 'ARRAY'
),
m AS (SELECT DISTINCT CAST(unnest(CAST(body AS JSON[])) ->> '$.match_id' AS BIGINT) AS match_id FROM usable WHERE path = 'matches/43/106.json'),
f AS (SELECT *, CAST(regexp_extract(path, '([0-9]+)\.json$', 1) AS BIGINT) AS match_id FROM usable WHERE feed = 'events'),
e AS (SELECT match_id, fetched_at, payload_id, unnest(CAST(body AS JSON[])) AS d, generate_subscripts(CAST(body AS JSON[]), 1) AS pos FROM f SEMI JOIN m USING (match_id)),
one AS (
  SELECT *, d ->> '$.id' AS id, CAST(d -> '$.location' AS DOUBLE[]) AS l, CAST(d -> '$.shot.end_location' AS DOUBLE[]) AS s
  FROM e WHERE d ->> '$.type.name' = 'Shot'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY match_id, fetched_at, payload_id, pos) = 1
)
SELECT id, match_id, CAST(d -> '$.index' AS BIGINT), CAST(d -> '$.period' AS BIGINT), CAST(d -> '$.minute' AS BIGINT), CAST(d -> '$.second' AS BIGINT),
       d ->> '$.type.name', CAST(d -> '$.team.id' AS BIGINT), CAST(d -> '$.player.id' AS BIGINT),
       CASE WHEN len(l) = 2 THEN {'x': l[1], 'y': l[2]} END, CASE WHEN len(l) <> 2 THEN l END,
       CASE WHEN len(s) IN (2, 3) THEN {'x': s[1], 'y': s[2], 'z': s[3]} END, CASE WHEN len(s) NOT IN (2, 3) THEN s END,
       CAST(d -> '$.shot.xg' AS DOUBLE), d ->> '$.shot.outcome.name'
FROM one
