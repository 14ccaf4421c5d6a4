WITH p AS (
  SELECT * FROM fetched_payloads
  WHERE feed = 'shotchartdetail' AND status_code = 200 AND sha256(body) = lower(declared_sha256)
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, payload_id DESC) = 1
),
s AS (
  SELECT path, CAST(body ->> '$.parameters.PlayerID' AS BIGINT) AS player_id, body ->> '$.parameters.Season' AS season,
         unnest(from_json(body -> '$.resultSets', '[{"name":"VARCHAR","headers":["VARCHAR"],"rowSet":[["VARCHAR"]]}]')) AS rs
  FROM p
),
r AS (
  SELECT path, player_id, season, name, c[list_position(h, 'SHOT_ZONE_BASIC')] AS zone, c[list_position(h, 'SHOT_MADE_FLAG')] AS flag,
         CAST(c[list_position(h, 'FGM')] AS DOUBLE) AS fgm, CAST(c[list_position(h, 'FGA')] AS DOUBLE) AS fga
  FROM (SELECT path, player_id, season, rs.name AS name, rs.headers AS h, unnest(rs.rowSet) AS c FROM s)
),
shots AS (
  SELECT path, player_id, season, zone, count(*) AS attempts, count(*) FILTER (flag = '1') AS made
  FROM r WHERE name = 'Shot_Chart_Detail' AND zone IS NOT NULL GROUP BY path, player_id, season, zone
),
averages AS (SELECT path, zone, sum(fgm) / sum(fga) AS league_pct FROM r WHERE name = 'LeagueAverages' GROUP BY path, zone)
SELECT path, zone, player_id, season, attempts, made, made / attempts AS pct, league_pct, made / attempts - league_pct AS pct_diff
FROM shots LEFT JOIN averages USING (path, zone)
