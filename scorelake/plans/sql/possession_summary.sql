WITH ev AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) NULLS LAST, fetched_at, "index") = 1
),
g AS (SELECT match_id, "possession_team"."id" AS team_id, CAST(count(DISTINCT possession) AS BIGINT) AS possessions,
             CAST(count(*) AS BIGINT) AS events
      FROM ev GROUP BY 1, 2)
SELECT *, events / sum(events) OVER (PARTITION BY match_id) AS event_share FROM g
