WITH m AS (SELECT DISTINCT match_id FROM match_feed WHERE source_file = 'matches/43/106.json'),
t AS (
  SELECT id, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id, fetched_at, "index" FROM match_events
  WHERE "type"."name" = 'Shot' AND TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) IN (SELECT match_id FROM m)
),
found AS (SELECT match_id, count(DISTINCT id) AS n FROM t GROUP BY match_id),
ins AS (
  SELECT match_id, count(*) AS n FROM (
    SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY id ORDER BY match_id, fetched_at, "index") = 1
  ) GROUP BY match_id
)
SELECT m.match_id, CAST(coalesce(found.n, 0) AS BIGINT) AS events_found, CAST(coalesce(ins.n, 0) AS BIGINT) AS events_inserted,
       CASE WHEN coalesce(ins.n, 0) > 0 THEN 'inserted' WHEN coalesce(found.n, 0) > 0 THEN 'none_new' ELSE 'none_found' END AS outcome
FROM m LEFT JOIN found USING (match_id) LEFT JOIN ins USING (match_id)
