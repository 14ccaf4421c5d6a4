WITH ev AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) NULLS LAST, fetched_at, "index") = 1
)
SELECT match_id, "team"."id" AS team_id, CAST(count(*) AS BIGINT) AS passes,
       CAST(count_if("pass"."outcome" IS NULL) AS BIGINT) AS completed,
       count_if("pass"."outcome" IS NULL) / count(*) AS completion_rate
FROM ev WHERE "type"."name" = 'Pass' GROUP BY 1, 2
