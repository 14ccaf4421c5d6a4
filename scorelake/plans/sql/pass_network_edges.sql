WITH ev AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) NULLS LAST, fetched_at, "index") = 1
)
SELECT match_id, "team"."id" AS team_id, "player"."id" AS passer_id, "pass"."recipient"."id" AS recipient_id,
       CAST(count(*) AS BIGINT) AS passes, avg("pass"."length") AS mean_length
FROM ev WHERE "type"."name" = 'Pass' AND "pass"."outcome" IS NULL AND "player" IS NOT NULL AND "pass"."recipient" IS NOT NULL
GROUP BY 1, 2, 3, 4
