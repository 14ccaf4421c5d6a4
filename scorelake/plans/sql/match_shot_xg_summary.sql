WITH ev AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id FROM match_events
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) NULLS LAST, fetched_at, "index") = 1
)
SELECT match_id, "team"."id" AS team_id, CAST(count(*) AS BIGINT) AS shots,
       CAST(count_if(coalesce("shot"."outcome"."name" = 'Goal', false)) AS BIGINT) AS goals, sum("shot"."xg") AS xg,
       count_if(coalesce("shot"."outcome"."name" = 'Goal', false)) - sum("shot"."xg") AS goals_minus_xg
FROM ev WHERE "type"."name" = 'Shot' GROUP BY 1, 2
