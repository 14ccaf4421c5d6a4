WITH first AS (
  SELECT match_id, "competition"."competition_id" AS competition_id, "season"."season_id" AS season_id FROM match_feed
  QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at) = 1
),
landed AS (SELECT DISTINCT TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id FROM match_events),
req AS (
  SELECT path, arg_max(status_code, (requested_at, request_id)) AS last_status, CAST(count(*) AS BIGINT) AS attempts
  FROM fetch_log GROUP BY path
)
SELECT f.match_id, f.competition_id, f.season_id, r.last_status, CAST(coalesce(r.attempts, 0) AS BIGINT) AS attempts
FROM first f LEFT JOIN req r ON r.path = 'events/' || CAST(f.match_id AS VARCHAR) || '.json'
WHERE f.match_id NOT IN (SELECT match_id FROM landed WHERE match_id IS NOT NULL)
