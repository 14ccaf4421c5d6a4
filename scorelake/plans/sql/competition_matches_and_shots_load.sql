WITH m AS (
  SELECT DISTINCT match_id FROM match_feed WHERE source_file = 'matches/43/106.json'
),
ev AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id FROM match_events
  WHERE "type"."name" = 'Shot' AND TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) IN (SELECT match_id FROM m)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT), fetched_at, "index") = 1
)
SELECT id, match_id, "index", period, minute, second, "type"."name" AS type_name, "team"."id" AS team_id,
       "player"."id" AS player_id,
       CASE WHEN len(location) = 2 THEN {'x': location[1], 'y': location[2]} END AS location,
       CASE WHEN location IS NOT NULL AND len(location) <> 2 THEN location END AS location_raw,
       CASE WHEN len("shot".end_location) IN (2, 3)
            THEN {'x': "shot".end_location[1], 'y': "shot".end_location[2], 'z': CASE WHEN len("shot".end_location) = 3 THEN "shot".end_location[3] END} END AS end_location,
       CASE WHEN "shot".end_location IS NOT NULL AND len("shot".end_location) NOT IN (2, 3) THEN "shot".end_location END AS end_location_raw,
       "shot".xg AS xg, "shot".outcome.name AS outcome_name
FROM ev
