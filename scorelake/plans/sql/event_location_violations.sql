WITH p AS (
  SELECT id, TRY_CAST(NULLIF(regexp_extract(file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id, location[1] AS x, location[2] AS y FROM match_events WHERE len(location) = 2
),
l AS (SELECT id, match_id, 'x' AS axis, x AS value FROM p WHERE NOT (x BETWEEN 0 AND 120)
      UNION ALL SELECT id, match_id, 'y', y FROM p WHERE NOT (y BETWEEN 0 AND 80))
SELECT id, match_id, axis, min(value) AS value FROM l GROUP BY 1, 2, 3
