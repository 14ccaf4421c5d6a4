WITH pf AS (
  SELECT file_path, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids,
         min("index") AS min_index, max("index") AS max_index, CAST(count(DISTINCT "index") AS BIGINT) AS distinct_indexes,
         CAST(count(DISTINCT (id, "index")) AS BIGINT) AS pairs
  FROM match_events GROUP BY file_path
),
pairs AS (SELECT DISTINCT file_path, id FROM match_events),
shared AS (
  SELECT file_path, count(*) AS shared_ids FROM pairs
  WHERE id IN (SELECT id FROM pairs GROUP BY id HAVING count(*) > 1) GROUP BY file_path
)
SELECT pf.file_path, TRY_CAST(NULLIF(regexp_extract(pf.file_path, 'events/(\d+)\.json$', 1), '') AS BIGINT) AS match_id, rows, distinct_ids, min_index, max_index, distinct_indexes,
       rows - pairs AS repeated_rows, CAST(coalesce(shared_ids, 0) AS BIGINT) AS shared_ids,
       distinct_indexes = max_index AND min_index = 1 AS complete
FROM pf LEFT JOIN shared USING (file_path)
