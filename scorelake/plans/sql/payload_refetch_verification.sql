WITH p AS (
  SELECT *, CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
                 WHEN body IS NULL OR declared_sha256 IS NULL THEN 'unverifiable'
                 WHEN sha256(body) = lower(declared_sha256) THEN 'intact' ELSE 'corrupt' END AS fate
  FROM fetched_payloads
)
SELECT feed, path, count(*) AS fetches, count(*) FILTER (fate = 'failed') AS failed, count(*) FILTER (fate = 'intact') AS intact,
       count(*) FILTER (fate = 'unverifiable') AS unverifiable, count(*) FILTER (fate = 'corrupt') AS corrupt,
       count(DISTINCT body) FILTER (fate = 'intact') AS versions,
       first(payload_id ORDER BY fetched_at DESC, payload_id DESC) FILTER (fate = 'intact') AS latest_intact_id
FROM p GROUP BY feed, path
