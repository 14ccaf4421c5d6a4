WITH pp AS (
  SELECT feed, path, count(*) AS requests, arg_max(status_code, (requested_at, request_id)) AS last_status
  FROM fetch_log GROUP BY feed, path
)
SELECT feed, CAST(sum(requests) AS BIGINT) AS requests, CAST(count(*) AS BIGINT) AS paths,
       CAST(count_if(requests > 1) AS BIGINT) AS retried_paths, CAST(count_if(last_status = 200) AS BIGINT) AS ok_paths,
       CAST(count(*) - count_if(last_status = 200) AS BIGINT) AS failed_paths
FROM pp GROUP BY feed
