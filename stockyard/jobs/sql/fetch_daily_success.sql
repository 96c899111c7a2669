SELECT CAST(requested_at AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE status = 200) AS succeeded,
  count(*) FILTER (WHERE status = 200) / count(*) AS success_share
FROM (SELECT DISTINCT request_id, requested_at, status FROM fetch_log) GROUP BY 1
