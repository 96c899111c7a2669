WITH r AS (SELECT DISTINCT request_id, requested_at, elapsed_ms,
    split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS url_host FROM fetch_log),
s AS (SELECT a.url_host, a.request_id, a.requested_at,
    count(*) FILTER (b.requested_at <= a.requested_at AND b.requested_at + to_milliseconds(b.elapsed_ms) > a.requested_at) AS in_flight,
    count(*) FILTER (b.requested_at >= a.requested_at AND b.requested_at < a.requested_at + INTERVAL 60 MINUTE) AS per_hour
  FROM r a JOIN r b ON a.url_host IS NOT DISTINCT FROM b.url_host GROUP BY ALL)
SELECT url_host, count(*) AS requests, max(in_flight) AS max_in_flight, max(per_hour) AS max_per_hour,
  arg_min(requested_at, (-per_hour, requested_at)) AS busiest_from FROM s GROUP BY url_host
