SELECT split_part(split_part(replace(replace(replace(url, 'android-app://', ''), 'http://', ''), 'https://', ''), '/', 1), '?', 1) AS url_host, count(*) AS requests, count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed, avg(elapsed_ms) AS mean_elapsed_ms FROM fetch_log GROUP BY 1
