SELECT symbol, sum(CASE WHEN status = 200 THEN 1 ELSE 0 END) AS status_200, sum(CASE WHEN status = 404 THEN 1 ELSE 0 END) AS status_404, sum(CASE WHEN status = 429 THEN 1 ELSE 0 END) AS status_429, sum(CASE WHEN status = 500 THEN 1 ELSE 0 END) AS status_500 FROM fetch_log GROUP BY symbol
