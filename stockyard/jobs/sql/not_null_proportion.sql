SELECT symbol, count(status) / count(*) AS not_null_share FROM fetch_log GROUP BY symbol HAVING count(status) / count(*) < 0.995 OR count(status) / count(*) > 1
