SELECT symbol, count(*) AS row_count FROM fetch_log GROUP BY symbol HAVING count(rows_returned) = 0
