SELECT symbol, "Date", count(*) AS n_records FROM bars GROUP BY symbol, "Date" HAVING count(*) > 1
