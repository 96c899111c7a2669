WITH a AS (SELECT symbol, count(*) AS num_rows FROM profiles GROUP BY symbol),
b AS (SELECT symbol, count(*) AS num_rows FROM locations GROUP BY symbol)
(SELECT * FROM a EXCEPT SELECT * FROM b) UNION ALL (SELECT * FROM b EXCEPT SELECT * FROM a)
