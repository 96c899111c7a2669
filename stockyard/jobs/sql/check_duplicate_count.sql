WITH p AS (SELECT count(*) AS n FROM (SELECT symbol FROM profiles WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1)),
l AS (SELECT count(*) AS n FROM (SELECT symbol FROM locations WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) > 1))
SELECT 'profiles' AS table_name, 'symbol' AS column_name, n AS duplicate_count, n = 0 AS passed FROM p
UNION ALL SELECT 'locations', 'symbol', n, n = 0 FROM l
