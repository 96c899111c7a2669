WITH d AS (SELECT count(*) AS n FROM (SELECT tick_id FROM ticks WHERE tick_id IS NOT NULL GROUP BY tick_id HAVING count(*) > 1)),
c AS (SELECT count(*) FILTER (WHERE symbol IS NULL) AS ms, count(*) FILTER (WHERE ts IS NULL) AS mt, count(*) FILTER (WHERE price IS NULL) AS mp,
  count(*) FILTER (WHERE volume IS NOT NULL AND (volume < 0 OR volume > 1000000000)) AS iv, count(*) FILTER (WHERE price <= 0) AS fr FROM ticks)
SELECT 'ticks' AS table_name, 'duplicate_count' AS check_name, 'tick_id' AS column_name, n AS value, n = 0 AS passed FROM d
UNION ALL SELECT 'ticks', 'missing_count', 'symbol', ms, ms = 0 FROM c
UNION ALL SELECT 'ticks', 'missing_count', 'ts', mt, mt = 0 FROM c
UNION ALL SELECT 'ticks', 'missing_count', 'price', mp, mp = 0 FROM c
UNION ALL SELECT 'ticks', 'invalid_count', 'volume', iv, iv = 0 FROM c
UNION ALL SELECT 'ticks', 'failed_rows', NULL, fr, fr = 0 FROM c
