SELECT 'symbol' AS column_name, count(*) FILTER (WHERE symbol IS NULL) AS missing_count, count(*) FILTER (WHERE symbol IS NULL) = 0 AS passed FROM locations
UNION ALL SELECT 'lat', count(*) FILTER (WHERE lat IS NULL), count(*) FILTER (WHERE lat IS NULL) = 0 FROM locations
UNION ALL SELECT 'long', count(*) FILTER (WHERE long IS NULL), count(*) FILTER (WHERE long IS NULL) = 0 FROM locations
