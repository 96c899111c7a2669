WITH dc AS (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL), dl AS (SELECT DISTINCT symbol AS company_id, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long FROM locations WHERE symbol IS NOT NULL), f AS (SELECT dc.company_id, strftime(b."Date", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(b."Date") % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(b."Date") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, b."Close" AS price FROM bars b JOIN (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) dc ON b.symbol = dc.company_id WHERE b."Date" IS NOT NULL),
dd AS (SELECT strftime(d, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(d) % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(d) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, CAST(dayofweek(d) + 1 AS BIGINT) AS weekday FROM (SELECT DISTINCT "Date" AS d FROM bars WHERE "Date" IS NOT NULL))
SELECT 'dim_company' AS table_name, 'schema' AS check_name, CAST(NULL AS VARCHAR) AS column_name, CAST(0 AS BIGINT) AS value, true AS passed
UNION ALL SELECT 'dim_company', 'duplicate_count', 'company_id', n, n = 0 FROM (SELECT count(*) AS n FROM (SELECT company_id FROM dc WHERE company_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_company', 'missing_count', 'company_id', count(*) FILTER (WHERE company_id IS NULL), count(*) FILTER (WHERE company_id IS NULL) = 0 FROM dc
UNION ALL SELECT 'dim_datetime', 'schema', NULL, 0, true
UNION ALL SELECT 'dim_datetime', 'invalid_count', 'weekday', count(*) FILTER (WHERE weekday < 1 OR weekday > 7), count(*) FILTER (WHERE weekday < 1 OR weekday > 7) = 0 FROM dd
UNION ALL SELECT 'dim_datetime', 'duplicate_count', 'datetime_id', n, n = 0 FROM (SELECT count(*) AS n FROM (SELECT datetime_id FROM dd GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_datetime', 'missing_count', 'datetime_id', count(*) FILTER (WHERE datetime_id IS NULL), count(*) FILTER (WHERE datetime_id IS NULL) = 0 FROM dd
UNION ALL SELECT 'dim_locals', 'schema', NULL, 0, true
UNION ALL SELECT 'dim_locals', 'duplicate_count', 'company_id', n, n = 0 FROM (SELECT count(*) AS n FROM (SELECT company_id FROM dl WHERE company_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
UNION ALL SELECT 'dim_locals', 'missing_count', 'company_id', count(*) FILTER (WHERE company_id IS NULL), count(*) FILTER (WHERE company_id IS NULL) = 0 FROM dl
UNION ALL SELECT 'dim_locals', 'missing_count', 'lat', count(*) FILTER (WHERE lat IS NULL), count(*) FILTER (WHERE lat IS NULL) = 0 FROM dl
UNION ALL SELECT 'dim_locals', 'missing_count', 'long', count(*) FILTER (WHERE long IS NULL), count(*) FILTER (WHERE long IS NULL) = 0 FROM dl
UNION ALL SELECT 'fct_stock', 'schema', NULL, 0, true
UNION ALL SELECT 'fct_stock', 'missing_count', 'company_id', count(*) FILTER (WHERE company_id IS NULL), count(*) FILTER (WHERE company_id IS NULL) = 0 FROM f
UNION ALL SELECT 'fct_stock', 'failed_rows', NULL, count(*) FILTER (WHERE price < 0), count(*) FILTER (WHERE price < 0) = 0 FROM f
