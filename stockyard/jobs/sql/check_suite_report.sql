WITH loc AS (SELECT c.company_id AS Symbol, c.company_name AS Name, c.valuation AS Value, l.lat AS latitud, l.long AS longitud FROM (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) c JOIN (SELECT DISTINCT symbol AS company_id, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long FROM locations WHERE symbol IS NOT NULL) l ON c.company_id = l.company_id),
mat AS (SELECT datetime_id AS "Date" FROM (SELECT dc.company_id, strftime(b."Date", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(b."Date") % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(b."Date") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, b."Close" AS price FROM bars b JOIN (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) dc ON b.symbol = dc.company_id WHERE b."Date" IS NOT NULL) GROUP BY datetime_id),
top AS (SELECT company_id AS Symbol, valuation AS Value FROM (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL))
SELECT 'report_companies_localization' AS table_name, 'missing_count' AS check_name, 'Symbol' AS column_name, count(*) FILTER (WHERE Symbol IS NULL) AS value, count(*) FILTER (WHERE Symbol IS NULL) = 0 AS passed FROM loc
UNION ALL SELECT 'report_companies_localization', 'missing_count', 'Value', count(*) FILTER (WHERE Value IS NULL), count(*) FILTER (WHERE Value IS NULL) = 0 FROM loc
UNION ALL SELECT 'report_companies_localization', 'missing_count', 'latitud', count(*) FILTER (WHERE latitud IS NULL), count(*) FILTER (WHERE latitud IS NULL) = 0 FROM loc
UNION ALL SELECT 'report_companies_localization', 'missing_count', 'longitud', count(*) FILTER (WHERE longitud IS NULL), count(*) FILTER (WHERE longitud IS NULL) = 0 FROM loc
UNION ALL SELECT 'report_stockprice_per_customer', 'missing_count', 'Date', count(*) FILTER (WHERE "Date" IS NULL), count(*) FILTER (WHERE "Date" IS NULL) = 0 FROM mat
UNION ALL SELECT 'report_top_companies', 'missing_count', 'Symbol', count(*) FILTER (WHERE Symbol IS NULL), count(*) FILTER (WHERE Symbol IS NULL) = 0 FROM top
UNION ALL SELECT 'report_top_companies', 'min', 'Value', min(Value), coalesce(min(Value) > 0, true) FROM top
