SELECT 'report_top_companies' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL)
UNION ALL SELECT 'report_companies_localization', count(*) FROM (SELECT c.company_id AS Symbol, c.company_name AS Name, c.valuation AS Value, l.lat AS latitud, l.long AS longitud FROM (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) c JOIN (SELECT DISTINCT symbol AS company_id, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long FROM locations WHERE symbol IS NOT NULL) l ON c.company_id = l.company_id)
UNION ALL SELECT 'report_stockprice_per_customer', count(DISTINCT datetime_id) FROM (SELECT dc.company_id, strftime(b."Date", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(b."Date") % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(b."Date") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, b."Close" AS price FROM bars b JOIN (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) dc ON b.symbol = dc.company_id WHERE b."Date" IS NOT NULL)
