SELECT dc.company_id, strftime(b."Date", '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(b."Date") % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(b."Date") % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, b."Close" AS price FROM bars b JOIN (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) dc ON b.symbol = dc.company_id WHERE b."Date" IS NOT NULL
