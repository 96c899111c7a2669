WITH r AS (
SELECT 'raw_stocks' AS table_name, symbol, CASE WHEN Date IS NULL THEN 'date' WHEN symbol IS NULL THEN 'symbol'
    WHEN symbol NOT IN (SELECT symbol FROM profiles WHERE symbol IS NOT NULL) THEN 'company' ELSE 'kept' END AS outcome FROM bars
UNION ALL
SELECT 'raw_companies', symbol, CASE WHEN symbol IS NULL THEN 'symbol'
    WHEN row_number() OVER (PARTITION BY symbol, shortName, zip, country, industry, enterpriseValue) > 1 THEN 'repeat' ELSE 'kept' END FROM profiles
UNION ALL
SELECT 'raw_locals', symbol, CASE WHEN symbol IS NULL THEN 'symbol' WHEN row_number() OVER (PARTITION BY symbol, lat, long) > 1 THEN 'repeat'
    WHEN symbol NOT IN (SELECT symbol FROM profiles WHERE symbol IS NOT NULL) THEN 'company' ELSE 'kept' END FROM locations)
SELECT table_name, symbol, outcome, count(*) AS row_count FROM r GROUP BY ALL
