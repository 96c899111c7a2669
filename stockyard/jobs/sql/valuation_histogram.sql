SELECT CAST(CASE WHEN valuation IS NULL THEN NULL WHEN valuation < 0 THEN 0 WHEN valuation >= 1000000000000 THEN 11
  ELSE floor(valuation / 100000000000) + 1 END AS BIGINT) AS bucket, count(*) AS companies FROM (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) GROUP BY 1
