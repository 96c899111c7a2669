SELECT *, CAST(CASE WHEN enterpriseValue IS NULL THEN NULL WHEN enterpriseValue < 0 THEN 0
  WHEN enterpriseValue >= 1000000000000 THEN 11 ELSE floor(enterpriseValue / 100000000000) + 1 END AS BIGINT) AS bucket FROM profiles
