SELECT 'profiles' AS source_relation, shortName, city, state, zip, country, industry, enterpriseValue, symbol, CAST(NULL AS DOUBLE) AS lat, CAST(NULL AS DOUBLE) AS long FROM profiles
UNION ALL SELECT 'locations', NULL, NULL, NULL, NULL, NULL, NULL, NULL, symbol, lat, long FROM locations
