SELECT * FROM (SELECT Symbol, Name, latitud, longitud, 2 * 3961.0 * asin(sqrt(CASE WHEN (pow(sin((radians(40.0) - radians(latitud)) / 2), 2) + cos(radians(latitud)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(longitud)) / 2), 2)) > 1 AND NOT isnan((pow(sin((radians(40.0) - radians(latitud)) / 2), 2) + cos(radians(latitud)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(longitud)) / 2), 2))) THEN 1.0 ELSE (pow(sin((radians(40.0) - radians(latitud)) / 2), 2) + cos(radians(latitud)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(longitud)) / 2), 2)) END)) AS distance_mi FROM (SELECT c.company_id AS Symbol, c.company_name AS Name, c.valuation AS Value, l.lat AS latitud, l.long AS longitud FROM (SELECT DISTINCT symbol AS company_id, shortName AS company_name, zip, country, industry, enterpriseValue AS valuation FROM profiles WHERE symbol IS NOT NULL) c JOIN (SELECT DISTINCT symbol AS company_id, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long FROM locations WHERE symbol IS NOT NULL) l ON c.company_id = l.company_id)) WHERE distance_mi <= 1000
