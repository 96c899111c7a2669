SELECT symbol, lat, long, 2 * 3961.0 * asin(sqrt(CASE WHEN (pow(sin((radians(40.0) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(long)) / 2), 2)) > 1 AND NOT isnan((pow(sin((radians(40.0) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(long)) / 2), 2))) THEN 1.0 ELSE (pow(sin((radians(40.0) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(long)) / 2), 2)) END)) AS distance_mi, 2 * 3961.0 * asin(sqrt(CASE WHEN (pow(sin((radians(40.0) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(long)) / 2), 2)) > 1 AND NOT isnan((pow(sin((radians(40.0) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(long)) / 2), 2))) THEN 1.0 ELSE (pow(sin((radians(40.0) - radians(lat)) / 2), 2) + cos(radians(lat)) * cos(radians(40.0)) * pow(sin((radians(-100.0) - radians(long)) / 2), 2)) END)) * 1.60934 AS distance_km FROM locations
