WITH c AS (SELECT
  count(*) FILTER (WHERE lat IS NOT NULL AND (isnan(lat) OR lat < -90 OR lat > 90)) AS bad_lat,
  count(*) FILTER (WHERE long IS NOT NULL AND (isnan(long) OR long < -180 OR long > 180)) AS bad_long FROM locations)
SELECT 'lat' AS column_name, bad_lat AS invalid_count, bad_lat = 0 AS passed FROM c
UNION ALL SELECT 'long', bad_long, bad_long = 0 FROM c
