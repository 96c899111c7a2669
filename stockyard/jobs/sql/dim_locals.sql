SELECT DISTINCT symbol AS company_id, CAST(lat AS DOUBLE) AS lat, CAST(long AS DOUBLE) AS long FROM locations WHERE symbol IS NOT NULL
