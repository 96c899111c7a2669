WITH l AS (SELECT DISTINCT symbol, lat, long FROM locations WHERE symbol IS NOT NULL AND lat BETWEEN -90 AND 90 AND long BETWEEN -180 AND 180),
h AS (SELECT a.symbol, b.symbol AS neighbour, pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.long) - radians(a.long)) / 2), 2) AS h FROM l a JOIN l b ON a.symbol <> b.symbol),
d AS (SELECT symbol, neighbour, min(round(2 * 3961.0 * asin(sqrt(least(h, 1.0))), 6)) AS distance_mi FROM h GROUP BY ALL),
r AS (SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY distance_mi, neighbour) AS rank, neighbour, distance_mi FROM d)
SELECT symbol, rank, neighbour, distance_mi FROM r WHERE rank <= 5
