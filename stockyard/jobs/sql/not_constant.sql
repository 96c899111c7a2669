SELECT symbol, min(venue) AS venue FROM ticks GROUP BY symbol HAVING count(DISTINCT venue) = 1
