SELECT symbol, max(ts) AS most_recent, TIMESTAMPTZ '2024-12-31 00:00:00+00' AS threshold FROM ticks GROUP BY symbol HAVING max(ts) IS NULL OR max(ts) < TIMESTAMPTZ '2024-12-31 00:00:00+00'
