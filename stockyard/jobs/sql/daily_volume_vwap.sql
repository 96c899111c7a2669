WITH d AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts, price, volume ORDER BY received_at, tick_id) AS rn FROM ticks
) WHERE rn = 1)
SELECT symbol, CAST(ts AS DATE) AS day, count(*) AS trades, sum(volume) AS volume,
  CASE WHEN sum(volume) = 0 THEN NULL ELSE sum(price * volume) / sum(volume) END AS vwap
FROM d WHERE symbol IS NOT NULL AND ts IS NOT NULL AND volume IS NOT NULL AND price > 0 AND NOT isnan(price)
GROUP BY symbol, CAST(ts AS DATE)
