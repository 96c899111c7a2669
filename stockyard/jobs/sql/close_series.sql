SELECT "Date", "Close", symbol AS simbolo FROM (WITH t AS (
  SELECT symbol, date_trunc('day', ts) AS day, price,
    row_number() OVER (PARTITION BY symbol, date_trunc('day', ts) ORDER BY ts ASC, tick_id ASC) AS first_rn,
    row_number() OVER (PARTITION BY symbol, date_trunc('day', ts) ORDER BY ts DESC, tick_id DESC) AS last_rn
  FROM ticks
  WHERE ts >= TIMESTAMPTZ '2024-12-27 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND price IS NOT NULL AND symbol IN (SELECT symbol FROM watchlist WHERE list_name = 'futures')
)
SELECT day AS "Date", max(CASE WHEN first_rn = 1 THEN price END) AS "Open", max(CASE WHEN last_rn = 1 THEN price END) AS "Close", symbol
FROM t WHERE first_rn = 1 OR last_rn = 1 GROUP BY symbol, day)
