WITH s AS (SELECT * REPLACE (nullif(upper(trim(symbol, ' ')), '') AS symbol) FROM ticks),
j AS (SELECT *, CASE WHEN symbol IS NULL THEN 'symbol' WHEN ts IS NULL THEN 'time'
  WHEN price IS NULL OR NOT isfinite(price) OR price <= 0 THEN 'price' END AS unusable FROM s),
n AS (SELECT *, row_number() OVER (PARTITION BY unusable, symbol, ts, price, volume ORDER BY received_at NULLS LAST, tick_id) AS nth FROM j)
SELECT * EXCLUDE (unusable, nth), CASE WHEN unusable IS NULL AND nth > 1 THEN 'duplicate' ELSE unusable END AS reason FROM n
