SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts, price, volume ORDER BY received_at, tick_id) AS rn FROM ticks
) WHERE rn = 1
