WITH t AS (SELECT tick_id, symbol, ts, venue, price, row_number() OVER (PARTITION BY symbol ORDER BY ts, tick_id) AS n
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND venue IS NOT NULL AND isfinite(price) AND price > 0),
c AS (SELECT *, CASE WHEN lag(venue) OVER (PARTITION BY symbol ORDER BY n) <> venue THEN n - 1 END AS changed FROM t),
o AS (SELECT *, max(changed) OVER (PARTITION BY symbol ORDER BY n) AS other FROM c)
SELECT o.tick_id, o.symbol, o.ts, o.venue, o.price, p.venue AS other_venue, p.price AS other_price, o.price / p.price - 1 AS premium
FROM o LEFT JOIN t p ON p.symbol = o.symbol AND p.n = o.other
