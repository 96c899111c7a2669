WITH b AS (SELECT symbol, CAST("Date" AS DATE) AS day, max("Close") AS bar_close FROM bars WHERE symbol IS NOT NULL AND "Date" IS NOT NULL GROUP BY 1, 2 HAVING max("Close") IS NOT NULL),
t AS (SELECT symbol, CAST(ts AS DATE) AS day, price, row_number() OVER (PARTITION BY symbol, CAST(ts AS DATE) ORDER BY ts DESC, tick_id DESC) AS rn
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL)
SELECT b.symbol, b.day, b.bar_close, t.price AS tick_close, b.bar_close - t.price AS diff FROM b JOIN t ON b.symbol = t.symbol AND b.day = t.day AND t.rn = 1
