WITH c AS (SELECT symbol, "Date", max("Close") AS close FROM bars WHERE symbol IS NOT NULL AND "Date" IS NOT NULL GROUP BY symbol, "Date"),
p AS (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY "Date") AS prev_close FROM c)
SELECT symbol, "Date", close, prev_close, CASE WHEN prev_close = 0 THEN NULL ELSE close / prev_close - 1 END AS ret FROM p
