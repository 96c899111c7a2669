WITH i AS (
  SELECT symbol, "Date", max("Open") AS open, max("Close") AS close, count(*) AS n
  FROM bars WHERE symbol IS NOT NULL AND "Date" IS NOT NULL GROUP BY symbol, "Date"
), w AS (
  SELECT *, date_trunc('week', "Date") AS week,
    row_number() OVER (PARTITION BY symbol, date_trunc('week', "Date") ORDER BY CASE WHEN open IS NULL THEN 1 ELSE 0 END, "Date") AS fo,
    row_number() OVER (PARTITION BY symbol, date_trunc('week', "Date") ORDER BY CASE WHEN close IS NULL THEN 1 ELSE 0 END, "Date" DESC) AS lc
  FROM i
)
SELECT symbol, week, max(CASE WHEN fo = 1 THEN open END) AS first_open, max(CASE WHEN lc = 1 THEN close END) AS last_close,
  count(*) AS days, sum(n) AS bars
FROM w GROUP BY symbol, week
