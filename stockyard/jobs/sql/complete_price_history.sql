WITH b AS (SELECT symbol, CAST(Date AS DATE) AS day, max(Close) FILTER (WHERE isfinite(Close) AND Close > 0) AS bar
  FROM bars WHERE symbol IS NOT NULL AND Date IS NOT NULL GROUP BY ALL),
t AS (SELECT symbol, CAST(ts AS DATE) AS day, arg_max(price, (ts, tick_id)) AS tick
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL),
r AS (SELECT symbol, min(day) AS first, max(day) AS last FROM b GROUP BY symbol),
d AS (SELECT symbol, day FROM r JOIN (SELECT DISTINCT day FROM b) ON day BETWEEN first AND last),
f AS (SELECT symbol, day, bar, tick FROM d LEFT JOIN b USING (symbol, day) LEFT JOIN t USING (symbol, day)),
c AS (SELECT *, last_value(coalesce(bar, tick) IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day) AS close FROM f)
SELECT symbol, day, close, CASE WHEN bar IS NOT NULL THEN 'bar' WHEN tick IS NOT NULL THEN 'tick' WHEN close IS NOT NULL THEN 'carried' END AS source FROM c
