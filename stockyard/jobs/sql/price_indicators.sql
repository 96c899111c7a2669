WITH c AS (SELECT symbol, Date, max(Close) AS close FROM bars WHERE symbol IS NOT NULL AND Date IS NOT NULL AND isfinite(Close) AND Close > 0 GROUP BY ALL),
r AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY Date) - 1 AS ret FROM c)
SELECT symbol, Date, close, CASE WHEN count(close) OVER l = 20 THEN avg(close) OVER l END AS average_20, ret,
  CASE WHEN count(ret) OVER l = 20 THEN stddev_samp(ret) OVER l END AS volatility_20,
  close / max(close) OVER (PARTITION BY symbol ORDER BY Date) - 1 AS drawdown
FROM r WINDOW l AS (PARTITION BY symbol ORDER BY Date ROWS 19 PRECEDING)
