SELECT symbol, upper(trim(symbol)) AS canonical, count(*) AS rows
FROM ticks WHERE symbol IS NOT NULL AND symbol <> upper(trim(symbol))
GROUP BY symbol
