WITH c AS (SELECT symbol, Date AS day, max(Close) AS price FROM bars
  WHERE symbol IS NOT NULL AND Date IS NOT NULL AND isfinite(Close) AND Close > 0 GROUP BY ALL),
p AS (SELECT *, price >= coalesce(max(price) OVER (PARTITION BY symbol ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS peak FROM c),
n AS (SELECT *, lead(day) OVER (PARTITION BY symbol ORDER BY day) AS next FROM p WHERE peak),
f AS (SELECT n.symbol, n.day, n.price, n.next, min(p.price) AS low, arg_min(p.day, (p.price, p.day)) AS low_at
  FROM n JOIN p ON p.symbol = n.symbol AND p.day > n.day AND (n.next IS NULL OR p.day < n.next) GROUP BY ALL)
SELECT symbol, day AS peak_date, price AS peak_close, low_at AS low_date, low AS low_close, next AS recovered_date,
  coalesce(epoch_us(next) - epoch_us(low_at) <= 2592000000000, false) AS within_month FROM f WHERE low <= 0.9::DOUBLE * price
