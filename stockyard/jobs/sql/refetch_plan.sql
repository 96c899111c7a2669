WITH d AS (SELECT day, row_number() OVER (ORDER BY day) AS n FROM (SELECT DISTINCT CAST(Date AS DATE) AS day FROM bars WHERE symbol IS NOT NULL AND Date IS NOT NULL)),
due AS (SELECT DISTINCT symbol, day, n FROM listing_periods JOIN d ON listed_from <= day AND (listed_to IS NULL OR day < listed_to) WHERE symbol IS NOT NULL),
missing AS (SELECT * FROM due ANTI JOIN (SELECT symbol, CAST(Date AS DATE) AS day FROM bars WHERE isfinite(Close) AND Close > 0) USING (symbol, day)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY symbol ORDER BY n) AS run FROM missing)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM r GROUP BY symbol, run
