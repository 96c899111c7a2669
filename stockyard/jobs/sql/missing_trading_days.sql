WITH present AS (SELECT DISTINCT symbol, CAST("Date" AS DATE) AS day FROM bars WHERE symbol IS NOT NULL AND "Date" IS NOT NULL),
days AS (SELECT DISTINCT day FROM present),
span AS (SELECT symbol, min(day) AS first_day, max(day) AS last_day FROM present GROUP BY symbol)
SELECT s.symbol, d.day FROM span s JOIN days d ON d.day BETWEEN s.first_day AND s.last_day
EXCEPT SELECT symbol, day FROM present
