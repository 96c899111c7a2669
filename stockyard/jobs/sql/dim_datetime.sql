WITH d AS (SELECT DISTINCT "Date" AS d FROM bars WHERE "Date" IS NOT NULL)
SELECT strftime(d, '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us(d) % 1000000 <> 0 THEN rtrim('.' || lpad(CAST(epoch_us(d) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END || '+00' AS datetime_id, CAST(date_trunc('second', d) AS TIMESTAMP) AS datetime,
  strftime(d, '%d') AS day, strftime(d, '%m') AS month, strftime(d, '%Y') AS year, strftime(d, '%H') AS hour, strftime(d, '%M') AS minute,
  CAST(dayofweek(d) + 1 AS BIGINT) AS weekday
FROM d
