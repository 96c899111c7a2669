SELECT CAST(d AS DATE) AS date_day FROM range(
  (SELECT CAST(min("Date") AS DATE) FROM bars)::TIMESTAMP, (SELECT CAST(max("Date") AS DATE) FROM bars)::TIMESTAMP, INTERVAL 1 DAY) t(d)
