WITH t AS (SELECT symbol, ts, volume, coalesce(ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) >= INTERVAL 30 MINUTE, true) AS opens
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY symbol ORDER BY ts) AS session FROM t)
SELECT symbol, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS ticks, sum(volume)::BIGINT AS volume FROM s GROUP BY symbol, session
