WITH t AS (SELECT symbol, date_trunc('day', ts) AS Date, ts, tick_id, price, date_trunc('month', received_at) AS load
  FROM ticks WHERE symbol IS NOT NULL AND ts IS NOT NULL AND price IS NOT NULL AND received_at IS NOT NULL),
l AS (SELECT symbol, Date, load, arg_max(price, (ts, tick_id)) AS load_close FROM t GROUP BY ALL),
f AS (SELECT symbol, Date, arg_min(load_close, load) AS first_close, count(*) AS loads FROM l GROUP BY ALL),
b AS (SELECT symbol, Date, arg_min(price, (ts, tick_id)) AS Open, arg_max(price, (ts, tick_id)) AS Close FROM t GROUP BY ALL)
SELECT symbol, Date, Open, Close, first_close, loads FROM b JOIN f USING (symbol, Date)
