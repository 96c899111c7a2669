SELECT w.symbol, w.label, w.list_name,
  (SELECT count(*) FROM profiles p WHERE p.symbol = w.symbol) AS profile_rows,
  (SELECT count(*) FROM locations l WHERE l.symbol = w.symbol) AS location_rows,
  (SELECT count(DISTINCT b."Date") FROM bars b WHERE b.symbol = w.symbol) AS bar_instants,
  (SELECT min(b."Date") FROM bars b WHERE b.symbol = w.symbol) AS first_bar,
  (SELECT max(b."Date") FROM bars b WHERE b.symbol = w.symbol) AS last_bar
FROM watchlist w
