SELECT * FROM bars WHERE symbol IN (SELECT symbol FROM watchlist)
