SELECT *, coalesce("Open", 0) + coalesce("Close", 0) AS total FROM bars
