SELECT *, coalesce("Close", 0) - coalesce("Open", 0) AS change FROM bars
