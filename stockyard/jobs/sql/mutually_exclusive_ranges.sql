WITH w AS (SELECT *,
  lead(listed_from) OVER (PARTITION BY symbol ORDER BY listed_from ASC NULLS FIRST, listed_to ASC NULLS FIRST) AS next_from,
  lead(1) OVER (PARTITION BY symbol ORDER BY listed_from ASC NULLS FIRST, listed_to ASC NULLS FIRST) IS NULL AS is_last
  FROM listing_periods)
SELECT listing_id, symbol, exchange, listed_from, listed_to FROM w
WHERE NOT (coalesce(listed_from < listed_to, false) AND (is_last OR coalesce(listed_to <= next_from, false)))
