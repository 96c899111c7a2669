SELECT b.symbol, b."Date", b."Close", p.exchange, p.listing_id
FROM bars b
LEFT JOIN listing_periods p
  ON p.symbol = b.symbol AND p.listed_from IS NOT NULL
  AND CAST(b."Date" AS DATE) >= p.listed_from
  AND (p.listed_to IS NULL OR CAST(b."Date" AS DATE) < p.listed_to)
WHERE b.symbol IS NOT NULL AND b."Date" IS NOT NULL
