WITH bars_2024 AS (
WITH t AS (
  SELECT symbol, date_trunc('day', ts) AS day, price,
    row_number() OVER (PARTITION BY symbol, date_trunc('day', ts) ORDER BY ts ASC, tick_id ASC) AS first_rn,
    row_number() OVER (PARTITION BY symbol, date_trunc('day', ts) ORDER BY ts DESC, tick_id DESC) AS last_rn
  FROM ticks
  WHERE ts >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND price IS NOT NULL AND symbol IN ('ORVL', 'BQTX', 'NMBZ', 'KLOQ', 'VYNX', 'QZLA', 'TRMQ', 'PLDZ', 'XYVO', 'HULQ', 'GRBZ')
)
SELECT day AS "Date", max(CASE WHEN first_rn = 1 THEN price END) AS "Open", max(CASE WHEN last_rn = 1 THEN price END) AS "Close", symbol
FROM t WHERE first_rn = 1 OR last_rn = 1 GROUP BY symbol, day
), dc AS (SELECT DISTINCT symbol, shortName, zip, country, industry, enterpriseValue FROM profiles WHERE symbol IS NOT NULL),
f AS (SELECT b.symbol AS company_id, strftime(b."Date", '%Y-%m-%d') || ' 00:00:00+00' AS k, b."Close" AS price FROM bars_2024 b JOIN dc ON b.symbol = dc.symbol)
SELECT k AS "Date",
  max(CASE WHEN company_id = 'ORVL' THEN price END) AS ORVALIS,
  max(CASE WHEN company_id = 'BQTX' THEN price END) AS BRIQTEX,
  max(CASE WHEN company_id = 'NMBZ' THEN price END) AS NIMBRAZ,
  max(CASE WHEN company_id = 'KLOQ' THEN price END) AS KALOQ,
  max(CASE WHEN company_id = 'VYNX' THEN price END) AS VYNTARA,
  max(CASE WHEN company_id = 'QZLA' THEN price END) AS QUAZELLA,
  max(CASE WHEN company_id = 'TRMQ' THEN price END) AS TERMAQ,
  max(CASE WHEN company_id = 'PLDZ' THEN price END) AS PALUDEN,
  max(CASE WHEN company_id = 'XYVO' THEN price END) AS XYVORA,
  max(CASE WHEN company_id = 'HULQ' THEN price END) AS HULQUIN,
  max(CASE WHEN company_id = 'GRBZ' THEN price END) AS GARBEZ
FROM f GROUP BY k
