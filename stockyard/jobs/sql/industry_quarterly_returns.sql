WITH p AS (SELECT fetch_id, symbol, fetched_at, json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END AS shortName,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.city') = 'VARCHAR' THEN json_extract_string(payload, '$.city') END AS city,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.state') = 'VARCHAR' THEN json_extract_string(payload, '$.state') END AS state,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.zip') = 'VARCHAR' THEN json_extract_string(payload, '$.zip') END AS zip,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.country') = 'VARCHAR' THEN json_extract_string(payload, '$.country') END AS country,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.industry') = 'VARCHAR' THEN json_extract_string(payload, '$.industry') END AS industry,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.enterpriseValue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.enterpriseValue') AS BIGINT) END AS enterpriseValue
FROM profile_payloads),
u AS (SELECT * FROM p WHERE symbol IS NOT NULL AND is_object AND (shortName IS NOT NULL OR city IS NOT NULL OR state IS NOT NULL OR zip IS NOT NULL OR country IS NOT NULL OR industry IS NOT NULL OR enterpriseValue IS NOT NULL)),
r AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY fetched_at DESC, fetch_id DESC) AS rn FROM u),
c AS (SELECT symbol, Date, max(Close) AS close FROM bars WHERE symbol IS NOT NULL AND year(Date) = 2024 AND isfinite(Close) AND Close > 0 GROUP BY ALL),
q AS (SELECT symbol, quarter(Date) AS q, arg_max(close, Date) / arg_min(close, Date) - 1 AS ret FROM c GROUP BY ALL HAVING count(*) > 1)
SELECT industry, count(DISTINCT q.symbol) AS companies, median(ret) FILTER (WHERE q = 1) AS q1, median(ret) FILTER (WHERE q = 2) AS q2,
  median(ret) FILTER (WHERE q = 3) AS q3, median(ret) FILTER (WHERE q = 4) AS q4
FROM q LEFT JOIN (SELECT symbol, industry FROM r WHERE rn = 1) p ON p.symbol = q.symbol GROUP BY industry
