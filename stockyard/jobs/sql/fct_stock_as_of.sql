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
v AS (SELECT * FROM u WHERE fetched_at IS NOT NULL QUALIFY row_number() OVER (PARTITION BY symbol, fetched_at ORDER BY fetch_id DESC) = 1)
SELECT b.symbol, b.Date, b.Close, v.fetch_id, v.shortName, v.industry, v.enterpriseValue
FROM (SELECT * FROM bars WHERE symbol IS NOT NULL AND Date IS NOT NULL) b ASOF LEFT JOIN v ON b.symbol = v.symbol AND b.Date >= v.fetched_at
