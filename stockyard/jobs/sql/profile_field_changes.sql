WITH p AS (SELECT DISTINCT * FROM (SELECT fetch_id, symbol, fetched_at, json_valid(payload) AND json_type(payload) = 'OBJECT' AS is_object,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END AS shortName,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.city') = 'VARCHAR' THEN json_extract_string(payload, '$.city') END AS city,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.state') = 'VARCHAR' THEN json_extract_string(payload, '$.state') END AS state,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.zip') = 'VARCHAR' THEN json_extract_string(payload, '$.zip') END AS zip,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.country') = 'VARCHAR' THEN json_extract_string(payload, '$.country') END AS country,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.industry') = 'VARCHAR' THEN json_extract_string(payload, '$.industry') END AS industry,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.enterpriseValue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.enterpriseValue') AS BIGINT) END AS enterpriseValue
FROM profile_payloads) WHERE symbol IS NOT NULL AND is_object),
l AS (SELECT symbol, fetch_id, fetched_at, row_number() OVER w AS pos,
  lag(CAST(shortName AS VARCHAR)) OVER w AS old_shortName, CAST(shortName AS VARCHAR) AS new_shortName,
  lag(CAST(city AS VARCHAR)) OVER w AS old_city, CAST(city AS VARCHAR) AS new_city,
  lag(CAST(state AS VARCHAR)) OVER w AS old_state, CAST(state AS VARCHAR) AS new_state,
  lag(CAST(zip AS VARCHAR)) OVER w AS old_zip, CAST(zip AS VARCHAR) AS new_zip,
  lag(CAST(country AS VARCHAR)) OVER w AS old_country, CAST(country AS VARCHAR) AS new_country,
  lag(CAST(industry AS VARCHAR)) OVER w AS old_industry, CAST(industry AS VARCHAR) AS new_industry,
  lag(CAST(enterpriseValue AS VARCHAR)) OVER w AS old_enterpriseValue, CAST(enterpriseValue AS VARCHAR) AS new_enterpriseValue
  FROM p WINDOW w AS (PARTITION BY symbol ORDER BY fetched_at, fetch_id))
SELECT symbol, fetch_id, fetched_at, 'shortName' AS field_name, old_shortName AS old_value, new_shortName AS new_value FROM l WHERE pos > 1 AND old_shortName IS DISTINCT FROM new_shortName
UNION ALL SELECT symbol, fetch_id, fetched_at, 'city' AS field_name, old_city AS old_value, new_city AS new_value FROM l WHERE pos > 1 AND old_city IS DISTINCT FROM new_city
UNION ALL SELECT symbol, fetch_id, fetched_at, 'state' AS field_name, old_state AS old_value, new_state AS new_value FROM l WHERE pos > 1 AND old_state IS DISTINCT FROM new_state
UNION ALL SELECT symbol, fetch_id, fetched_at, 'zip' AS field_name, old_zip AS old_value, new_zip AS new_value FROM l WHERE pos > 1 AND old_zip IS DISTINCT FROM new_zip
UNION ALL SELECT symbol, fetch_id, fetched_at, 'country' AS field_name, old_country AS old_value, new_country AS new_value FROM l WHERE pos > 1 AND old_country IS DISTINCT FROM new_country
UNION ALL SELECT symbol, fetch_id, fetched_at, 'industry' AS field_name, old_industry AS old_value, new_industry AS new_value FROM l WHERE pos > 1 AND old_industry IS DISTINCT FROM new_industry
UNION ALL SELECT symbol, fetch_id, fetched_at, 'enterpriseValue' AS field_name, old_enterpriseValue AS old_value, new_enterpriseValue AS new_value FROM l WHERE pos > 1 AND old_enterpriseValue IS DISTINCT FROM new_enterpriseValue
