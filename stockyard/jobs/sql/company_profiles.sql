SELECT
  CASE WHEN json_valid(payload) AND json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END AS shortName,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.city') = 'VARCHAR' THEN json_extract_string(payload, '$.city') END AS city,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.state') = 'VARCHAR' THEN json_extract_string(payload, '$.state') END AS state,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.zip') = 'VARCHAR' THEN json_extract_string(payload, '$.zip') END AS zip,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.country') = 'VARCHAR' THEN json_extract_string(payload, '$.country') END AS country,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.industry') = 'VARCHAR' THEN json_extract_string(payload, '$.industry') END AS industry,
  CASE WHEN json_valid(payload) AND json_type(payload, '$.enterpriseValue') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(payload, '$.enterpriseValue') AS BIGINT) END AS enterpriseValue,
  symbol
FROM profile_payloads
