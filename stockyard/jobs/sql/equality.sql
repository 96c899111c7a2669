WITH a AS (SELECT DISTINCT symbol, shortName, country FROM profiles),
b AS (SELECT DISTINCT symbol, CASE WHEN json_valid(payload) AND json_type(payload, '$.shortName') = 'VARCHAR' THEN json_extract_string(payload, '$.shortName') END AS shortName, CASE WHEN json_valid(payload) AND json_type(payload, '$.country') = 'VARCHAR' THEN json_extract_string(payload, '$.country') END AS country FROM profile_payloads)
(SELECT 'a_minus_b' AS which_diff, * FROM (SELECT * FROM a EXCEPT SELECT * FROM b))
UNION ALL (SELECT 'b_minus_a', * FROM (SELECT * FROM b EXCEPT SELECT * FROM a))
