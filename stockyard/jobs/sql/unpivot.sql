SELECT symbol, 'city' AS field_name, CAST(city AS VARCHAR) AS value FROM profiles
UNION ALL SELECT symbol, 'state' AS field_name, CAST(state AS VARCHAR) AS value FROM profiles
UNION ALL SELECT symbol, 'zip' AS field_name, CAST(zip AS VARCHAR) AS value FROM profiles
UNION ALL SELECT symbol, 'country' AS field_name, CAST(country AS VARCHAR) AS value FROM profiles
UNION ALL SELECT symbol, 'industry' AS field_name, CAST(industry AS VARCHAR) AS value FROM profiles
UNION ALL SELECT symbol, 'enterpriseValue' AS field_name, CAST(enterpriseValue AS VARCHAR) AS value FROM profiles
