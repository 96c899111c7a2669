SELECT nullif(shortName, '') AS shortName, nullif(city, '') AS city, nullif(state, '') AS state, nullif(zip, '') AS zip, nullif(country, '') AS country, nullif(industry, '') AS industry, enterpriseValue, nullif(symbol, '') AS symbol FROM profiles
