SELECT shortName AS raw_shortName, zip AS raw_zip, country AS raw_country, industry AS raw_industry, enterpriseValue AS raw_enterpriseValue, symbol AS raw_symbol FROM profiles
