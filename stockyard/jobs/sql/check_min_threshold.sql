SELECT min(enterpriseValue) AS min_value, coalesce(min(enterpriseValue) > 0, true) AS passed FROM profiles
