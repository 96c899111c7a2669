SELECT b.* FROM bars b WHERE b."Close" IS NOT NULL AND b.symbol IS NOT NULL AND NOT EXISTS (SELECT 1 FROM profiles p WHERE p.enterpriseValue > 0 AND p.symbol = b.symbol)
