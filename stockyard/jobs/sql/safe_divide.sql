SELECT *, CASE WHEN "Open" = 0 OR "Open" IS NULL OR "Close" IS NULL THEN NULL ELSE "Close" / "Open" END AS ratio FROM bars
