SELECT * FROM bars WHERE NOT ("Open" >= 0 AND "Close" >= 0)
