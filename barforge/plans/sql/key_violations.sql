SELECT "Date", "SymbolID", "AttributeID", "Horizon", count(*) AS n
FROM (@job:price_features@)
GROUP BY 1, 2, 3, 4
HAVING count(*) > 1 OR bool_or("Date" IS NULL OR "SymbolID" IS NULL OR "AttributeID" IS NULL OR "Horizon" IS NULL)
