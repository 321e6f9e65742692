SELECT "SymbolID", "AttributeID", "Horizon", count(*) AS rows, min("Date") AS first_date, max("Date") AS last_date,
       count(*) FILTER (WHERE isinf("Value")) AS infinite
FROM (@job:price_features@)
GROUP BY 1, 2, 3
