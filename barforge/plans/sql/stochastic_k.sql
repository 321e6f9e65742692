WITH @as_of@, @clean_bars@, @universe@, @series_bars@, @stochastic@
SELECT "Date", "SymbolID", 6 AS "AttributeID", h AS "Horizon",
       k AS "Value"
FROM stochastic, keep_from
WHERE k IS NOT NULL AND "Date" >= keep_from.d
