WITH @as_of@, @clean_bars@, @universe@, @series_bars@, @stochastic@
SELECT "SymbolID", "Date", "Horizon", lo, hi FROM (
    SELECT "SymbolID", "Date", 2 AS "Horizon", lo2 AS lo, hi2 AS hi FROM ranges
    UNION ALL
    SELECT "SymbolID", "Date", 5 AS "Horizon", lo5 AS lo, hi5 AS hi FROM ranges
    UNION ALL
    SELECT "SymbolID", "Date", 20 AS "Horizon", lo20 AS lo, hi20 AS hi FROM ranges
    UNION ALL
    SELECT "SymbolID", "Date", 60 AS "Horizon", lo60 AS lo, hi60 AS hi FROM ranges
    UNION ALL
    SELECT "SymbolID", "Date", 250 AS "Horizon", lo250 AS lo, hi250 AS hi FROM ranges
    UNION ALL
    SELECT "SymbolID", "Date", 1000 AS "Horizon", lo1000 AS lo, hi1000 AS hi FROM ranges
)
WHERE lo IS NOT NULL
