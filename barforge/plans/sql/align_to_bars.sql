WITH @as_of@, @clean_bars@, @universe@, @series_bars@
SELECT "SymbolID", "Date", "Open",
    CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) = 20 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) END AS ma20
FROM series_bars
