WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
signed AS (
    SELECT "SymbolID", "Date",
        CASE WHEN lead("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date") > "Open"
             THEN "Volume" ELSE -"Volume" END AS signed
    FROM series_bars
)
SELECT "SymbolID", "Date", signed FROM signed WHERE signed IS NOT NULL
