WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
adv AS (
    SELECT "SymbolID", "Date",
        CASE WHEN count("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) = 2 THEN avg("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) END AS h2,
        CASE WHEN count("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) = 5 THEN avg("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) END AS h5,
        CASE WHEN count("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) = 20 THEN avg("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) END AS h20,
        CASE WHEN count("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) = 60 THEN avg("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) END AS h60,
        CASE WHEN count("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) = 250 THEN avg("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) END AS h250,
        CASE WHEN count("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) = 1000 THEN avg("Volume") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) END AS h1000
    FROM series_bars
)
SELECT "SymbolID", "Date", CAST(substr(name, 2) AS INTEGER) AS "Horizon", adv AS adv
FROM (UNPIVOT adv ON h2, h5, h20, h60, h250, h1000 INTO NAME name VALUE adv)
