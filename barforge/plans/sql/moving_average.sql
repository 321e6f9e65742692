WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
means AS (
    SELECT "Date", "SymbolID",
        CASE WHEN count("Open") OVER h2 = 2 THEN avg("Open") OVER h2 END AS h2,
        CASE WHEN count("Open") OVER h5 = 5 THEN avg("Open") OVER h5 END AS h5,
        CASE WHEN count("Open") OVER h20 = 20 THEN avg("Open") OVER h20 END AS h20,
        CASE WHEN count("Open") OVER h60 = 60 THEN avg("Open") OVER h60 END AS h60,
        CASE WHEN count("Open") OVER h250 = 250 THEN avg("Open") OVER h250 END AS h250,
        CASE WHEN count("Open") OVER h1000 = 1000 THEN avg("Open") OVER h1000 END AS h1000
    FROM series_bars
    WINDOW h2 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING),
           h5 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING),
           h20 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING),
           h60 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING),
           h250 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING),
           h1000 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING)
)
SELECT "Date", "SymbolID", 1 AS "AttributeID", CAST(substr(name, 2) AS INTEGER) AS "Horizon",
       "Value"
FROM (UNPIVOT means ON h2, h5, h20, h60, h250, h1000 INTO NAME name VALUE "Value"), keep_from
WHERE "Date" >= keep_from.d
