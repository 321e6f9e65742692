WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
signed AS (
    SELECT "SymbolID", source, "Date",
        CASE WHEN lead("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date") > "Open"
             THEN "Volume" ELSE -"Volume" END AS s
    FROM series_bars
),
kept AS (
    SELECT *, row_number() OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS n
    FROM signed WHERE s IS NOT NULL
),
sums AS (
    SELECT "Date", "SymbolID", n,
        sum(s) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) AS h2,
        sum(s) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) AS h5,
        sum(s) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) AS h20,
        sum(s) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) AS h60,
        sum(s) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) AS h250,
        sum(s) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) AS h1000
    FROM kept
)
SELECT "Date", "SymbolID", 8 AS "AttributeID", CAST(substr(name, 2) AS INTEGER) AS "Horizon",
       CAST("Value" AS DOUBLE) AS "Value"
FROM (UNPIVOT sums ON h2, h5, h20, h60, h250, h1000 INTO NAME name VALUE "Value"), keep_from
WHERE n >= CAST(substr(name, 2) AS INTEGER) AND "Date" >= keep_from.d
