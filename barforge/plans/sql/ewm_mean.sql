WITH RECURSIVE @as_of@, @clean_bars@, @universe@, @series_bars@,
numbered AS (
    SELECT "SymbolID", source, "Date", "Open" AS x,
           row_number() OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS rn
    FROM series_bars
),
-- y: the average so far (alpha = 1 / (1 + 2)); g: nulls since the last price.
e AS (
    SELECT "SymbolID", source, rn, "Date", x AS y, 0 AS g FROM numbered WHERE rn = 1
    UNION ALL
    SELECT n."SymbolID", n.source, n.rn, n."Date",
        CASE WHEN n.x IS NULL THEN e.y
             WHEN e.y IS NULL THEN n.x
             ELSE (pow(2.0 / 3.0, e.g + 1) * e.y + n.x / 3.0) / (pow(2.0 / 3.0, e.g + 1) + 1.0 / 3.0) END,
        CASE WHEN n.x IS NULL AND e.y IS NOT NULL THEN e.g + 1 ELSE 0 END
    FROM e JOIN numbered n ON n."SymbolID" = e."SymbolID" AND n.source = e.source AND n.rn = e.rn + 1
)
SELECT "SymbolID", "Date", y AS ewm FROM e WHERE y IS NOT NULL
