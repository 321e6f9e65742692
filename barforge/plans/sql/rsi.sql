WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
changes AS (
    SELECT *, "Open" - lag("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS d
    FROM series_bars
),
sides AS (
    SELECT "Date", "SymbolID", h,
        coalesce(g, 0.01) AS g, coalesce(l, 0.01) AS l
    FROM (
        SELECT "Date", "SymbolID", 2 AS h, avg(CASE WHEN d >= 0 THEN d END) OVER w2 AS g, avg(CASE WHEN d < 0 THEN -d END) OVER w2 AS l FROM changes
        WINDOW w2 AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING)
        UNION ALL
        SELECT "Date", "SymbolID", 5, avg(CASE WHEN d >= 0 THEN d END) OVER w, avg(CASE WHEN d < 0 THEN -d END) OVER w FROM changes
        WINDOW w AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING)
        UNION ALL
        SELECT "Date", "SymbolID", 20, avg(CASE WHEN d >= 0 THEN d END) OVER w, avg(CASE WHEN d < 0 THEN -d END) OVER w FROM changes
        WINDOW w AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING)
        UNION ALL
        SELECT "Date", "SymbolID", 60, avg(CASE WHEN d >= 0 THEN d END) OVER w, avg(CASE WHEN d < 0 THEN -d END) OVER w FROM changes
        WINDOW w AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING)
        UNION ALL
        SELECT "Date", "SymbolID", 250, avg(CASE WHEN d >= 0 THEN d END) OVER w, avg(CASE WHEN d < 0 THEN -d END) OVER w FROM changes
        WINDOW w AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING)
        UNION ALL
        SELECT "Date", "SymbolID", 1000, avg(CASE WHEN d >= 0 THEN d END) OVER w, avg(CASE WHEN d < 0 THEN -d END) OVER w FROM changes
        WINDOW w AS (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING)
    )
)
SELECT "Date", "SymbolID", 5 AS "AttributeID", h AS "Horizon", 100 - 100 / (1 + g / l) AS "Value"
FROM sides, keep_from
WHERE "Date" >= keep_from.d
