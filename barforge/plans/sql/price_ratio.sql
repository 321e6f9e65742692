WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
means AS (
    SELECT "Date", "SymbolID", "Open",
        CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) = 2 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) END AS m2,
        CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) = 5 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) END AS m5,
        CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) = 20 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) END AS m20,
        CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) = 60 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) END AS m60,
        CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) = 250 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) END AS m250,
        CASE WHEN count("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) = 1000 THEN avg("Open") OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) END AS m1000
    FROM series_bars
),
pairs AS (
    SELECT "Date", "SymbolID", "Open" AS o, 2 AS h, m2 AS m FROM means
    UNION ALL
    SELECT "Date", "SymbolID", "Open" AS o, 5 AS h, m5 AS m FROM means
    UNION ALL
    SELECT "Date", "SymbolID", "Open" AS o, 20 AS h, m20 AS m FROM means
    UNION ALL
    SELECT "Date", "SymbolID", "Open" AS o, 60 AS h, m60 AS m FROM means
    UNION ALL
    SELECT "Date", "SymbolID", "Open" AS o, 250 AS h, m250 AS m FROM means
    UNION ALL
    SELECT "Date", "SymbolID", "Open" AS o, 1000 AS h, m1000 AS m FROM means
),
ratios AS (
    SELECT "Date", "SymbolID", h,
        CASE WHEN m <> 0 THEN o / m WHEN o > 0 THEN 'inf'::DOUBLE WHEN o < 0 THEN '-inf'::DOUBLE END AS v
    FROM pairs WHERE m IS NOT NULL
)
SELECT "Date", "SymbolID", 2 AS "AttributeID", h AS "Horizon",
       v AS "Value"
FROM ratios, keep_from
WHERE v IS NOT NULL AND "Date" >= keep_from.d
