checked AS (
    SELECT *, "Open" AS o,
        CASE WHEN isfinite("Low") AND isfinite("High") THEN "Low" END AS lo,
        CASE WHEN isfinite("Low") AND isfinite("High") THEN "High" END AS hi
    FROM series_bars
),
ranges AS (
    SELECT "SymbolID", source, "Date", o,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) = 2 THEN min(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) END AS lo2,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) = 2 THEN max(hi) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) END AS hi2,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) = 5 THEN min(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) END AS lo5,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) = 5 THEN max(hi) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) END AS hi5,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) = 20 THEN min(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) END AS lo20,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) = 20 THEN max(hi) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) END AS hi20,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) = 60 THEN min(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) END AS lo60,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) = 60 THEN max(hi) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) END AS hi60,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) = 250 THEN min(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) END AS lo250,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) = 250 THEN max(hi) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) END AS hi250,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) = 1000 THEN min(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) END AS lo1000,
        CASE WHEN count(lo) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) = 1000 THEN max(hi) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) END AS hi1000
    FROM checked
),
stochastic AS (
    SELECT "SymbolID", source, "Date", h,
        CASE WHEN l IS NULL OR o IS NULL THEN NULL
             WHEN u - l <> 0 THEN (o - l) / (u - l)
             WHEN o - l > 0 THEN 'inf'::DOUBLE WHEN o - l < 0 THEN '-inf'::DOUBLE END AS k
    FROM (
        SELECT "SymbolID", source, "Date", 2 AS h, o, lo2 AS l, hi2 AS u FROM ranges
        UNION ALL
        SELECT "SymbolID", source, "Date", 5 AS h, o, lo5 AS l, hi5 AS u FROM ranges
        UNION ALL
        SELECT "SymbolID", source, "Date", 20 AS h, o, lo20 AS l, hi20 AS u FROM ranges
        UNION ALL
        SELECT "SymbolID", source, "Date", 60 AS h, o, lo60 AS l, hi60 AS u FROM ranges
        UNION ALL
        SELECT "SymbolID", source, "Date", 250 AS h, o, lo250 AS l, hi250 AS u FROM ranges
        UNION ALL
        SELECT "SymbolID", source, "Date", 1000 AS h, o, lo1000 AS l, hi1000 AS u FROM ranges
    )
)