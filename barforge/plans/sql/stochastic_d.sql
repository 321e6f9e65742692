WITH @as_of@, @clean_bars@, @universe@, @series_bars@, @stochastic@,
smoothed AS (
    SELECT "Date", "SymbolID", h,
        CASE WHEN count(CASE WHEN isfinite(k) THEN 1 END) OVER w = 3 THEN avg(k) OVER w END AS dv
    FROM stochastic
    WINDOW w AS (PARTITION BY "SymbolID", source, h ORDER BY "Date" ROWS 2 PRECEDING)
)
SELECT "Date", "SymbolID", 7 AS "AttributeID", h AS "Horizon", dv AS "Value"
FROM smoothed, keep_from
WHERE dv IS NOT NULL AND "Date" >= keep_from.d
