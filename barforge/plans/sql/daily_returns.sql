WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
carried AS (
    SELECT "SymbolID", source, "Date",
           last_value("Open" IGNORE NULLS) OVER (PARTITION BY "SymbolID", source ORDER BY "Date"
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM series_bars
),
pairs AS (
    SELECT "SymbolID", "Date", f, lag(f) OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS p
    FROM carried
),
r AS (
    SELECT "SymbolID", "Date",
        CASE WHEN p <> 0 THEN f / p - 1
             WHEN f > 0 THEN 'inf'::DOUBLE
             WHEN f < 0 THEN '-inf'::DOUBLE END AS ret
    FROM pairs WHERE f IS NOT NULL AND p IS NOT NULL
)
SELECT "SymbolID", "Date", ret AS ret
FROM r WHERE ret IS NOT NULL
