WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
trend AS (
    SELECT "Date", "SymbolID", "Open" AS o, lag("Open", 20) OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS p
    FROM series_bars
),
v AS (
    SELECT "Date", "SymbolID",
        CASE WHEN p <> 0 THEN (o - p) / p * 100 WHEN o - p > 0 THEN 'inf'::DOUBLE WHEN o - p < 0 THEN '-inf'::DOUBLE END AS "Value"
    FROM trend, keep_from WHERE o IS NOT NULL AND "Date" >= keep_from.d
)
SELECT "Date", "SymbolID", percent_rank() OVER (PARTITION BY "Date" ORDER BY "Value") AS pct
FROM v WHERE "Value" IS NOT NULL
