WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
trend AS (
    SELECT "Date", "SymbolID", "Open" AS o, lag("Open", 250) OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS p
    FROM series_bars
),
v AS (
    SELECT "Date", "SymbolID", (o - p) / p * 100 AS "Value"
    FROM trend, keep_from WHERE o IS NOT NULL AND p IS NOT NULL AND p <> 0 AND "Date" >= keep_from.d
)
SELECT "Date", CAST(rank AS INTEGER) AS rank, "SymbolID", "Value"
FROM (
    SELECT *, row_number() OVER (PARTITION BY "Date" ORDER BY "Value" DESC, "SymbolID") AS rank FROM v
)
WHERE rank <= 10
