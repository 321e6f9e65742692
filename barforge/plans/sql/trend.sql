WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
lagged AS (
    SELECT "Date", "SymbolID", "Open" AS o,
        lag("Open", 2) OVER w AS p2, lag("Open", 5) OVER w AS p5, lag("Open", 20) OVER w AS p20,
        lag("Open", 60) OVER w AS p60, lag("Open", 250) OVER w AS p250, lag("Open", 1000) OVER w AS p1000
    FROM series_bars
    WINDOW w AS (PARTITION BY "SymbolID", source ORDER BY "Date")
),
pairs AS (
    SELECT "Date", "SymbolID", o, CAST(substr(name, 2) AS INTEGER) AS h, p
    FROM (UNPIVOT lagged ON p2, p5, p20, p60, p250, p1000 INTO NAME name VALUE p)
    WHERE o IS NOT NULL
),
ratios AS (
    SELECT "Date", "SymbolID", h,
        CASE WHEN p <> 0 THEN (o - p) / p * 100
             WHEN o - p > 0 THEN 'inf'::DOUBLE
             WHEN o - p < 0 THEN '-inf'::DOUBLE END AS v
    FROM pairs
)
SELECT "Date", "SymbolID", 3 AS "AttributeID", h AS "Horizon",
       v AS "Value"
FROM ratios, keep_from
WHERE v IS NOT NULL AND "Date" >= keep_from.d
