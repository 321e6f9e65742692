WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
carried AS (
    SELECT *, last_value("Open" IGNORE NULLS) OVER (PARTITION BY "SymbolID", source ORDER BY "Date"
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
    FROM series_bars
),
returns AS (
    SELECT *, CASE WHEN p <> 0 AND isfinite(f / p - 1) THEN f / p - 1 END AS r
    FROM (SELECT *, lag(f) OVER (PARTITION BY "SymbolID", source ORDER BY "Date") AS p FROM carried)
),
vols AS (
    SELECT "Date", "SymbolID",
        CASE WHEN count(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) = 2 THEN stddev_samp(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 1 PRECEDING) END AS h2,
        CASE WHEN count(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) = 5 THEN stddev_samp(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 4 PRECEDING) END AS h5,
        CASE WHEN count(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) = 20 THEN stddev_samp(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 19 PRECEDING) END AS h20,
        CASE WHEN count(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) = 60 THEN stddev_samp(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 59 PRECEDING) END AS h60,
        CASE WHEN count(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) = 250 THEN stddev_samp(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 249 PRECEDING) END AS h250,
        CASE WHEN count(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) = 1000 THEN stddev_samp(r) OVER (PARTITION BY "SymbolID", source ORDER BY "Date" ROWS 999 PRECEDING) END AS h1000
    FROM returns
)
SELECT "Date", "SymbolID", 4 AS "AttributeID", CAST(substr(name, 2) AS INTEGER) AS "Horizon",
       "Value"
FROM (UNPIVOT vols ON h2, h5, h20, h60, h250, h1000 INTO NAME name VALUE "Value"), keep_from
WHERE "Date" >= keep_from.d
