WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
raw AS (
    SELECT "Date", "SymbolID", "Open" AS a10, "High" AS a11, "Low" AS a12, "Close" AS a13,
           CAST("Volume" AS DOUBLE) AS a20
    FROM series_bars, keep_from
    WHERE "Date" >= keep_from.d
)
SELECT "Date", "SymbolID", CAST(substr(name, 2) AS INTEGER) AS "AttributeID", 0 AS "Horizon",
       "Value"
FROM raw UNPIVOT INCLUDE NULLS ("Value" FOR name IN (a10, a11, a12, a13, a20))
