WITH @as_of@, @clean_bars@, @universe@, @series_bars@
SELECT "SymbolID", count(*) AS bars, min("Date") AS first_date, max("Date") AS last_date,
       CAST(CASE WHEN count(*) >= 1000 THEN 1000 WHEN count(*) >= 250 THEN 250 WHEN count(*) >= 60 THEN 60
                 WHEN count(*) >= 20 THEN 20 WHEN count(*) >= 5 THEN 5 WHEN count(*) >= 2 THEN 2 ELSE 0 END AS INTEGER)
           AS max_horizon
FROM series_bars
GROUP BY "SymbolID"
