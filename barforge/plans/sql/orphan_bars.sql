WITH @clean_bars@, @universe@
SELECT "Symbol", count(*) AS bars, max("Date") AS last_date
FROM clean_bars
WHERE "Symbol" NOT IN (SELECT ticker FROM universe WHERE ticker IS NOT NULL)
GROUP BY "Symbol"
