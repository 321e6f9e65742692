WITH @clean_bars@,
calendar AS (SELECT DISTINCT "Date" FROM clean_bars WHERE "Symbol" = '^WLDX'),
spans AS (
    SELECT "Symbol", min("Date") AS first, max("Date") AS last
    FROM clean_bars WHERE "Symbol" <> '^WLDX' GROUP BY "Symbol"
)
SELECT s."Symbol", c."Date"
FROM spans s JOIN calendar c ON c."Date" > s.first AND c."Date" < s.last
WHERE NOT EXISTS (SELECT 1 FROM clean_bars b WHERE b."Symbol" = s."Symbol" AND b."Date" = c."Date")
