WITH @as_of@, @clean_bars@, @universe@, @series_bars@,
prices AS (
    SELECT "SymbolID", date_trunc('month', "Date") AS month, max_by("Open", {'d': "Date", 'o': "Open"}) AS price
    FROM series_bars WHERE "Open" IS NOT NULL GROUP BY ALL
),
returns AS (
    SELECT a."SymbolID", a.month, a.price / b.price - 1 AS ret
    FROM prices a JOIN prices b ON a."SymbolID" = b."SymbolID" AND b.month = a.month - INTERVAL 1 MONTH AND b.price <> 0
),
changes AS (
    SELECT "AttributeID", date_trunc('month', "Date") AS month, max_by("Value", "Date") AS change
    FROM (@job:lagged_change@), as_of WHERE "Horizon" = 1 AND "Date" <= as_of.d GROUP BY ALL
)
SELECT "SymbolID", "AttributeID", count(*) AS n,
       CASE WHEN min(change) < max(change) THEN covar_samp(ret, change) / var_samp(change) END AS slope,
       CASE WHEN min(change) < max(change) AND min(ret) < max(ret) THEN corr(ret, change) END AS corr
FROM returns JOIN changes USING (month)
WHERE isfinite(ret) AND isfinite(change) GROUP BY ALL HAVING count(*) >= 12
