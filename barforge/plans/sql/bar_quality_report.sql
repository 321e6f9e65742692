WITH @clean_bars@,
flagged AS (
    SELECT *, lag("Open") OVER (PARTITION BY "Symbol" ORDER BY "Date") AS prev_open FROM clean_bars
)
SELECT "Symbol", count(*) AS bars,
       count(*) FILTER (WHERE "Open" IS NULL) AS null_open,
       count(*) FILTER (WHERE "Volume" IS NULL) AS null_volume,
       count(*) FILTER (WHERE "Open" = 0) AS zero_open,
       count(*) FILTER (WHERE "High" < "Low") AS high_below_low,
       count(*) FILTER (WHERE "Open" = prev_open) AS flat_open,
       min("Date") AS first_date, max("Date") AS last_date
FROM flagged
GROUP BY "Symbol"
