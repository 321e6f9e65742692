WITH parsed AS (
    SELECT *, CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) END AS "Day"
    FROM price_bars
)
SELECT fetch_id, min("Symbol") AS "Symbol", max(fetched_at) AS fetched_at, count(*) AS rows,
       count(DISTINCT "Day") AS distinct_days, min("Day") AS first_date, max("Day") AS last_date
FROM parsed
GROUP BY fetch_id
