WITH parsed AS (
    SELECT *, CASE WHEN regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE) END AS "Day"
    FROM price_bars
),
per_fetch AS (
    SELECT "Symbol", "Day", fetch_id, fetched_at,
           any_value(CASE WHEN lower(CAST("Close" AS VARCHAR)) IN ('nan', '-nan') THEN NULL ELSE "Close" END) AS close
    FROM (SELECT DISTINCT * FROM parsed WHERE "Day" IS NOT NULL)
    GROUP BY 1, 2, 3, 4
    HAVING count(*) = 1
),
paired AS (
    SELECT "Symbol", "Day" AS "Date",
        lag(fetch_id) OVER w AS old_fetch_id, fetch_id AS new_fetch_id,
        lag(close) OVER w AS old_close, close AS new_close
    FROM per_fetch
    WINDOW w AS (PARTITION BY "Symbol", "Day" ORDER BY fetched_at, fetch_id)
)
SELECT * FROM paired WHERE old_fetch_id IS NOT NULL AND old_close IS DISTINCT FROM new_close
