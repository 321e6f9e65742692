as_of AS (
    SELECT max(CAST(try_strptime(substr("Date", 1, 10), '%Y-%m-%d') AS DATE)) AS d
    FROM price_bars
    WHERE regexp_matches("Date", '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
)
