WITH @parsed_bars@,
deciding AS (
    SELECT "Symbol", "Day", fetched_at, max(fetch_id) AS fetch_id
    FROM parsed WHERE "Day" IS NOT NULL GROUP BY ALL
),
landed AS (
    SELECT "Symbol", "Day" AS "Date", fetched_at, count(*) AS variants,
           any_value({'o': "Open", 'h': "High", 'l': "Low", 'c': "Close", 'v': "Volume", 'd': "Dividends", 's': "Splits"}) AS bar
    FROM (SELECT DISTINCT "Symbol", "Day", "Date" AS text, fetched_at, "Open", "High", "Low", "Close", "Volume", "Dividends", "Splits"
          FROM parsed SEMI JOIN deciding USING ("Symbol", "Day", fetched_at, fetch_id))
    GROUP BY ALL
),
states AS (SELECT "Symbol", "Date", fetched_at, CASE WHEN variants = 1 THEN bar END AS bar FROM landed),
changes AS (
    SELECT * FROM states
    QUALIFY bar IS DISTINCT FROM lag(bar) OVER (PARTITION BY "Symbol", "Date" ORDER BY fetched_at)
),
periods AS (
    SELECT *, lead(fetched_at) OVER (PARTITION BY "Symbol", "Date" ORDER BY fetched_at) AS valid_to FROM changes
)
SELECT "Symbol", "Date", fetched_at AS valid_from, valid_to, bar.o AS "Open", bar.h AS "High", bar.l AS "Low", bar.c AS "Close",
       bar.v AS "Volume", bar.d AS "Dividends", bar.s AS "Splits"
FROM periods WHERE bar IS NOT NULL
