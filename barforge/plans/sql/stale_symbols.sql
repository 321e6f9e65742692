WITH @as_of@, @clean_bars@, @universe@,
last_bar AS (SELECT "Symbol", max("Date") AS last_date FROM clean_bars GROUP BY "Symbol")
SELECT u."ID", u.ticker, l.last_date
FROM universe u LEFT JOIN last_bar l ON u.ticker = l."Symbol", as_of a
WHERE l.last_date IS NULL OR l.last_date < a.d - INTERVAL 30 DAY
