WITH @as_of@, @clean_bars@, @universe@, @unambiguous@,
prices AS (
    SELECT "Symbol" AS ticker, "Date", "Open" AS price FROM clean_bars, as_of
    WHERE isfinite("Open") AND "Open" > 0 AND "Date" <= as_of.d
),
months AS (
    SELECT lag(max("Date")) OVER (ORDER BY min("Date")) AS decided, min("Date") AS start,
           lead(min("Date")) OVER (ORDER BY min("Date")) AS "end"
    FROM prices WHERE ticker = '^WLDX' GROUP BY date_trunc('month', "Date")
),
stocks_held_once AS (SELECT ticker, min("ID") AS "ID" FROM unambiguous WHERE source = 'stocks' GROUP BY ticker),
candidates AS (
    SELECT m.start, m."end", s."ID", s.ticker, t."Value" AS trend
    FROM (@job:trend@) t JOIN months m ON t."Date" = m.decided JOIN stocks_held_once s ON s."ID" = t."SymbolID"
    WHERE t."Horizon" = 250 AND isfinite(t."Value") AND m."end" IS NOT NULL
      AND EXISTS (SELECT 1 FROM prices p WHERE p.ticker = s.ticker AND p."Date" <= m.decided)
),
held AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY start ORDER BY trend DESC, "ID") <= ceil(count(*) OVER (PARTITION BY start) / 10)
),
bought AS (SELECT h.*, p.price AS bought FROM held h ASOF JOIN prices p ON h.ticker = p.ticker AND h.start >= p."Date"),
sold AS (SELECT h.*, p.price AS sold FROM bought h ASOF JOIN prices p ON h.ticker = p.ticker AND h."end" >= p."Date"),
numbered AS (SELECT *, dense_rank() OVER (ORDER BY start) AS month FROM sold),
by_month AS (
    SELECT h.start, h."end", count(*) AS held, avg(h.sold / h.bought - 1) AS ret,
           avg(CASE WHEN before."ID" IS NULL THEN 1 ELSE 0 END) AS turnover
    FROM numbered h LEFT JOIN numbered before ON before.month = h.month - 1 AND before."ID" = h."ID"
    GROUP BY ALL
)
SELECT m.start, m."end", m.held, m.ret, b.price / a.price - 1 AS index_ret, m.turnover,
       exp(sum(ln(1 + m.ret)) OVER (ORDER BY m.start)) AS growth
FROM by_month m
JOIN prices a ON a.ticker = '^WLDX' AND a."Date" = m.start
JOIN prices b ON b.ticker = '^WLDX' AND b."Date" = m."end"
